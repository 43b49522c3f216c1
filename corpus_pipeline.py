"""A text corpus from raw documents to token ids, in five stages.

Each stage takes all rows that the one before it kept. ``run`` writes a stage's
result as Parquet to the shared checkpoint folder and reads it again, so that a
lost executor costs no more than the stage at work.
"""

from __future__ import annotations

import os
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from fieldwork.llm.decontaminate import drop_contaminated
from fieldwork.llm.pieces import tokenize
from fieldwork.llm.repeats import remove_repeats
from fieldwork.llm.simhash import keep_one_of_each_group
from fieldwork.llm.texts import read_table
from fieldwork.llm.toxicity import drop_toxic, fit_toxicity
from fieldwork.session import checkpoint_root


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, by a lexicon learnt from ``labels``."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with SimHash fingerprints within two bits."""
    return keep_one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out every passage of 100 bytes or more that also starts earlier."""
    return remove_repeats(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with passages of ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts with the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("decontamination", decontamination),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    folder = posixpath.join(checkpoint_root(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = posixpath.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
