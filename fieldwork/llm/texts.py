"""What the corpus operators share: words, per-text column functions, labelled samples.

Texts reach Python as UTF-8 bytes in Arrow batches. Working on bytes keeps the
per-character work in C: ``bytes.lower`` changes A-Z only, ``bytes.split``
splits at the six ASCII white-space characters, and ``bytes.translate`` maps or
deletes characters in one pass.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwork.session import checkpoint_root

#: Every byte that is not a digit, a lower-case letter or part of a non-ASCII character becomes a space.
_PLAIN = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Words of digits, letters and non-ASCII characters, with A-Z lower-cased."""
    return text.lower().translate(_PLAIN).split()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared checkpoint folder and read again, which cuts their lineage."""
    spark = rows.sparkSession
    path = posixpath.join(checkpoint_root(spark), f"rows-{uuid.uuid4().hex}")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def per_text(schema: str, start: Callable[[], Callable[[bytes], tuple]]) -> Callable[[str], Column]:
    """A vectorised column function from a text column to a struct of ``schema``.

    ``start`` runs once per task and returns the function of one text's bytes
    (a null text arrives as ``b""``). Other columns of a row stay in Spark, so
    extra columns, whatever their names, never reach Python.
    """
    names = T._parse_datatype_string(schema).fieldNames()

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        one = start()
        for texts in batches:
            rows = [one(t or b"") for t in texts]
            yield pd.DataFrame({c: pd.Series([r[i] for r in rows], dtype=object) for i, c in enumerate(names)})

    udf = F.pandas_udf(run, schema)
    return lambda text: udf(F.col(text).cast("binary"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by a checksum of the id, is never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def _first_shingle() -> Callable[[bytes], tuple[int]]:
    """The smallest hash of a text's five-word shingles, which most near copies share."""

    def smallest(text: bytes) -> tuple[int]:
        words = plain_words(text)
        return (min(xxhash.xxh32_intdigest(b" ".join(words[i : i + 5])) for i in range(max(1, len(words) - 4))),)

    return smallest


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``doc_id, text, label`` of up to ``max_rows`` labelled documents outside the held-out quarter.

    The sample is the same on every run: labelled ids in the order of a hash.
    It is small by its bound, so it is broadcast and the texts are not shuffled.
    A document labelled twice takes the higher label, and most copies of a text
    count once, so that the words of a copied text don't pass for a pattern.
    """
    rows = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out())
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(rows), "doc_id")
    first = per_text("shingle long", _first_shingle)("text")
    return texts.withColumn("shingle", first["shingle"]).dropDuplicates(["shingle"]).drop("shingle")
