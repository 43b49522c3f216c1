"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

A fingerprint is 64 majority votes of the hashes of a text's word shingles.
Fingerprints within ``distance`` bits are found by meeting in the middle: each
distinct fingerprint emits every variant within half the distance, and two that
are near enough share a variant. Grouping by variant needs no pairs within a
group: the members of a group link to its smallest fingerprint, which is enough
to connect them, and a group holds few distinct fingerprints however many
copies a text has.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.llm.links import connected_components
from fieldwork.llm.texts import per_text, read_table
from fieldwork.session import checkpoint_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of ``text`` as a signed 64-bit integer; 0 if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype=">u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Callable[[str], Column]:
    """A column function: text to a struct with its ``fingerprint``."""

    def start() -> Callable[[bytes], tuple[int]]:
        return lambda text: (simhash(text, shingle_words),)

    return per_text("fingerprint long", start)


def _flips(bits: int) -> list[int]:
    """Signed 64-bit masks with at most ``bits`` bits set."""
    masks = (sum(1 << b for b in which) for k in range(bits + 1) for which in combinations(range(64), k))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints of ``prints`` within ``distance`` bits of each other.

    Every link is within the distance. For an odd distance one side of a pair
    changes a bit more than the other.
    """
    near, far = _flips(distance // 2), _flips(distance - distance // 2)
    masks = F.array(*(F.struct(F.lit(m).alias("mask"), F.lit(i < len(near)).alias("near")) for i, m in enumerate(far)))
    variants = (
        prints.select("fingerprint")
        .distinct()
        .select("fingerprint", F.explode(masks).alias("m"))
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("m.mask")).alias("variant"), "m.near")
    )
    least = F.min(F.when(F.col("near"), F.col("fingerprint"))).over(Window.partitionBy("variant"))
    pairs = variants.select(F.col("fingerprint").alias("a"), least.alias("b")).where("a <> b")
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance).distinct()


def near_duplicates(rows: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``fingerprint, component``: the group of near fingerprints that each one is in."""
    found = connected_components(near_links(rows, distance))
    alone = rows.select("fingerprint").distinct()
    return alone.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component")
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest ``doc_id`` of its group of near duplicates.

    One row per row of ``documents``. Texts without words have fingerprint 0 and
    form a group like any other. A group without any ``doc_id`` has a null one.
    """
    checkpoint_dir(spark)
    docs = read_table(spark, data_dir, "documents")
    rows = docs.select("doc_id", fingerprint()("text")["fingerprint"].alias("fingerprint")).checkpoint()
    groups = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")).join(near_duplicates(rows), "fingerprint")
    names = groups.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = groups.join(names, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest ``doc_id``.

    Rows are told apart by id and text, so repeated ids and missing ids do no
    harm, and of fully repeated rows one stays. All columns stay as they are.
    """
    checkpoint_dir(docs.sparkSession)
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    rows = docs.select(key.alias("key"), fingerprint()("text")["fingerprint"].alias("fingerprint")).checkpoint()
    least = rows.groupBy("fingerprint").agg(F.min("key").alias("key")).join(near_duplicates(rows), "fingerprint")
    kept = least.groupBy("component").agg(F.min("key").alias("key")).select("key")
    marked = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key")).join(kept, "key", "left_semi")
    once = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return marked.withColumn("nth", once).where("nth = 1").select("row.*")
