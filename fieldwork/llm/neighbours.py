"""Nearest neighbours by cosine, through multi-index hashing of binary codes.

A rotation learnt from a sample turns each vector into a code of up to 64 bits,
so that near vectors have codes that differ in few bits (iterative quantization,
Gong and Lazebnik, 2011). A code is cut into substrings of eight bits and each
substring is indexed. If two codes differ in at most ``radius`` bits, some
substring of theirs differs in at most its share of them (Norouzi and others,
2012). So probing each index for nearby values finds every code within the
radius. Those found are then ranked by the cosine of the vectors themselves.

Queries are taken in blocks of bounded size. Each block is sent to all tasks,
and every task searches its own rows, which it indexes as they come. No rows are
shuffled but the few best of each task, and copies of one vector, however many,
need no special care. A query that finds too few rows within the radius is
searched again without one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.llm.texts import read_table, stored
from fieldwork.llm.vectors import matrix, usable_vectors

NEAREST = 5
#: Vectors that the rotation and the radius are learnt from, and queries among them.
SAMPLE, SAMPLE_QUERIES = 8192, 512
#: The share of true neighbours in the sample that lie within the radius.
WITHIN = 0.98
MAX_BITS = 64
#: Queries sent out at once, and rows indexed at once.
QUERIES_AT_ONCE, ROWS_AT_ONCE = 50_000, 8192

_BYTES = np.arange(256, dtype=np.uint8)
#: In how many bits two bytes differ.
_APART = np.bitwise_count(_BYTES[:, None] ^ _BYTES[None, :])


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class Codes:
    """``rotation`` gives the bits of a centred unit vector; codes within ``radius`` bits are searched."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of bytes."""
        return np.packbits((unit(vectors) - self.mean) @ self.rotation > 0, axis=1)


def learn_codes(sample: np.ndarray, nearest: int = NEAREST, rounds: int = 50) -> Codes:
    """Fit the rotation, and the radius that takes in ``WITHIN`` of the sample's true neighbours.

    In a larger table neighbours are nearer than in its sample, so the radius errs
    on the wide side.
    """
    directions = unit(sample)
    mean = directions.mean(axis=0)
    centred = directions - mean
    bits = min(MAX_BITS, sample.shape[1])
    main = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :bits]
    reduced = centred @ main
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(reduced @ rotation > 0, 1.0, -1.0).T @ reduced)
        rotation = (left @ right).T
    codes = Codes(mean, main @ rotation, bits)
    if len(sample) <= nearest:
        return codes
    asked = directions[:SAMPLE_QUERIES]
    cosines = asked @ directions.T
    np.fill_diagonal(cosines, -2)
    true = np.argpartition(-cosines, nearest - 1, axis=1)[:, :nearest]
    own = codes.of(sample)
    apart = np.bitwise_count(own[: len(asked), None] ^ own[true]).sum(axis=2)
    return Codes(mean, codes.rotation, int(np.quantile(apart, WITHIN, method="higher")))


class Index:
    """The substrings of some codes: for each place and value, the rows with a nearby value there, as a bitmap."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        share, more = divmod(radius, codes.shape[1])
        # If the first `more + 1` substrings differ in over `share` bits and the others in `share` or more, the
        # codes differ in over `radius` bits.
        near = [_APART <= share - (place > more) for place in range(codes.shape[1])]
        self.maps = [np.packbits(n[:, codes[:, place]], axis=1) for place, n in enumerate(near)]

    def within(self, code: np.ndarray) -> np.ndarray:
        """The rows whose codes differ from ``code`` in at most ``radius`` bits."""
        found = self.maps[0][code[0]]
        for bitmap, value in zip(self.maps[1:], code[1:]):
            found = found | bitmap[value]
        rows = np.flatnonzero(np.unpackbits(found, count=len(self.codes)))
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= self.radius]


def best_rows(ids: np.ndarray, scores: np.ndarray, nearest: int) -> np.ndarray:
    """Positions of the highest scores, in order; of equal ones, those with the smaller ids."""
    if len(ids) > nearest:
        last = np.partition(scores, len(scores) - nearest)[len(scores) - nearest]
        some = np.flatnonzero(scores >= last)
    else:
        some = np.arange(len(ids))
    return some[np.lexsort((ids[some], -scores[some]))[:nearest]]


def _search(rows: DataFrame, ids: np.ndarray, vectors: np.ndarray, codes: Codes, nearest: int) -> DataFrame:
    """``query_id, vec_id, score``: what each task finds best for each query."""
    sent = rows.sparkSession.sparkContext.broadcast((ids, vectors, np.sqrt((vectors * vectors).sum(axis=1)), codes.of(vectors)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, asked, lengths, query_codes = sent.value
        best_ids = np.zeros((len(asked), 0), dtype=np.int64)
        best_scores = np.zeros((len(asked), 0))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                own_ids, own = part.column("vec_id").to_numpy(), matrix(part.column("vector"))
                own_lengths = np.sqrt((own * own).sum(axis=1))
                index = Index(codes.of(own), codes.radius)
                new_ids = np.full((len(asked), nearest), -1, dtype=np.int64)
                new_scores = np.full((len(asked), nearest), -np.inf)
                for q, code in enumerate(query_codes):
                    found = index.within(code)
                    found = found[own_ids[found] != query_ids[q]]
                    scores = (own[found] * asked[q]).sum(axis=1) / (own_lengths[found] * lengths[q])
                    top = best_rows(own_ids[found], scores, nearest)
                    new_ids[q, : len(top)], new_scores[q, : len(top)] = own_ids[found[top]], scores[top]
                all_ids, all_scores = np.hstack([best_ids, new_ids]), np.hstack([best_scores, new_scores])
                order = np.lexsort((all_ids, -all_scores))[:, :nearest]
                best_ids, best_scores = np.take_along_axis(all_ids, order, 1), np.take_along_axis(all_scores, order, 1)
        query, place = np.nonzero(best_scores > -np.inf)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query_ids[query]), pa.array(best_ids[query, place]), pa.array(best_scores[query, place])],
            ["query_id", "vec_id", "score"],
        )

    return rows.select("vec_id", "vector").mapInArrow(search, "query_id long, vec_id long, score double")


def nearest_neighbours(rows: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each of ``queries``, the ``nearest`` rows with the largest cosine.

    Both tables have ``vec_id`` and ``vector``, usable and not zero. Rows with the
    query's own id are not its neighbours. Equal scores rank by ``vec_id``. A
    query has fewer results only where ``rows`` has fewer others.
    """
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    if sample.empty:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes = learn_codes(np.stack(sample["vector"].tolist()), nearest)
    blocks = -(-queries.count() // QUERIES_AT_ONCE)
    dealt = stored(queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks)))))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    results = None
    for block in range(blocks):
        asked = dealt.where(F.col("block") == block).toPandas()
        for reach in (codes, replace(codes, radius=MAX_BITS)):
            if asked.empty:
                break
            found = _search(rows, asked["vec_id"].to_numpy(), np.stack(asked["vector"].tolist()), reach, nearest)
            ranked = stored(found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= nearest))
            full = ranked.where(F.col("rank") == nearest).select("query_id")
            if reach is codes:
                ranked = ranked.join(full, "query_id", "left_semi")
                asked = asked[~asked["vec_id"].isin(full.toPandas()["query_id"])]
            results = ranked if results is None else results.unionByName(ranked)
    if results is None:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return results.select("query_id", "rank", "vec_id", "score")


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other embeddings of each one whose ``vec_id`` is divisible by 50.

    Missing ids and vectors that are zero or not usable (see ``usable_vectors``)
    take no part. An id that is stored twice is one query, and each of its rows
    can be found.
    """
    rows = usable_vectors(read_table(spark, data_dir, "embeddings"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.exists("vector", lambda e: e != 0))
    return nearest_neighbours(rows, rows.where(F.col("vec_id") % 50 == 0).dropDuplicates(["vec_id"]))
