"""Quality rules: fixed limits on text statistics, and an isolation forest over them.

A tree of the forest parts a few sampled texts at random values of random
statistics until each stands alone. Texts that few splits set apart are unlike
the rest, so a short mean path means an anomaly. What is usual and the threshold
are set on all labelled texts, so that nearly all good ones pass.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.texts import is_held_out, per_text, read_table, stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

N_TREES, TREE_ROWS, DEPTH = 100, 256, 8
#: The method grows each tree on a few texts of its own; all trees draw them from so many good ones.
POOL_ROWS = N_TREES * TREE_ROWS
#: Scores are counted in steps of this size to set the threshold.
SCORE_STEP = 1e-4
#: The share of poor texts among those that the trees are grown on: anomalies have to be rare.
POOR_SHARE = 0.03
#: The share of good texts that may lie above what counts as usual for a statistic.
UNUSUAL_SHARE = 0.001
#: Losing a share of the good texts is as bad as keeping so many times that share of the poor ones.
GOOD_WORTH = 20
#: The least value of a rate that counts as unusual.
LEAST_RATE = 0.02

_SPACE = b" \t\n\x0b\x0c\r"
_NOT_COUNTED = _SPACE + bytes(range(0x80, 0xC0))  # and the later bytes of a character
STATISTICS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_lines long, n_capital_words long, n_exclamations long"
)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more."""
    if len(words) < 4:
        return 0
    single = np.fromiter(map(hash, words), dtype=np.int64, count=len(words))
    hashes = (single[:-2] * 1_000_003 ^ single[1:-1]) * 1_000_003 ^ single[2:]
    if len(np.unique(hashes)) == len(hashes):
        return 0  # equal windows have equal hashes
    counts = Counter(zip(words, words[1:], words[2:]))
    hit = np.zeros(len(words), dtype=bool)
    for i, window in enumerate(zip(words, words[1:], words[2:])):
        if counts[window] > 1:
            hit[i : i + 3] = True
    return int(hit.sum())


def _statistics() -> Callable[[bytes], tuple[int, ...]]:
    def measure(text: bytes) -> tuple[int, ...]:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        return (
            len(words),
            len(text.translate(None, _NOT_COUNTED)),
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            repeated_words(words),
            len(lines),
            sum(map(bytes.isupper, words)),
            text.count(b"!"),
        )

    return measure


def text_statistics() -> Callable[[str], Column]:
    """A column function: text to the counts that the rules use."""
    return per_text(STATISTICS, _statistics)


def fails_limits(s: Column) -> Column:
    return (s["n_words"] < MIN_WORDS) | (s["n_repeat_words"] * 100 > s["n_words"] * MAX_REPEATED_PERCENT)


N_RATES = 5


def text_rates(s: pd.DataFrame) -> np.ndarray:
    """Statistics that don't depend on a text's length. Good texts have low ones."""
    words, lines = np.maximum(s["n_words"], 1), np.maximum(s["n_lines"], 1)
    rates = [
        s["n_repeat_words"] / words,
        np.minimum(s["n_symbols"] / words, 3),
        np.where(s["n_lines"] >= 5, s["n_dup_lines"] / lines, 0),
        s["n_capital_words"] / words,
        np.minimum(s["n_exclamations"] / words, 3),
    ]
    return np.column_stack(rates).astype(np.float64)


def _rest(n: np.ndarray | int) -> np.ndarray:
    """The mean number of splits that ``n`` texts would still need (Liu et al., 2008)."""
    n = np.maximum(np.asarray(n, dtype=float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, n - 1)


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees in heap order: the statistic and value of each split, and path lengths at the bottom."""

    usual: np.ndarray
    split_on: np.ndarray
    split_at: np.ndarray
    paths: np.ndarray
    rows: int

    @staticmethod
    def excess(rates: np.ndarray, usual: np.ndarray) -> np.ndarray:
        """How far each rate lies above what good texts reach, on a log scale; 0 for nearly all of them."""
        return np.log1p(np.maximum(rates / usual - 1, 0))

    @staticmethod
    def grow(rates: np.ndarray, usual: np.ndarray, seed: int = 0) -> IsolationForest:
        rates = IsolationForest.excess(rates, usual)
        rng, inner = np.random.default_rng(seed), (1 << DEPTH) - 1
        split_on = np.zeros((N_TREES, inner), dtype=np.int64)
        split_at = np.full((N_TREES, inner), np.inf)
        paths = np.zeros((N_TREES, inner + 1))
        size = min(TREE_ROWS, len(rates))
        for tree in range(N_TREES):
            nodes = {0: rng.choice(len(rates), size, replace=False)}
            for depth in range(DEPTH):
                for node in range((1 << depth) - 1, (2 << depth) - 1):
                    if node not in nodes:
                        continue
                    own = rates[nodes[node]]
                    low, high = own.min(axis=0), own.max(axis=0)
                    if not (low < high).any():  # passes down on the left, where its path ends here
                        nodes[2 * node + 1] = nodes[node]
                        continue
                    on = rng.choice(np.flatnonzero(low < high))
                    at = rng.uniform(low[on], high[on])
                    split_on[tree, node], split_at[tree, node] = on, at
                    right = own[:, on] > at
                    nodes[2 * node + 1], nodes[2 * node + 2] = nodes[node][~right], nodes[node][right]
            for leaf in range(inner + 1):
                node, depth = inner + leaf, 0
                size_here = len(nodes.get(node, ()))
                while node:
                    node = (node - 1) // 2
                    depth += split_at[tree, node] < np.inf
                paths[tree, leaf] = depth + _rest(size_here)
        return IsolationForest(usual, split_on, split_at, paths, size)

    def score(self, rates: np.ndarray) -> np.ndarray:
        """Anomaly scores from 0 to 1: the shorter the mean path, the higher."""
        rates = self.excess(rates, self.usual)
        total, at = np.zeros(len(rates)), np.arange(len(rates))
        for on, value, paths in zip(self.split_on, self.split_at, self.paths):
            node = np.zeros(len(rates), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rates[at, on[node]] > value[node])
            total += paths[node - len(on)]
        return 2.0 ** (-total / N_TREES / max(float(_rest(self.rows)), 1e-9))


def _rates(s: pd.DataFrame) -> pd.Series:
    return pd.Series(list(text_rates(s)))


def fit_quality(measured: DataFrame, labels: DataFrame) -> tuple[IsolationForest | None, float]:
    """Grow the forest, and set what is usual and the threshold on every labelled text.

    ``measured`` has ``doc_id`` and the statistics ``s`` of each text, ``labels`` has
    ``doc_id`` and ``quality``, 1 for good texts. A held-out quarter is never learnt
    from, and copies count once, as do other texts with equal statistics. Without
    both kinds of labels there is no forest, and the fixed limits stand alone.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out())
    texts = measured.where(~fails_limits(F.col("s"))).join(known.groupBy("doc_id").agg(F.max("quality").alias("label")), "doc_id")
    once = texts.groupBy("s").agg(F.max("label").alias("label"), F.min("doc_id").alias("doc_id"))
    rows = stored(
        once.select("doc_id", "s", (F.col("label") > 0).alias("good"), F.pandas_udf(_rates, "array<double>")("s").alias("rates"))
    )
    n_good, n_poor = rows.agg(F.count_if("good"), F.count_if(~F.col("good"))).first()
    if not n_good or not n_poor:
        return None, 1.0
    limit = F.lit(1 - UNUSUAL_SHARE)
    highest = rows.where("good").agg(*(F.percentile_approx(F.col("rates")[i], limit, 1_000_000) for i in range(N_RATES))).first()
    usual = np.maximum(np.array(highest, dtype=float), LEAST_RATE)

    def drawn(good: bool, n: int) -> np.ndarray:
        own = rows.where(F.col("good") == good).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
        return np.array([r[0] for r in own.select("rates").collect()])

    pool = drawn(True, POOL_ROWS)
    forest = IsolationForest.grow(np.concatenate([pool, drawn(False, max(1, round(POOR_SHARE * len(pool))))]), usual)
    step = F.round(anomaly(forest)(F.col("s")) / SCORE_STEP).cast("long")
    counted = rows.groupBy(step.alias("step")).agg(F.count_if("good"), F.count_if(~F.col("good"))).orderBy("step").collect()
    steps, good, poor = np.array([tuple(r) for r in counted]).T
    missed, lost = poor.cumsum() / n_poor, 1 - good.cumsum() / n_good
    best = int((missed + GOOD_WORTH * lost).argmin())
    # Halfway to the next step with texts, or just above the last one.
    above = steps[best + 1] if best + 1 < len(steps) else steps[best] + 1
    return forest, float((steps[best] + above) / 2 * SCORE_STEP)


def anomaly(forest: IsolationForest | None) -> Callable[[Column], Column]:
    """A column function: a struct of text statistics to its anomaly score."""

    def score(s: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.score(text_rates(s)) if forest else np.zeros(len(s)))

    return F.pandas_udf(score, "double")


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics of each document, and whether it is kept.

    One row per row of ``documents``. Null and empty texts have no words and fail the limits.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    measured = stored(docs.select("doc_id", text_statistics()("text").alias("s")))
    forest, threshold = fit_quality(measured, read_table(spark, data_dir, "labels"))
    judged = measured.select("doc_id", "s", anomaly(forest)(F.col("s")).alias("anomaly"))
    failed = fails_limits(F.col("s"))
    return judged.select(
        "doc_id",
        *(f"s.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"),
        (~failed & (F.col("anomaly") <= threshold)).alias("kept"),
        "anomaly",
    )
