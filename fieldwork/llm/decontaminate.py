"""Removal of benchmark passages from training documents.

The windows of 13 consecutive words of all benchmark texts form a hash set that
is broadcast. Each document's windows are hashed with a rolling hash over whole
arrays; the few that hit the set are verified word by word. A benchmark text of
fewer words is one window of its own length.

A benchmark of up to ``BLOCK_BYTES`` of text is one block, and documents are
scanned once, without a shuffle. A larger one is sent block by block: documents
are scanned for each and stored with what was found so far, so neither the
driver nor a task holds more than one block.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.texts import per_text, plain_words, read_table, stored

WINDOW_WORDS = 13
BLOCK_BYTES = 16_000_000
#: A document is contaminated if at least one word in so many lies in a benchmark window.
CONTAMINATED_ONE_IN = 20

#: The column that holds a document's overlap while it is looked at.
FOUND = "__benchmark_overlap"
OVERLAP = "n_words long, n_hit long, runs array<int>, items array<string>"

_SPAN_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WindowSet:
    """The windows of some benchmark items, found in a document's words.

    Windows are kept as a sorted array of hashes beside the places where they start
    in the items' words, about eight bytes for each byte of text.
    """

    def __init__(self, items: list[tuple[str, bytes]], width: int = WINDOW_WORDS):
        self.names, self.sizes = [], set()
        texts, ends, hashes, places, first, widths = [], [np.zeros(1, dtype=np.int64)], [], [], [], []
        n_words = n_bytes = 0
        for name, text in items:
            if words := plain_words(text):
                size = min(width, len(words))
                texts.append(b" ".join(words) + b" ")
                ends.append(n_bytes + np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1))
                hashes.append(self._hashes(words, {size})[size])
                places.append(n_words + np.arange(len(words) - size + 1))
                first.append(n_words)
                widths.append(size)
                self.names.append(name)
                self.sizes.add(size)
                n_words, n_bytes = n_words + len(words), n_bytes + len(texts[-1])
        self.text, self.starts = b"".join(texts), np.concatenate(ends)
        self.first, self.widths = np.array(first, dtype=np.int64), np.array(widths, dtype=np.int64)
        found = np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64)
        order = np.argsort(found)
        self.hashes, self.places = found[order], np.concatenate(places)[order] if places else order
        # One flag for each value of a hash's top bits, at least eight times as many as there are windows.
        bits = max(10, (8 * len(found)).bit_length())
        self.shift, self.flags = np.uint64(64 - bits), np.zeros(1 << bits, dtype=bool)
        self.flags[found >> self.shift] = True
        self.items_with = lru_cache(maxsize=4096)(self._items_with)

    def _items_with(self, window: bytes, hashed: np.uint64) -> frozenset[str]:
        """The items that hold these very words among those whose window has the hash."""
        low, high = np.searchsorted(self.hashes, hashed, "left"), np.searchsorted(self.hashes, hashed, "right")
        places = self.places[low:high]
        owners = np.searchsorted(self.first, places, "right") - 1
        starts, ends = self.starts[places], self.starts[places + self.widths[owners]] - 1
        return frozenset(
            self.names[o] for o, start, end in zip(owners.tolist(), starts.tolist(), ends.tolist()) if self.text[start:end] == window
        )

    def _hashes(self, words: list[bytes], sizes: set[int]) -> dict[int, np.ndarray]:
        """By size, the hash of the window that starts at each word."""
        single = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
        found, rolled = {}, np.zeros(len(words) + 1, dtype=np.uint64)
        for size in range(1, min(max(sizes), len(words)) + 1):
            rolled = rolled[:-1] * _FACTOR + single[size - 1 :]
            if size in sizes:
                found[size] = (rolled ^ (rolled >> np.uint64(29))) * _FACTOR
        return found

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which of ``words`` lie in a window, and the items whose windows occur."""
        hit, items = np.zeros(len(words), dtype=bool), set()
        if words and self.sizes:
            for size, hashes in self._hashes(words, self.sizes).items():
                near = np.flatnonzero(self.flags[hashes >> self.shift])
                at = np.searchsorted(self.hashes, hashes[near]).clip(max=len(self.hashes) - 1)
                for i in near[self.hashes[at] == hashes[near]].tolist():
                    if of := self.items_with(b" ".join(words[i : i + size]), hashes[i]):
                        hit[i : i + size] = True
                        items |= of
        return hit, items


def _runs(hit: np.ndarray) -> list[int]:
    """Starts and ends, in turn, of the runs of true values."""
    return np.flatnonzero(np.diff(hit, prepend=False, append=False)).tolist()


def _scan(items: list[tuple[str, bytes]], spark: SparkSession, width: int) -> Callable[[str], Column]:
    """A column function: text to its overlap with some benchmark items, which are broadcast."""
    sent = spark.sparkContext.broadcast(items)

    def start() -> Callable[[bytes], tuple]:
        windows = WindowSet(sent.value, width)

        def scan(text: bytes) -> tuple[int, int, list[int], list[str]]:
            words = plain_words(text)
            hit, found = windows.find(words)
            return len(words), int(hit.sum()), _runs(hit) if found else [], sorted(found)

        return scan

    return per_text(OVERLAP, start)


def with_overlap(
    docs: DataFrame, benchmark: DataFrame, into: str = FOUND, width: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``docs`` with a column of ``n_words``, ``n_hit``, ``runs`` of hit words and ``items``.

    ``benchmark`` has ``item_id`` and ``text``; rows with a null in either are
    ignored. ``runs`` lists word positions: start, end, start, end, and so on.
    """
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text")
    )
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(total / block_bytes))
    merge = F.pandas_udf(_merge, OVERLAP)
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).collect()
        found = _scan([(r.item, bytes(r.text)) for r in rows], docs.sparkSession, width)("text")
        if block:
            docs = stored(docs)
            found = merge(F.array(F.col(into), found))
        docs = docs.withColumn(into, found)
    return docs


def _merge(blocks_of_texts: pd.Series) -> pd.DataFrame:
    """One overlap from those with each block: a word hit by any block is hit."""
    rows = []
    for blocks in blocks_of_texts:
        hit, items = np.zeros(blocks[0]["n_words"], dtype=bool), set()
        for b in blocks:
            for start, end in zip(b["runs"][::2], b["runs"][1::2]):
                hit[start:end] = True
            items.update(b["items"])
        rows.append((len(hit), int(hit.sum()), _runs(hit), sorted(items)))
    return pd.DataFrame(rows, columns=["n_words", "n_hit", "runs", "items"])


def is_contaminated(overlap: Column) -> Column:
    return (overlap["n_hit"] > 0) & (overlap["n_hit"] * CONTAMINATED_ONE_IN >= overlap["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated rows; all columns and all other texts stay as they are."""
    return with_overlap(docs, benchmark).where(~is_contaminated(F.col(FOUND))).drop(FOUND)


def cut_runs(text: bytes, runs: list[int]) -> bytes:
    """``text`` without the words of ``runs`` and what stands between them."""
    spans = [m.span() for m in _SPAN_WORD.finditer(text)]
    kept, at = [], 0
    for start, end in zip(runs[::2], runs[1::2]):
        kept.append(text[at : spans[start][0]])
        at = spans[end - 1][1]
    return b"".join(kept) + text[at:]


def remove_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the benchmark passages cut out of their texts; no row is dropped."""

    @F.pandas_udf("string")
    def cut(texts, runs):
        return texts.combine(runs, lambda t, r: cut_runs(t.encode(), list(r)).decode() if t and r is not None and len(r) else t)

    return with_overlap(docs, benchmark).withColumn("text", cut("text", F.col(FOUND)["runs"])).drop(FOUND)


def report_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in passages of ``benchmark``, and of which items.

    One row per row of ``documents``; a null or empty text has no words and is clean.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_overlap(docs, read_table(spark, data_dir, "benchmark"), "o").select(
        "doc_id",
        "o.n_words",
        "o.n_hit",
        F.size("o.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("o.items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("o")).alias("contaminated"),
    )
