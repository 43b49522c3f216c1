"""Language identification with error-correcting output codes.

Each language has a codeword of bits. For each bit a binary classifier over
hashed character trigrams tells the languages with that bit set from the others.
A text's language is the one whose codeword loses least against the classifiers'
margins, where bits that separate the languages well count for more. One wrong
bit is outvoted by the others; a text near two codewords is ambiguous.

Training is one pass that counts trigrams by language over all labelled texts;
all classifiers follow from these counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.texts import is_held_out, per_text, read_table

BINS_BITS = 14
UNKNOWN = "und"
#: A text whose best language is less likely than this is ambiguous.
CLEAR_SCORE = 0.8
#: Margins are mean log odds per trigram; so many trigrams' worth of evidence are weighed.
EVIDENCE = 60.0

_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_CHUNK = 1 << 18


def trigram_bins(text: bytes) -> Iterator[np.ndarray]:
    """The hashed bins of all byte trigrams of ``text``, without digits and punctuation, in chunks."""
    data = np.frombuffer(b" " + text.lower().translate(_LETTERS) + b" ", dtype=np.uint8)
    for at in range(0, len(data) - 2, _CHUNK):
        part = data[at : at + _CHUNK + 2].astype(np.uint32)
        code = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        yield code * np.uint32(2654435761) >> np.uint32(32 - BINS_BITS)


def codewords(n: int) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` languages.

    Up to seven languages get every way of parting them in two; more get random
    halves, fifteen for each doubling of their number.
    """
    if n <= 7:
        splits = np.arange(1, max(2, 1 << (n - 1)))
        return np.where(splits[None, :] >> np.arange(n)[:, None] & 1, 1.0, -1.0)
    width = 15 * int(np.ceil(np.log2(n)))
    half = np.where(np.arange(n) % 2, 1.0, -1.0)
    rng = np.random.default_rng(n)
    return np.stack([rng.permutation(half) for _ in range(width)], axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: log odds by bin and bit; ``code``: codewords by language; ``trust``: weight of each bit."""

    languages: list[str]
    weights: np.ndarray
    code: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[str, float, bool]:
        loss = np.logaddexp(0, -EVIDENCE * self.code * margins) @ self.trust
        likely = np.exp(loss.min() - loss)
        best, score = int(loss.argmin()), float(1 / likely.sum())
        return self.languages[best], score, score < CLEAR_SCORE

    def predictor(self) -> Callable[[bytes], tuple[str, float, bool]]:
        def predict(text: bytes) -> tuple[str, float, bool]:
            if not self.languages or not any(map(str.isalpha, text.decode("utf-8", "replace"))):
                return UNKNOWN, 0.0, True
            total, n = np.zeros(self.weights.shape[1]), 0
            for bins in trigram_bins(text):
                total += self.weights[bins].sum(axis=0, dtype=np.float64)
                n += len(bins)
            return self.decode(total / n)

        return predict


def _count_trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"]):
            own = counts.setdefault(lang, np.zeros(1 << BINS_BITS, dtype=np.int64))
            for bins in trigram_bins(text):
                own += np.bincount(bins, minlength=len(own))
    for lang, own in counts.items():
        bins = np.flatnonzero(own)
        yield pd.DataFrame({"lang": lang, "bin": bins, "n": own[bins]})


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from all rows of ``docs (text, lang)`` with both values.

    What reaches the driver is one count for each language and bin. Without any
    labelled text every prediction is ``UNKNOWN``.
    """
    texts = docs.where("text is not null and lang is not null").select(F.col("text").cast("binary").alias("text"), "lang")
    rows = (
        texts.mapInPandas(_count_trigrams, "lang string, bin int, n long")
        .groupBy("lang", "bin")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), 1 << BINS_BITS))
    counts[rows["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(dtype=int), rows["bin"].to_numpy()] = rows["n"]
    # Each language counts alike, however many texts it has.
    shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    code = codewords(len(languages)) if languages else np.zeros((0, 1))
    chosen = (code > 0).astype(float)
    inside = shares.T @ (chosen / np.maximum(chosen.sum(axis=0), 1))
    outside = shares.T @ ((1 - chosen) / np.maximum((1 - chosen).sum(axis=0), 1))
    weights = np.log(np.maximum(inside, 1e-12)) - np.log(np.maximum(outside, 1e-12))
    trust = ((inside - outside) * weights).sum(axis=0)
    return LanguageModel(languages, weights.astype(np.float32), code, trust / max(trust.sum(), 1e-12) * len(trust))


def language_of(model: LanguageModel) -> Callable[[str], Column]:
    """A column function: text to ``lang_pred``, ``score`` and ``ambiguous``."""
    return per_text("lang_pred string, score double, ambiguous boolean", model.predictor)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from three quarters of them.

    One row per row of ``documents``; null texts and texts without a letter are ``und`` with score 0.
    """
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~is_held_out()))
    found = docs.select("doc_id", language_of(model)("text").alias("l"))
    return found.select("doc_id", is_held_out().alias("held_out"), "l.lang_pred", "l.score", "l.ambiguous")
