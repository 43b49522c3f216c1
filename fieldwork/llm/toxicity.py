"""Toxicity scores from a weighted lexicon matched over folded text.

Texts are folded first: lower case, look-alike letters of other scripts to
Latin, digits and signs that stand for letters inside a word to those letters.
An Aho-Corasick automaton then finds all lexicon entries at word starts in one
pass, whatever the size of the lexicon. Matches inside exception phrases do not
count. The weights found are added up and divided by the square root of the
number of words, so that a long text needs more of them than a short one.

Entries are word starts learnt from labelled documents, so that endings of a
word need no entries of their own.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.texts import is_held_out, labelled_sample, per_text, read_table

#: Cyrillic and Greek letters that look like Latin ones, and the Latin ones.
LOOK_ALIKES = str.maketrans("аеорсухіјѕԁһкмтвнαεορνικτυχ", "aeopcyxijsdhkmtbhaeopviktux")
#: Digits and signs written in place of letters inside words.
SUBSTITUTES = str.maketrans("013457@$", "oieastas")
#: Harmless phrases that hold lexicon words.
EXCEPTIONS = ("trash can", "trash bin", "clown fish")

_MIXED = re.compile(r"[^\W\d_]+[0-9@$][\w@$]*|[0-9@$]+[^\W\d_][\w@$]*")
_SIGNS = re.compile(r"[0-9@$]")
_WORD = re.compile(r"[^\W\d_]+")

SAMPLE_ROWS = 12_000
#: A word start must stand in so many toxic documents of the sample, and in this share of them.
MIN_DOCS, MIN_SHARE = 5, 0.01
STEM_LENGTHS = range(4, 13)
CUT_SCORE = 0.3


def fold(text: str) -> str:
    """Lower-case ``text`` with look-alike letters and in-word substitutes undone."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        text = unicodedata.normalize("NFKC", text).lower().translate(LOOK_ALIKES)
    text = text.lower()
    if _SIGNS.search(text):
        text = _MIXED.sub(lambda m: m[0].translate(SUBSTITUTES), text)
    return text


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` by word start; ``cut``: the weight per root word count that scores ``CUT_SCORE``."""

    weights: dict[str, float]
    cut: float = 1.0
    exceptions: tuple[str, ...] = EXCEPTIONS

    def scorer(self) -> Callable[[bytes], tuple[float, float, int]]:
        """A function from a text to its score, its weight per root word count and its number of matches."""
        automaton = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            automaton.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            automaton.add_word(phrase, (len(phrase), None))
        automaton.make_automaton()
        far = self.cut * (1 - CUT_SCORE) / CUT_SCORE

        def score(text: bytes) -> tuple[float, float, int]:
            if not self.weights or not text:
                return 0.0, 0.0, 0
            folded = fold(text.decode("utf-8", "replace"))
            found, excepted = {}, []
            for end, (length, weight) in automaton.iter(folded):
                start = end - length + 1
                if start and folded[start - 1].isalpha():
                    continue
                if weight is None:
                    excepted.append((start, end))
                else:
                    found[start] = max(weight, found.get(start, 0.0))
            if not found:
                return 0.0, 0.0, 0
            counted = [w for at, w in found.items() if not any(a <= at <= b for a, b in excepted)]
            level = sum(counted) / math.sqrt(len(text.split()))
            return level / (level + far), level, len(counted)

        return score


def _stem_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Labelled texts to the number of toxic and other documents that hold each word start."""
    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            words = set(_WORD.findall(fold(text or "")))
            counts[int(label > 0)].update({w[:k] for w in words for k in STEM_LENGTHS if len(w) >= k})
    toxic, other = counts[1], counts[0]
    stems = list(toxic.keys() | other.keys())
    for at in range(0, len(stems), 50_000):
        part = stems[at : at + 50_000]
        yield pd.DataFrame({"stem": part, "toxic": [toxic[s] for s in part], "other": [other[s] for s in part]})


def _lexicon(rows: list[tuple[str, int, int]], n_toxic: int, n_other: int) -> dict[str, float]:
    """Word starts with their log odds of standing in a toxic document.

    Of a chain of word starts the longest that keeps nearly all the documents of
    the shorter ones is taken, and none that begins with an entry already taken.
    """
    docs = {stem: toxic for stem, toxic, _ in rows}
    odds = {}
    for stem, toxic, other in rows:
        level = math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((other + 0.5) / (n_other + 1))
        if level - 1.5 * math.sqrt(1 / (toxic + 0.5) + 1 / (other + 0.5)) >= 2:
            odds[stem] = level
    longer: dict[str, str] = {}
    for stem in sorted(odds):
        short = stem[:-1]
        if short in odds and docs[stem] >= 0.9 * docs[short] and docs[stem] > docs.get(longer.get(short, ""), 0):
            longer[short] = stem
    taken: dict[str, float] = {}
    for stem in sorted(odds, key=lambda s: (len(s), s)):
        if any(stem[:k] in taken for k in range(1, len(stem))):
            continue
        while stem in longer:
            stem = longer[stem]
        taken[stem] = odds[stem]
    return taken


def _best_cut(levels: list[tuple[float, int]]) -> float:
    """The level that parts toxic from other texts with the best balanced accuracy."""
    levels = sorted(levels)
    n_toxic = sum(t for _, t in levels)
    n_other = len(levels) - n_toxic
    if not n_toxic or not n_other:
        return 1.0
    best, cut, below_toxic, below_other = 0.0, 1.0, 0, 0
    for (level, toxic), (following, _) in zip(levels, levels[1:]):
        below_toxic += toxic
        below_other += 1 - toxic
        accuracy = below_other / n_other + 1 - below_toxic / n_toxic
        if following > level and accuracy > best:
            best, cut = accuracy, (level + following) / 2
    return cut


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn the lexicon and the cut from at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``. Without both kinds of labels the
    lexicon is empty and every text scores 0.
    """
    sample = labelled_sample(docs, labels, "toxic", max_rows).persist()
    try:
        sizes = dict(sample.groupBy((F.col("label") > 0).alias("toxic")).count().collect())
        n_toxic, n_other = sizes.get(True, 0), sizes.get(False, 0)
        counts = sample.select("text", "label").mapInPandas(_stem_counts, "stem string, toxic long, other long")
        rows = (
            counts.groupBy("stem")
            .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
            .where((F.col("toxic") >= max(MIN_DOCS, MIN_SHARE * n_toxic)) & (F.col("toxic") * n_other > F.col("other") * n_toxic * 7))
            .collect()
        )
        model = ToxicityModel(_lexicon([tuple(r) for r in rows], n_toxic, n_other))
        levels = sample.select(toxicity(model)("text").alias("t"), "label").select("t.level", "label").collect()
        return ToxicityModel(model.weights, _best_cut([(x, int(t > 0)) for x, t in levels]))
    finally:
        sample.unpersist()


def toxicity(model: ToxicityModel) -> Callable[[str], Column]:
    """A column function: text to ``score`` (0 to 1), ``level`` and ``n_matches``."""
    return per_text("score double, level double, n_matches long", model.scorer)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the rows whose text scores ``CUT_SCORE`` or more; all columns stay as they are.

    Null and empty texts score 0 and stay.
    """
    return docs.where(toxicity(model)("text")["score"] < CUT_SCORE)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, with a lexicon learnt from three quarters of the labels.

    One row per row of ``documents``; null and empty texts score 0.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", toxicity(model)("text").alias("t"))
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "t.score",
        (F.col("t.score") >= CUT_SCORE).cast("int").alias("predicted"),
        "t.n_matches",
    )
