"""Licence notices and identifier tags in texts.

One Aho-Corasick automaton finds all notice phrases, and the words of identifier
tags, in a text's words. Only a text that has a tag is looked at again: the
expression after the tag is put into postfix order by a shunting-yard parser and
evaluated, so that ``MIT OR GPL-3.0`` may be used freely and ``MIT AND GPL-3.0``
may not.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.texts import per_text, plain_words, read_table

#: Phrases whose places are counted, and their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further notice phrases as plain words, with the identifier that they stand for.
NOTICE_PHRASES = {
    "apache license version 2 0": "apache-2.0",
    "bsd license": "bsd",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nc 4 0": "cc-by-nc-4.0",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "general public license version 2": "gpl-2.0",
    "general public license version 3": "gpl-3.0",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
#: Beginnings of the identifiers of licences that allow use with little more than attribution.
PERMISSIVE = ("0bsd", "apache", "bsd", "cc-by-4", "cc0", "isc", "mit", "unlicense", "zlib")
TAG = "spdx license identifier"

_EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_BINDS = {"or": 1, "and": 2, "with": 3}


def to_postfix(expression: str) -> list[str]:
    """The tokens of a licence expression in postfix order, in lower case.

    Reading stops where a token can't follow the one before it, as at the end of
    a comment, and brackets left open are closed there.
    """
    out, waiting, after_name = [], [], False
    for token in map(str.lower, _TOKEN.findall(expression)):
        if token == "(" and not after_name:
            waiting.append(token)
        elif token == ")" and after_name and "(" in waiting:
            while waiting[-1] != "(":
                out.append(waiting.pop())
            waiting.pop()
        elif token in _BINDS and after_name:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[token]:
                out.append(waiting.pop())
            waiting.append(token)
            after_name = False
        elif token not in _BINDS and token not in "()" and not after_name:
            out.append(token)
            after_name = True
        else:
            break
    while waiting and not after_name:  # brackets without content, and the operator before them
        after_name = waiting.pop() in _BINDS
    return out + [t for t in reversed(waiting) if t != "("]


def is_permissive(postfix: Iterable[str]) -> tuple[bool, set[str]]:
    """Whether an expression allows permissive use, and the licences that it names.

    Of licences joined by ``or`` one may be chosen; those joined by ``and`` all
    bind. An exception after ``with`` doesn't make a licence permissive.
    """
    values: list[bool] = []
    names: set[str] = set()
    exceptions: set[str] = set()
    stack: list[str] = []
    for token in postfix:
        if token in _BINDS:
            right, left = values.pop(), values.pop()
            right_name, left_name = stack.pop(), stack.pop()
            if token == "with":
                exceptions.add(right_name)
            values.append(left if token == "with" else left or right if token == "or" else left and right)
            stack.append(left_name)
        else:
            names.add(token)
            values.append(token.startswith(PERMISSIVE))
            stack.append(token)
    return bool(values and values[-1]), names - exceptions


def _scanner() -> Callable[[bytes], tuple]:
    phrases: dict[str, tuple[str | None, str | None]] = {p: (label, None) for p, label in BASE_PHRASES.items()}
    phrases |= {p: (None, label) for p, label in NOTICE_PHRASES.items()} | {TAG: (None, None)}
    automaton = ahocorasick.Automaton()
    for phrase, labels in phrases.items():
        automaton.add_word(f" {phrase} ", (len(phrase.split()), *labels))
    automaton.make_automaton()

    def scan(text: bytes) -> tuple:
        words = plain_words(text)
        joined = f" {b' '.join(words).decode('latin-1')} "
        base, own, starts, tagged = set(), set(), [], False
        n_seen, at = -1, 0  # spaces up to the last match, less the first, are words passed
        for end, (length, base_label, label) in automaton.iter(joined):
            n_seen, at = n_seen + joined.count(" ", at, end + 1), end + 1
            if base_label:
                base.add(base_label)
                starts.append(n_seen - length)
            elif label:
                own.add(label)
            else:
                tagged = True
        usable, expressions = None, []
        if tagged:
            for found in _EXPRESSION.findall(text.decode("utf-8", "replace")):
                if postfix := to_postfix(found):
                    allowed, names = is_permissive(postfix)
                    usable = allowed if usable is None else usable and allowed
                    own |= names
                    expressions.append(" ".join(postfix))
        if usable is None and base | own:
            usable = all(label.startswith(PERMISSIVE) for label in base | own)
        score = 1 - 0.5 ** len(base | own) * (0.1 if expressions else 1)
        return (
            len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | own)), score, usable, expressions,
        )

    return scan


def licence_notices() -> Callable[[str], Column]:
    """A column function: text to the licence notices found in it.

    ``score`` is 0 without any notice and nears 1 with tags and several labels.
    ``permissive`` is null without a notice. ``expressions`` are in postfix order.
    """
    return per_text(
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string,"
        " score double, permissive boolean, expressions array<string>",
        _scanner,
    )


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of each document.

    One row per row of ``documents``; null and empty texts have no words and no labels.
    """
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", licence_notices()("text").alias("found")).select("doc_id", "found.*")
