"""Removal of repeated passages against a search of all earlier strings."""

from __future__ import annotations

import random

import pytest

from fieldwork.llm import bwt, repeats


def equal_substrings(strings, length):
    places, offset = {}, 0
    for s in strings:
        for i in range(len(s) - length + 1):
            places.setdefault(s[i : i + length], []).append(offset + i)
        offset += len(s) + 1
    return sorted(p for p in places.values() if len(p) > 1)


@pytest.mark.parametrize(("length", "shard_bytes"), [(3, 20), (5, 50), (10, 40), (7, 1000)])
def test_merged_transforms_find_all_equal_substrings(monkeypatch, length, shard_bytes):
    monkeypatch.setattr(bwt, "SHARD_BYTES", shard_bytes)
    rng = random.Random(length)
    for _ in range(40):
        strings = [bytes(rng.choice(b"ab\x00\xc3") for _ in range(rng.randint(0, 25))) for _ in range(rng.randint(1, 12))]
        strings += [b"abababababababababab"] * rng.randint(0, 3)
        groups = {}
        for at, group in zip(*(x.tolist() for x in bwt.common_prefix_groups(strings, length))):
            groups.setdefault(group, []).append(at)
        assert sorted(map(sorted, groups.values())) == equal_substrings(strings, length)


def without_repeats(rows):
    """What is left of each ``(id, text)``, by looking up every string of 100 bytes."""
    first = {}
    texts = sorted((doc, (text or "").encode()) for doc, text in rows)
    for doc, text in texts:
        for i in range(len(text) - 99):
            first[text[i : i + 100]] = min(first.get(text[i : i + 100], (doc, i)), (doc, i))
    kept = {}
    for doc, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - 99):
            if first[text[i : i + 100]] < (doc, i):
                gone[i : i + 100] = b"\1" * 100
        kept[doc] = bytes(c for c, g in zip(text, gone) if not g)
    return kept


def test_repeated_passages_go_and_the_first_stays(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    shared = prose(60)
    rows = [(i, prose(rng.randint(0, 60)) + shared[rng.randint(0, 9) :] + prose(20)) for i in range(25)]
    rows += [(25, None), (26, ""), (27, "x" * 5000), (28, "short"), (29, rows[3][1]), (30, "abcdefghi" * 60), (31, shared[:99])]
    docs = spark.createDataFrame([(i, t, "other") for i, t in rows], "doc_id long, text string, spans string")
    cleaned = repeats.remove_repeats(docs)
    assert cleaned.columns == docs.columns
    found = {r.doc_id: r.text for r in cleaned.collect()}
    assert found.pop(25) is None
    want = without_repeats(rows)
    assert {i: t.encode() for i, t in found.items()} == {i: t.decode("utf-8", "ignore").encode() for i, t in want.items() if i != 25}


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert repeats.remove_repeats(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(map(str, range(100)))
    rows = repeats.remove_repeats(spark.createDataFrame([(1, text), (1, text), (None, text)], schema)).collect()
    assert sorted(len(r.text) for r in rows) == [0, 0, len(text)]  # a missing id comes first
