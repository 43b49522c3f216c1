"""Repeated substrings of many strings, by merging Burrows-Wheeler transforms.

The strings are dealt to shards. Each shard's suffixes are sorted on their own,
which gives its Burrows-Wheeler transform: the character before each suffix, in
the order of the suffixes. The transforms are then merged without comparing
suffixes of different shards (Holt and McMillan, 2014). An interleave says which
shard each place of the merged order belongs to. One refinement deals the places
out by the character before them, and afterwards the order is right for one
character more. Where the places of two neighbours first part, their common
prefix ends (Egidi and Manzini, 2017), so after ``length`` refinements those not
parted share a prefix of that length.
"""

from __future__ import annotations

import numpy as np

SHARD_BYTES = 1 << 15


def sort_suffixes(text: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The suffixes of a shard in order. ``text`` has a 0 after each string; ``left`` counts the bytes up to it."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    key = np.zeros(n, dtype=np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | np.where(left > i, padded[i : n + i], 0)
    known, places = 8, np.arange(n)
    while True:
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
        if known > left.max():
            return order
        after = np.where(left > known, rank[np.minimum(places + known, n - 1)], 0)
        key, known = rank * (n + 1) + after, 2 * known


def common_prefix_groups(strings: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which substrings of ``length`` bytes are equal.

    Returns ``at`` and ``group``: places in the strings joined with one byte
    between them, and a number that equal substrings share. Only substrings that
    occur at least twice are returned.
    """
    shards, size = [[]], 0
    for s in strings:
        if size + len(s) > SHARD_BYTES and shards[-1]:
            shards.append([])
            size = 0
        shards[-1].append(s)
        size += len(s) + 1
    before, suffixes, lefts, offset = [], [], [], 0
    for shard in shards:
        text = np.frombuffer(b"\xff".join(shard) + b"\xff", dtype=np.uint8) + np.uint8(1)  # UTF-8 has no FF
        lengths = np.fromiter(map(len, shard), dtype=np.int64) + 1
        left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(text)) - 1
        order = sort_suffixes(text, left)
        before.append(text[order - 1])
        suffixes.append(order + offset)
        lefts.append(left)
        offset += len(text)
    before, suffixes, left = map(np.concatenate, (before, suffixes, lefts))
    kind = np.uint8 if len(shards) <= 256 else np.uint16 if len(shards) <= 65536 else np.int64
    first = np.repeat(np.arange(len(shards), dtype=kind), [len(s) for s in shards])  # the empty suffixes, in order
    interleave = np.repeat(np.arange(len(shards), dtype=kind), [sum(map(len, s)) + len(s) for s in shards])
    parted = np.zeros(offset, dtype=bool)
    character = np.empty(offset, dtype=np.uint8)
    for _ in range(length):
        character[np.argsort(interleave, kind="stable")] = before
        dealt = np.argsort(character, kind="stable")
        block = np.cumsum(parted, dtype=np.int32)[dealt]
        symbol = character[dealt]
        interleave = interleave[dealt]
        interleave[: len(first)] = first
        parted[1:] = (block[1:] != block[:-1]) | (symbol[1:] != symbol[:-1])
    place = np.empty(offset, dtype=np.int64)
    place[np.argsort(interleave, kind="stable")] = suffixes
    group = np.cumsum(parted, dtype=np.int64)
    whole = left[place] >= length
    place, group = place[whole], group[whole]
    shared = np.bincount(group, minlength=1)[group] > 1
    return place[shared], group[shared]
