"""Removal of long passages that repeat within or between documents, byte for byte.

Every byte covered by a string of ``LENGTH`` bytes that also starts earlier goes.
Comparing all suffixes of a corpus with each other can't be spread over machines
as it is, so equal strings are first brought together:

1. Of the short grams in each window of ``LENGTH`` bytes, the one with the least
   hash names the window. Equal windows have equal names. Neighbouring windows
   mostly share one and form a cell, so there is about one row for every 30 bytes.
2. A cell that occurs earlier as a whole is covered. Cells are left to compare
   only where different ones share a name: at the ends of repeated passages.
3. These cells come together by name. Within a task, repeated strings among them
   are found by merging Burrows-Wheeler transforms (see ``bwt``).

Earlier means a smaller ``doc_id``, or the same one and an earlier start. Rows
that repeat an id and its text are the same document. A missing id comes first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.llm.bwt import common_prefix_groups
from fieldwork.llm.texts import read_table, stored

LENGTH = 100
GRAM = 32
#: Bytes of text hashed at once, and of cells compared at once unless one name has more.
HASH_BYTES, MERGE_BYTES = 1 << 17, 1 << 17
ROWS_AT_ONCE = 20_000
#: A cell's place is its start times this, plus its number of windows, which can't reach it.
PLACE = 128
NO_ID = -(1 << 63)

_FACTOR = 0xD6E8FEB86659FD93


def _gram_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each place, by doubling."""
    part = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    size, factor, whole, done = 1, _FACTOR, None, 0
    while length:
        if length & 1:
            whole = part if whole is None else whole[: len(part) - done] * np.uint64(factor) + part[done:]
            done += size
        length >>= 1
        if length:
            part = part[:-size] * np.uint64(factor) + part[size:]
            size, factor = 2 * size, factor * factor % (1 << 64)
    whole = (whole ^ (whole >> np.uint64(32))) * np.uint64(_FACTOR)
    return whole ^ (whole >> np.uint64(29))


def _least_within(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def find_cells(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Cells of some texts: number of the text, name, hash of the cell, and place."""
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    joined = b"".join(texts)
    if len(joined) < LENGTH:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(4))
    # A gram's place in the low half: of equal grams the first names the window, and a cell ends where
    # another gram takes over. So equal windows never share a cell, not even in periodic text.
    hashes = _gram_hashes(np.frombuffer(joined, dtype=np.uint8), GRAM)
    grams = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    names = _least_within(grams, LENGTH - GRAM + 1)
    begins = np.cumsum(lengths) - lengths
    new = np.empty(len(names), dtype=bool)
    new[0], new[1:] = True, names[1:] != names[:-1]
    new[begins[begins < len(names)]] = True
    starts = np.flatnonzero(new)
    text = np.searchsorted(begins, starts, side="right") - 1
    last = begins[text] + lengths[text] - LENGTH + 1  # windows must not leave their text
    ends = np.minimum(np.append(starts[1:], len(names)), last)
    inside = ends > starts
    text, starts, ends = text[inside], starts[inside], ends[inside]
    view, tail = memoryview(joined), LENGTH - 1
    cells = [xxhash.xxh64_intdigest(view[a : b + tail]) for a, b in zip(starts.tolist(), ends.tolist())]
    return (
        text,
        hashes[names[starts] & np.uint64(0xFFFFFFFF)].view(np.int64),
        np.array(cells, dtype=np.uint64).view(np.int64),
        (starts - begins[text]) * PLACE + ends - starts,
    )


def _cells_of_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sizes = batch["text"].map(len).cumsum() // HASH_BYTES
        for _, part in batch.groupby(sizes.to_numpy()):
            text, name, cell, place = find_cells(part["text"].tolist())
            ids, hashes = part["id"].to_numpy()[text], part["text_hash"].to_numpy()[text]
            yield pd.DataFrame({"name": name, "cell": cell, "id": ids, "text_hash": hashes, "place": place})


def _cut_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents with lists of cells to rows with the bytes of each cell."""
    names = ["name", "start", "bytes", "id", "text_hash"]
    for batch in batches:
        rows = []
        for text, cells, doc, text_hash in zip(batch["text"], batch["cells"], batch["id"], batch["text_hash"]):
            for c in cells:
                start, n = divmod(c["place"], PLACE)
                rows.append((c["name"], start, text[start : start + n + LENGTH - 1], doc, text_hash))
                if len(rows) == ROWS_AT_ONCE:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
        if rows:
            yield pd.DataFrame(rows, columns=names)


def _trim_cells(cells: pd.DataFrame) -> pd.DataFrame:
    """Cells without the windows at either end, or altogether, whose hash no other window has.

    Equal windows have equal hashes, so no repeated string is lost.
    """
    windows = cells["bytes"].map(len).to_numpy() - LENGTH + 1
    begins = np.cumsum(windows + LENGTH - 1) - windows - LENGTH + 1
    cell = np.repeat(np.arange(len(cells)), windows)
    within = np.arange(len(cell)) - np.repeat(np.cumsum(windows) - windows, windows)
    hashes = _gram_hashes(np.frombuffer(b"".join(cells["bytes"]), dtype=np.uint8), LENGTH)[begins[cell] + within]
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    shared = np.zeros(len(cell), dtype=bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    cell, within = cell[shared], within[shared]
    left, first = np.unique(cell, return_index=True)
    low, high = within[first], within[np.append(first[1:], len(cell)) - 1] if len(left) else within[first]
    kept = cells.iloc[left]
    parts = [b[i : j + LENGTH] for b, i, j in zip(kept["bytes"], low.tolist(), high.tolist())]
    return kept.assign(start=kept["start"].to_numpy() + low, bytes=parts)


def _repeated_spans(cells: pd.DataFrame) -> pd.DataFrame:
    """The parts of cells covered by strings that also start earlier."""
    cells = _trim_cells(cells)
    if cells.empty:
        return pd.DataFrame({c: np.zeros(0, dtype=np.int64) for c in ("id", "text_hash", "start", "end")})
    lengths = cells["bytes"].map(len).to_numpy() + 1
    begins = np.cumsum(lengths) - lengths
    at, group = common_prefix_groups(cells["bytes"].tolist(), LENGTH)
    cell = np.searchsorted(begins, at, side="right") - 1
    ids, start = cells["id"].to_numpy()[cell], cells["start"].to_numpy()[cell] + at - begins[cell]
    order = np.lexsort((start, ids, group))
    cell, group, ids, start = cell[order], group[order], ids[order], start[order]
    first = np.searchsorted(group, group)
    later = (ids != ids[first]) | (start != start[first])
    cell, start = cell[later], start[later]
    order = np.lexsort((start, cell))
    cell, start = cell[order], start[order]
    new = np.ones(len(cell), dtype=bool)
    new[1:] = (cell[1:] != cell[:-1]) | (start[1:] != start[:-1] + 1)
    ends = np.append(np.flatnonzero(new)[1:], len(cell)) - 1
    cell = cell[new]
    return pd.DataFrame({
        "id": cells["id"].to_numpy()[cell],
        "text_hash": cells["text_hash"].to_numpy()[cell],
        "start": start[new],
        "end": start[ends[: len(cell)]] + LENGTH,
    })


def _compare_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cells in the order of their names to repeated spans, some whole names at a time."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += int(batch["bytes"].map(len).sum())
        if size < MERGE_BYTES or waiting[0]["name"].iat[0] == batch["name"].iat[-1]:
            continue
        cells = pd.concat(waiting, ignore_index=True)
        names = cells["name"].to_numpy()
        # The last name may go on in the next batch.
        cuts = np.append(0, np.flatnonzero(names[1:] != names[:-1]) + 1)
        sizes = np.append(0, np.cumsum(cells["bytes"].map(len).to_numpy()))
        begin = 0
        for cut in cuts[1:].tolist():
            if sizes[cut] - sizes[begin] >= MERGE_BYTES or cut == cuts[-1]:
                yield _repeated_spans(cells.iloc[begin:cut])
                begin = cut
        waiting, size = [cells.iloc[begin:]], int(sizes[-1] - sizes[begin])
    if waiting:
        yield _repeated_spans(pd.concat(waiting, ignore_index=True))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``id, text_hash, spans`` of each document with repeated parts.

    ``docs`` has ``id, text_hash`` and ``text`` as bytes. ``spans`` may overlap;
    they are byte positions. The join keeps all columns of ``docs``: a caller's
    join with the same ``docs`` then reads the same shuffled texts.
    """
    texts = docs.select("id", "text_hash", "text")
    cells = texts.where(F.octet_length("text") >= LENGTH).mapInPandas(
        _cells_of_rows, "name long, cell long, id long, text_hash int, place long"
    )
    by_name = Window.partitionBy("name")
    judged = (
        cells.repartition("name")
        .withColumn("nth", F.dense_rank().over(Window.partitionBy("name", "cell").orderBy("id", "place")))
        .withColumn("several", F.min("cell").over(by_name) != F.max("cell").over(by_name))
        .where("nth > 1 or several")
    )
    start = F.floor(F.col("place") / PLACE)
    end = start + F.col("place") % PLACE + LENGTH - 1
    # One list per document: whole cells to remove, and cells to compare.
    listed = stored(
        judged.groupBy("id", "text_hash").agg(
            F.collect_list(F.when(F.col("nth") > 1, F.struct(start.cast("int").alias("start"), end.cast("int").alias("end")))).alias("spans"),
            F.collect_list(F.when(F.col("nth") == 1, F.struct("name", "place"))).alias("cells"),
        )
    )
    whole = listed.select("id", "text_hash", F.explode("spans").alias("span")).select("id", "text_hash", "span.*")
    compared = (
        docs.join(listed.where(F.size("cells") > 0).drop("spans"), ["id", "text_hash"])
        .mapInPandas(_cut_cells, "name long, start int, bytes binary, id long, text_hash int")
        .repartition("name")
        .sortWithinPartitions("name")
        .mapInPandas(_compare_cells, "id long, text_hash int, start int, end int")
    )
    return whole.union(compared).groupBy("id", "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def merge_spans(spans) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in (spans if spans is not None else ())):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def cut_spans(text: bytes, merged: list[tuple[int, int]]) -> bytes:
    at, kept = 0, []
    for start, end in merged:
        kept.append(text[at:start])
        at = end
    return b"".join(kept) + text[at:]


def _with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``spans``; the texts are shuffled once for both uses."""
    return docs.join(repeated_spans(docs), ["id", "text_hash"], "left")


def _keyed_text() -> list[Column]:
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
        F.hash("text").alias("text_hash"),
        F.col("text").cast("binary").alias("text"),
    ]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the repeated parts of their texts.

    All rows and other columns stay as they are; a text may become empty. A
    character of which only some bytes repeat goes with them.
    """

    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([
            None if t is None else cut_spans(t, merge_spans(s)).decode("utf-8", "ignore")
            for t, s in zip(texts, spans)
        ], dtype=object)

    rest = F.struct(*(c for c in docs.columns if c != "text")).alias("row")
    found = _with_spans(docs.select(*_keyed_text(), rest))
    text = F.when(F.col("spans").isNull(), F.col("text").cast("string")).otherwise(F.pandas_udf(cut, "string")("text", "spans"))
    cleaned = found.select("row", text.alias("text"))
    return cleaned.select(*("text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def report_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of repeated passages takes from each document.

    One row per row of ``documents``. A null text is empty.
    """

    def digest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            text, merged = text or b"", merge_spans(found)
            kept = cut_spans(text, merged)
            rows.append((len(text), len(text) - len(kept), len(merged), hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    docs = read_table(spark, data_dir, "documents").select(*_keyed_text())
    cut = F.pandas_udf(digest, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    doc_id = F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id")
    return _with_spans(docs).select(doc_id, cut("text", "spans").alias("r")).select("doc_id", "r.*")
