"""SentencePiece encoding and decoding of texts with a given vocabulary.

A text is cut into the pieces with the best total log score (Viterbi). The
pieces that can begin at a place are read off a double-array trie, one addition
and one comparison for each byte. Characters that no piece covers become byte
pieces, so that every text can be decoded again exactly.

No piece of the usual vocabularies crosses from a word into the next, so words
are cut on their own and remembered. Where a vocabulary has such pieces, whole
texts are cut.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.texts import read_table

MARK = "▁"
_MARK = MARK.encode()
#: Latin letters, cut apart from what stands around them, and a piece that would forbid it.
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_WORD = re.compile(f"{MARK}*[{_LATIN}]+|{MARK}*[^{_LATIN}{MARK}\n]+|{MARK}+|\n+")
_WHOLE = re.compile("(?s:.+)")
_CROSSING = re.compile(f"[^{MARK}]{MARK}|[{_LATIN}][^{_LATIN}]|[^{_LATIN}{MARK}][{_LATIN}]|\n.|.\n", re.DOTALL)
#: How much worse than the worst piece a character without a piece scores.
UNKNOWN_PENALTY = 10.0
#: Words remembered by a task.
MAX_WORDS = 250_000
#: Characters of text cut into words, and of new words cut into pieces, at once.
TEXT_CHARS, BLOCK_CHARS = 1_000_000, 100_000
#: Words of more bytes are cut one at a time.
LONG_WORD = 1000


@dataclass(frozen=True)
class Vocabulary:
    """``pieces``: bytes by id; ``scores``: log scores by id; ``byte_ids``: the id of each single-byte piece."""

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: list[int]
    base: np.ndarray
    check: np.ndarray
    ids: np.ndarray
    by_word: bool

    @staticmethod
    def load(model_file: str) -> Vocabulary:
        """Read a SentencePiece model with byte pieces.

        A model whose scores are only ranks, as of byte-pair merges, gets the log
        scores that Zipf's law gives these ranks.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces, byte_ids, usable = [], [0] * 256, {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[1:-1], 16)
                byte_ids[value] = i
                pieces.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i):
                pieces.append(b"")
            else:
                pieces.append(piece.replace(MARK, " ").encode())
                usable[piece.encode()] = i
        scores = np.array([model.get_score(i) for i in range(len(pieces))])
        own = np.array(list(usable.values()))
        if np.array_equal(scores[own], np.round(scores[own])):
            ranks = 1 - scores
            scores = -np.log(ranks) - np.log((1 / ranks[own]).sum())
        by_word = not any(_CROSSING.search(piece.decode()) for piece in usable)
        return Vocabulary(pieces, scores, byte_ids, *double_array(usable), by_word)


def double_array(entries: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A trie as arrays ``base, check, ids``.

    From state ``s`` byte ``b`` leads to ``t = base[s] + b`` if ``check[t] == s``.
    ``ids[t]`` is the value of the entry that ends in ``t``, or -1.
    """
    children: list[dict[int, int]] = [{}]
    values = [-1]
    for entry, value in entries.items():
        node = 0
        for byte in entry:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                values.append(-1)
            node = children[node][byte]
        values[node] = value
    size = 2 * len(children) + 4096
    free = np.ones(size, dtype=bool)
    free[0] = False  # the root
    base, state = np.zeros(len(children), dtype=np.int64), np.zeros(len(children), dtype=np.int64)
    first = 1
    # States with many children first, while there is room; an only child fits anywhere.
    for node in sorted(range(len(children)), key=lambda n: -len(children[n])):
        if not children[node]:
            break
        bytes_ = np.fromiter(children[node], dtype=np.int64)
        low = int(bytes_.min())
        while not free[first]:
            first += 1
        at = first
        while True:
            span = min(2048, size - 256 - at)
            fits = free[at : at + span].copy()
            for offset in (bytes_ - low).tolist():
                fits &= free[at + offset : at + offset + span]
            if fits.any():
                at += int(fits.argmax())
                break
            at += span
            if at >= size - 256:
                free, size = np.concatenate([free, np.ones(size, dtype=bool)]), 2 * size
        base[node] = at - low
        free[at + bytes_ - low] = False
        state[list(children[node].values())] = at + bytes_ - low
    bases, check, ids = np.zeros(size, dtype=np.int32), np.full(size, -1, dtype=np.int32), np.full(size, -1, dtype=np.int32)
    bases[state], ids[state] = base, values
    for node, own in enumerate(children):
        check[state[list(own.values())]] = state[node]
    return bases, check, ids


class Encoder:
    """Encodes texts in batches, remembering the ids of words as the bytes of 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.unknown = vocabulary.scores.min() - UNKNOWN_PENALTY
        self.byte_ids = np.array(vocabulary.byte_ids, dtype=np.int32)
        self.mark = self.byte_ids[list(_MARK)].tobytes()
        self.known: dict[str, bytes] = {}
        self.words = _WORD if vocabulary.by_word else _WHOLE
        self.trie = [array("i", part.tobytes()) for part in (vocabulary.base, vocabulary.check, vocabulary.ids)]
        self.scores = array("d", vocabulary.scores.tobytes())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. White-space markers in a text itself become byte pieces."""
        parts = [[self.words.findall(p.replace(" ", MARK)) for p in (" " + t).split(MARK)] if t else [] for t in texts]
        new = {word for text in parts for part in text for word in part} - self.known.keys()
        if len(self.known) + len(new) > MAX_WORDS:
            self.known.clear()
            new = {word for text in parts for part in text for word in part}
        self.learn(list(new))
        ids = self.known.__getitem__
        return [np.frombuffer(self.mark.join(b"".join(map(ids, p)) for p in text), dtype=np.int32) for text in parts]

    def learn(self, words: list[str]) -> None:
        block, size = [], 0
        for word in words:
            if len(word) > LONG_WORD:
                self.known[word] = self.best_pieces_of_one(word.encode())
                continue
            block.append(word)
            size += len(word)
            if size >= BLOCK_CHARS:
                self.known.update(zip(block, self.best_pieces([w.encode() for w in block])))
                block, size = [], 0
        if block:
            self.known.update(zip(block, self.best_pieces([w.encode() for w in block])))

    def best_pieces_of_one(self, word: bytes) -> bytes:
        """As ``best_pieces`` for a single word, in time and memory that grow with its length alone."""
        base, check, ids = self.trie
        scores, n = self.scores, len(word)
        best, chosen, lengths = array("d", bytes(8 * (n + 1))), array("i", bytes(4 * n)), array("i", bytes(4 * n))
        for start in range(n - 1, -1, -1):
            top, piece, length = self.unknown + best[start + 1], self.vocabulary.byte_ids[word[start]], 1
            state, at = 0, start
            while at < n:
                following = base[state] + word[at]
                if check[following] != state:
                    break
                state, at = following, at + 1
                found = ids[state]
                if found >= 0 and ((total := scores[found] + best[at]) > top or at == start + 1):
                    top, piece, length = total, found, at - start
            best[start], chosen[start], lengths[start] = top, piece, length
        out, at = array("i"), 0
        while at < n:
            out.append(chosen[at])
            at += lengths[at]
        return out.tobytes()

    def best_pieces(self, words: list[bytes]) -> list[bytes]:
        """The ids of the best pieces of each word, found for all words at once."""
        v, n = self.vocabulary, sum(map(len, words))
        text = np.frombuffer(b"".join(words), dtype=np.uint8)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = np.cumsum(lengths)
        left = np.repeat(ends, lengths) - np.arange(n)  # bytes from here to the end of the word

        # Walk the trie from every byte; column k holds the piece of k + 1 bytes that begins there.
        ids, scores = [self.byte_ids[text]], [np.full(n, self.unknown)]
        at, state, depth = np.arange(n), np.zeros(n, dtype=np.int64), 0
        while len(at):
            following = v.base[state] + text[at + depth]
            lives = v.check[following] == state
            at, state = at[lives], following[lives]
            if depth == len(ids):
                ids.append(np.full(n, -1, dtype=np.int32))
                scores.append(np.full(n, -np.inf))
            piece = v.ids[state]
            ends_here = piece >= 0
            ids[depth][at[ends_here]] = piece[ends_here]
            scores[depth][at[ends_here]] = v.scores[piece[ends_here]]
            depth += 1
            more = left[at] > depth
            at, state = at[more], state[more]

        # From the last byte of all words to the first, choose what comes next.
        best, choice, chosen = np.zeros(n + 1), np.zeros(n, dtype=np.int64), ids[0].copy()
        order = np.argsort(left, kind="stable")
        groups = np.searchsorted(left[order], np.arange(1, left.max(initial=0) + 2)).tolist()
        for length, (start, end) in enumerate(zip(groups, groups[1:]), 1):
            here = order[start:end]
            top = scores[0][here] + (best[here + 1] if length > 1 else 0)
            for more in range(1, min(length, len(ids))):
                total = scores[more][here] + (best[here + more + 1] if length > more + 1 else 0)
                better = total > top
                top[better] = total[better]
                choice[here[better]] = more
                chosen[here[better]] = ids[more][here[better]]
            best[here] = top

        # Follow the choices from the first byte of each word.
        word, at, found_in, found = np.arange(len(words)), ends - lengths, [], []
        while len(word):
            found_in.append(word)
            found.append(chosen[at])
            at = at + choice[at] + 1
            more = at < ends[word]
            word, at = word[more], at[more]
        found_in = np.concatenate(found_in)
        out = np.concatenate(found)[np.argsort(found_in, kind="stable")].tobytes()
        bounds = [0, *(4 * np.cumsum(np.bincount(found_in, minlength=len(words)))).tolist()]
        return [out[a:b] for a, b in zip(bounds, bounds[1:])]


def decode(pieces: list[bytes], ids: np.ndarray) -> str:
    """The text of ``ids``: pieces joined, without the space that encoding puts in front."""
    return b"".join(map(pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def encode_texts(vocabulary: Vocabulary) -> Callable[[str], Column]:
    """A column function: text to ``ids``, their total ``log_score``, and whether they decode to the text."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            # The ids take more memory than the texts, so they are handed over in parts.
            for _, part in batch.groupby(batch.str.len().fillna(0).cumsum().to_numpy() // TEXT_CHARS):
                texts = [t or "" for t in part]
                ids = encoder.encode(texts)
                yield pd.DataFrame({
                    "ids": ids,
                    "log_score": [float(vocabulary.scores[i].sum()) for i in ids],
                    "restored": [decode(vocabulary.pieces, i) == t for i, t in zip(ids, texts)],
                })

    return F.pandas_udf(run, "ids array<int>, log_score double, restored boolean")


def decode_ids(vocabulary: Vocabulary) -> Callable[[str], Column]:
    """A column function: an array of ids to its text; null stays null."""
    pieces = vocabulary.pieces

    def texts(ids):
        return ids.map(lambda x: None if x is None else decode(pieces, x))

    return F.pandas_udf(texts, "string")


def tokenize(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, the ids of each text and their number.

    One row per row of ``docs``. Null and empty texts have no ids.
    """
    encoded = docs.select("doc_id", encode_texts(Vocabulary.load(model_file))("text").alias("e"))
    return encoded.select("doc_id", F.size("e.ids").cast("long").alias("n_ids"), "e.log_score", "e.restored", "e.ids")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document, with the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return tokenize(read_table(spark, data_dir, "documents"), model_file)
