"""Byte-level BPE encoding and decoding of whole text columns.

Texts are cut into word-like slices before merging. The cut is a small
automaton over character classes (letters, numbers, white space, other signs,
apostrophes that open a contraction). Each character is a function from state
to state; such functions compose associatively, so the state before every
character of a batch is found by a blocked prefix scan over arrays instead of
a regular expression. Slices repeat a lot: the merged ids of each are kept in
a cache. The byte offsets of tokens are kept for decoding, which gathers bytes
from one table of all tokens.

Vocabularies are rank files: a line per token with its bytes in base64 and its
rank. They are read on the driver by path and are never part of this package.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.tables import read, runs, short_batches

RUN_CHARS = 1 << 18
BLOCK = 128
CACHE_SLICES = 250_000
CACHED_BYTES = 64

# Characters that count as white space.
SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
          0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# What may follow an apostrophe in a contraction.
SHORT_ENDINGS = "stmd"
LONG_ENDINGS = ("re", "ve", "ll")

LETTER, NUMBER, OTHER, SPACE = range(4)

# States: what the open slice holds so far.
NONE, LETTERS, NUMBERS, OTHERS, GAP, LEAD, ONE_MORE, TWO_MORE = range(8)
# Symbols 0-2 are the classes; then an apostrophe with a short or long ending,
# white space inside a gap, and the last white space before other text (a blank
# that leads the next slice, or any other, which stands alone).
SHORT, LONG, INNER, LAST_BLANK, LAST_OTHER = range(3, 8)
FIRST, KEEP = 8, 16


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a slice starts, by ``symbol * 8 + state``."""
    step, cut = np.zeros((17, 8), np.uint8), np.ones((17, 8), bool)
    for symbol, state in ((LETTER, LETTERS), (NUMBER, NUMBERS), (OTHER, OTHERS), (INNER, GAP),
                          (SHORT, ONE_MORE), (LONG, TWO_MORE), (LAST_BLANK, LEAD),
                          (LAST_OTHER, NONE)):
        step[symbol] = state
        if state in (LETTERS, NUMBERS, OTHERS, GAP):
            cut[symbol, state] = False
        if symbol in (LETTER, NUMBER, OTHER):
            cut[symbol, LEAD] = False
    for symbol in (SHORT, LONG):
        for state in (OTHERS, LEAD):
            step[symbol, state], cut[symbol, state] = OTHERS, False
    step[LETTER, ONE_MORE], step[LETTER, TWO_MORE] = NONE, ONE_MORE
    cut[LETTER, ONE_MORE] = cut[LETTER, TWO_MORE] = False
    for symbol in range(FIRST):  # the same symbols at the start of a text
        step[symbol + FIRST] = step[symbol, NONE]
    step[KEEP] = np.arange(8)
    return step.ravel(), cut.ravel()


STEP, CUT = _automaton()


@lru_cache(1)
def char_classes() -> np.ndarray:
    """The class of every code point."""
    names = {"L": LETTER, "N": NUMBER}
    table = np.array([names.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)],
                     np.uint8)
    table[SPACES] = SPACE
    return table


def _symbols(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The automaton's symbol of every character; ``first`` marks text starts."""
    symbols = char_classes()[points]
    space = symbols == SPACE
    after = np.append(first[1:], True)  # nothing of this text follows
    last = space & ~after & ~np.append(space[1:], True)
    symbols[space] = INNER
    symbols[last] = np.where(points[last] == 0x20, LAST_BLANK, LAST_OTHER)
    quote = np.flatnonzero((points == ord("'")) & ~after)
    one = points[quote + 1]
    two_at = np.minimum(quote + 2, len(points) - 1)
    two = np.where(after[quote + 1], 0, points[two_at])
    symbols[quote[np.isin(one, [ord(c) for c in SHORT_ENDINGS])]] = SHORT
    for a, b in LONG_ENDINGS:
        symbols[quote[(one == ord(a)) & (two == ord(b))]] = LONG
    symbols[first] += FIRST
    return symbols


def slice_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Positions where slices start in the code points of joined texts."""
    n = len(points)
    width = -(-n // BLOCK)
    padded = np.full(width * BLOCK, KEEP, np.uint8)
    padded[:n] = _symbols(points, first)
    rows = np.ascontiguousarray(padded.reshape(width, BLOCK).T).astype(np.int32) * 8
    whole = np.tile(np.arange(8, dtype=np.uint8), (width, 1))  # the function of each block
    for row in rows:
        whole = STEP.take(row[:, None] + whole)
    reach = 1
    while reach < width:  # functions of all blocks up to each one
        whole[reach:] = np.take_along_axis(whole[reach:], whole[:-reach].astype(np.intp), 1)
        reach *= 2
    state = np.append(np.uint8(NONE), whole[:-1, NONE])
    cuts = np.empty((BLOCK, width), bool)
    for k, row in enumerate(rows):
        at = row + state
        cuts[k], state = CUT.take(at), STEP.take(at)
    return np.flatnonzero(cuts.T.ravel()[:n] | first)


class MergedSlices(dict):
    """Recent slices with their ids as little-endian 32-bit numbers."""

    def __init__(self, merge):
        super().__init__()
        self.merge = merge

    def __missing__(self, word: bytes) -> bytes:
        ids = np.array(self.merge(word), "<u4").tobytes()
        if len(self) >= CACHE_SLICES:
            self.clear()
        if len(word) <= CACHED_BYTES:
            self[word] = ids
        return ids


class Vocabulary:
    """Token ranks with the merged ids of recent slices."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.cache = MergedSlices(self.merge)
        tokens = sorted(ranks, key=ranks.get)
        ids = np.array([ranks[t] for t in tokens])
        self.table = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.zeros(ids.max() + 1, np.int64)
        self.sizes[ids] = [len(t) for t in tokens]
        self.begins = np.cumsum(self.sizes) - self.sizes

    def merge(self, word: bytes) -> list[int]:
        """Ids of one slice: the adjacent pair of lowest rank merges first,
        the leftmost of equal ones before the others."""
        ranks = self.ranks
        if word in ranks:
            return [ranks[word]]
        n = len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(word[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            middle = after[i]
            if middle is None or middle >= n or after[middle] != end:
                continue  # one of the two has merged since
            after[i], after[middle] = end, None
            if end < n:
                before[end] = i
                if (r := ranks.get(word[i:after[end]])) is not None:
                    heapq.heappush(heap, (r, i, after[end]))
            if (left := before[i]) >= 0 and (r := ranks.get(word[left:end])) is not None:
                heapq.heappush(heap, (r, left, end))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[word[i:after[i]]])
            i = after[i]
        return ids

    def encode_slices(self, data: bytes, ends: list[int]) -> bytes:
        """Ids of consecutive slices of ``data`` as little-endian 32-bit numbers."""
        cache = self.cache
        return b"".join([cache[data[start:end]] for start, end in zip([0, *ends], ends)])

    def encode_all(self, texts: list[str]):
        """The ids of each text, as bytes, in order."""
        for a, b in runs([len(t) for t in texts], RUN_CHARS):
            part = texts[a:b]
            lengths = np.array([len(t) for t in part])
            points = np.frombuffer("".join(part).encode("utf-32-le"), "<u4")
            if not len(points):
                yield from (b"" for _ in part)
                continue
            begins = np.cumsum(lengths) - lengths
            first = np.zeros(len(points), bool)
            first[begins[lengths > 0]] = True
            starts = slice_starts(points, first)
            width = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
            at = np.append(0, np.cumsum(width))  # byte offset of each character
            ends = at[np.append(starts[1:], len(points))]
            cut = np.searchsorted(starts, np.append(begins, len(points)))
            for k, text in enumerate(part):
                own = ends[cut[k]:cut[k + 1]] - at[begins[k]]
                yield self.encode_slices(text.encode(), own.tolist()) if len(own) else b""

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """The byte at which each token of an encoded text ends."""
        return np.cumsum(self.sizes[ids])

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """The bytes of tokens that end at the given offsets."""
        if not len(ids):
            return b""
        sizes = self.sizes[ids]
        shift = np.repeat(self.begins[ids] - (ends - sizes), sizes)
        return self.table[shift + np.arange(ends[-1])].tobytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_open: dict[object, Vocabulary] = {}


def _vocabulary(shared) -> Vocabulary:
    """This worker's vocabulary for a broadcast of ranks, built once."""
    if shared.value[0] not in _open:
        _open.clear()
        _open[shared.value[0]] = Vocabulary(shared.value[1])
    return _open[shared.value[0]]


def _share(spark: SparkSession, path: str):
    short_batches(spark)
    return spark.sparkContext.broadcast((path, read_ranks(path)))


def token_ids(spark: SparkSession, path: str, text: str | Column) -> Column:
    """The ids of a text column as an array; empty for a null or empty text.
    ``path`` names the rank file."""
    shared = _share(spark, path)

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        encoded = _vocabulary(shared).encode_all([t or "" for t in texts])
        return pd.Series([np.frombuffer(e, "<i4") for e in encoded], dtype=object)

    return ids(text)


def decoded(spark: SparkSession, path: str, ids: str | Column) -> Column:
    """The bytes that an array of ids stands for; empty for null."""
    shared = _share(spark, path)

    @F.pandas_udf("binary")
    def back(rows: pd.Series) -> pd.Series:
        words = _vocabulary(shared)
        arrays = [np.asarray([] if r is None else r, np.int64) for r in rows]
        return pd.Series([words.decode(a, words.offsets(a)) for a in arrays], dtype=object)

    return back(ids)


def round_trip(spark: SparkSession, path: str, text: str | Column) -> Column:
    """Encode and decode each text in one pass; a struct of ``n_tokens`` and
    the SHA-256 digests ``ids_sha256`` and ``decoded_sha256``."""
    shared = _share(spark, path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        words, rows = _vocabulary(shared), []
        for encoded in words.encode_all([t or "" for t in texts]):
            ids = np.frombuffer(encoded, "<u4")
            back = words.decode(ids, words.offsets(ids))
            rows.append((len(ids), hashlib.sha256(encoded).hexdigest(),
                         hashlib.sha256(back).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    docs = read(spark, folder, "documents")
    return docs.select("doc_id", round_trip(spark, default_ranks(), "text").alias("t")).select(
        "doc_id", "t.*")
