"""Removing long passages that occur earlier in the corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier.
Comparing all suffixes of a large corpus would move every text many times over,
so only some suffixes are sorted: those at anchors, positions whose hash is the
least in some window of ``length`` bytes. Every such window holds an anchor, and
equal windows hold the same ones.

Around equal anchors, the text to the right (a suffix) and to the left (a
reversed prefix) is ordered by deep-shallow sorting: a multikey sort by words of
eight bytes down to a shallow depth, and a blind trie for each group that still
agrees there. The common prefixes of neighbours then tell for every window
whether an equal one starts earlier. Anchors whose whole surroundings are equal
are settled before any text is moved, and anchors with very many different
surroundings are settled by the hash of each window.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.llm.tables import read, short_batches, written

LENGTH = 100
GRAM = 16
SHALLOW_WORDS = 4
CONTEXTS_PER_GROUP = 20_000
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 1 << 20, 50_000


def _spread(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` neighbouring values."""
    fill = values.dtype.type(0 if pick is np.maximum else np.iinfo(values.dtype).max)
    blocks = np.append(values, np.full(-len(values) % width, fill)).reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    back = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return pick(back[:count], ahead[width - 1:width - 1 + count])


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of a text of at least ``length`` bytes."""
    words = np.frombuffer(text, np.uint8).astype(np.uint64)
    for size in (1, 2, 4):
        words = words[:-size] | words[size:] << np.uint64(8 * size)
    hashes = words[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ words[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    grams = length - GRAM + 1
    edge = np.zeros(grams - 1, np.uint64)
    least = np.concatenate((edge, _spread(hashes, grams, np.minimum), edge))
    at = np.flatnonzero(hashes == _spread(least, grams, np.maximum))
    return at, hashes[at]


def _deep(rows: np.ndarray, strings: list[bytes]) -> list[int]:
    """``rows`` in the order of their strings, by a blind trie: it branches on
    single positions, and each new string is compared with one leaf only."""
    width = len(strings[rows[0]])
    numbers = {i: int.from_bytes(strings[i], "big") for i in rows.tolist()}
    root = None  # a leaf is a list of rows, a branch a pair of position and children
    for i, number in numbers.items():
        text = strings[i]
        if root is None:
            root = [i]
            continue
        node = root
        while type(node) is tuple:
            at, children = node
            node = children.get(text[at]) or next(iter(children.values()))
        differ = (number ^ numbers[node[0]]).bit_length()
        if not differ:
            node.append(i)
            continue
        split = width - (differ + 7) // 8
        other = strings[node[0]][split]
        above, node = None, root
        while type(node) is tuple and node[0] < split:
            above, node = node, node[1][text[node[0]]]
        if type(node) is tuple and node[0] == split:
            node[1][text[split]] = [i]
            continue
        new = (split, {other: node, text[split]: [i]})
        if above is None:
            root = new
        else:
            above[1][text[above[0]]] = new
    order, open_ = [], [root]
    while open_:
        node = open_.pop()
        if type(node) is tuple:
            open_ += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            order += node
    return order


def ordered(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of strings of equal width, one per line, and the length of the
    prefix that each shares with the one before it in that order."""
    words = np.ascontiguousarray(matrix[:, :8 * SHALLOW_WORDS]).view(">u8").astype(np.uint64)
    order, group = np.arange(len(matrix)), np.zeros(len(matrix), np.int64)
    for word in words.T:
        order = order[np.lexsort((word[order], group))]
        fresh = np.append(False, word[order[1:]] != word[order[:-1]])
        group = np.cumsum(fresh | np.append(False, np.diff(group) != 0))
    bounds = np.flatnonzero(np.append(True, np.append(np.diff(group) != 0, True)))
    strings = [line.tobytes() for line in matrix]
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a > 1:
            order[a:b] = _deep(order[a:b], strings)
    lines = matrix[order]
    same = np.logical_and.accumulate(lines[1:] == lines[:-1], axis=1).sum(axis=1)
    return order, np.append(0, same)


def _classes(matrix: np.ndarray):
    """A function that numbers the strings by their first ``n`` bytes."""
    order, shared = ordered(matrix)

    def by_prefix(n: int) -> np.ndarray:
        numbers = np.empty(len(order), np.int64)
        numbers[order] = np.cumsum(shared < n) if n else 0
        return numbers

    return by_prefix


def repeated_windows(contexts: list[bytes], lefts: np.ndarray, places: np.ndarray,
                     length: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes around each anchor that earlier windows repeat, as the first and
    last start relative to it; the first is above the last where none is.

    Each context holds ``lefts`` bytes before the anchor. ``places`` orders the
    contexts; those in equal places are one.
    """
    reach = length - GRAM
    before = np.zeros((len(contexts), reach + 4), np.uint8)
    after = np.zeros((len(contexts), length), np.uint8)
    for i, (text, left) in enumerate(zip(contexts, lefts.tolist())):
        data = np.frombuffer(text, np.uint8)
        before[i, :left] = data[:left][::-1]
        after[i, :len(data) - left] = data[left:]
    rights = np.array([len(c) for c in contexts]) - lefts
    left_class, right_class = _classes(before), _classes(after)
    first, last = np.full(len(contexts), length), np.full(len(contexts), -length)
    order = np.argsort(places, kind="stable")
    for back in range(reach + 1):
        able = order[(lefts[order] >= back) & (rights[order] >= length - back)]
        if not len(able):
            continue
        both = left_class(back)[able] * (len(contexts) + 1) + right_class(length - back)[able]
        _, at, inverse = np.unique(both, return_index=True, return_inverse=True)
        again = able[places[able] > places[able[at]][inverse]]
        first[again] = np.minimum(first[again], -back)
        last[again] = np.maximum(last[again], -back)
    return first, last


def _found_anchors(length: int):
    reach = length - GRAM

    def find(batches):
        for batch in batches:
            parts = []
            for doc, text in zip(batch["doc"], batch["text"]):
                if len(text) < length:
                    continue
                at, keys = anchors(text, length)
                ends = np.minimum(at + length, len(text))
                around = [xxhash.xxh3_64_intdigest(text[max(a - reach, 0):e], min(a, reach))
                          for a, e in zip(at.tolist(), ends.tolist())]
                parts.append((keys.view(np.int64), np.array(around, np.uint64).view(np.int64),
                              np.full(len(at), doc), at << 8 | (ends - at)))
                if sum(len(p[0]) for p in parts) > ANCHORS_AT_ONCE:
                    yield _frame(parts)
                    parts = []
            if parts:
                yield _frame(parts)

    return find


def _frame(parts: list[tuple]) -> pd.DataFrame:
    names = ("key", "around", "doc", "place")
    return pd.DataFrame({n: np.concatenate(c) for n, c in zip(names, zip(*parts))})


def _context_frame(rows: list[tuple]) -> pd.DataFrame:
    keys, *others = zip(*rows)
    return pd.DataFrame({"key": pd.array(keys, "Int64")} | dict(
        zip(("doc", "anchor", "left", "context"), others)))


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((start, end))
    return runs


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = LENGTH, most_contexts: int = CONTEXTS_PER_GROUP) -> DataFrame:
    """``(doc, start, end)``: bytes of each document that earlier strings of
    ``length`` bytes repeat. Spans of one document may overlap."""
    if not 32 < length < 256:
        raise ValueError("length must be between 33 and 255")
    reach = length - GRAM
    short_batches(docs.sparkSession)
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc"), F.col(text_col).cast("binary").alias("text"))
    found = texts.mapInPandas(_found_anchors(length), "key long, around long, doc long, place long")
    where = F.struct("doc", "place")
    alike = Window.partitionBy("key", "around").orderBy("doc", "place")
    judged = (found.repartition("key").withColumn("again", where > F.first(where).over(alike))
              .withColumn("kinds", F.sum((~F.col("again")).cast("long")).over(Window.partitionBy("key")))
              .where("again or kinds > 1"))
    judged = written(judged.select("doc", "key", "place", "again",
                                   (F.col("kinds") > most_contexts).alias("many")), "anchors")
    start = F.greatest(F.shiftright("place", 8) - reach, F.lit(0))
    end = F.shiftright("place", 8) + F.col("place").bitwiseAND(F.lit(255))
    whole = judged.where("again").select("doc", start.alias("start"), end.alias("end")).where(
        F.col("end") - F.col("start") >= length)

    open_ = judged.where("not again")
    groups = max(open_.count() // most_contexts, 1)
    at = open_.groupBy("doc").agg(F.collect_list(F.struct("key", "place", "many")).alias("at"))

    def cut(batches):
        for batch in batches:
            rows: list[tuple] = []
            for doc, text, places in zip(batch["doc"], batch["text"], batch["at"]):
                for key, place, many in ((p["key"], p["place"], p["many"]) for p in places):
                    a, right = place >> 8, place & 255
                    first = max(a - reach, 0)
                    if not many:
                        rows.append((key, doc, a, a - first, text[first:a + right]))
                    else:  # each window on its own
                        rows += [(None, doc, s, 0, xxhash.xxh3_128_digest(text[s:s + length]))
                                 for s in range(first, min(a, len(text) - length) + 1)]
                if len(rows) > ROWS_AT_ONCE:
                    yield _context_frame(rows)
                    rows = []
            if rows:
                yield _context_frame(rows)

    contexts = written(texts.join(at, "doc").mapInPandas(
        cut, "key long, doc long, anchor long, left int, context binary"), "contexts")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        places = np.unique(np.rec.fromarrays([group["doc"], group["anchor"]]), return_inverse=True)[1]
        first, last = repeated_windows(group["context"].tolist(), group["left"].to_numpy(), places, length)
        spans = pd.DataFrame({"doc": group["doc"], "start": group["anchor"] + first,
                              "end": group["anchor"] + last + length})
        return spans[first <= last]

    near = (contexts.where("key is not null")
            .groupBy(F.pmod(F.xxhash64("key"), F.lit(groups))).applyInPandas(
                compare, "doc long, start long, end long"))
    windows = contexts.where("key is null").select("context", "doc", "anchor").distinct()
    spot = F.struct("doc", "anchor")
    firsts = windows.groupBy("context").agg(F.min(spot).alias("first"), F.count("*").alias("n")).where("n > 1")
    single = windows.join(firsts, "context").where(spot > F.col("first")).select(
        "doc", F.col("anchor").alias("start"), (F.col("anchor") + length).alias("end"))
    return whole.unionByName(near).unionByName(single)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    length: int = LENGTH, most_contexts: int = CONTEXTS_PER_GROUP) -> DataFrame:
    """``docs`` with new columns ``kept`` (binary, the remaining bytes),
    ``n_bytes``, ``n_removed`` and ``n_spans``; columns of these names are replaced.

    Earlier means a smaller id, or an earlier start in the same document. A null
    or empty text has 0 bytes. Rows that repeat an id hold the same text and
    count as one document. Rows without an id are not compared and stay whole.
    """
    spans = repeated_spans(docs, id_col, text_col, length, most_contexts)

    @F.pandas_udf("array<struct<start: long, end: long>>")
    def merged(lists: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "end": b} for a, b in
                           _merged([(s["start"], s["end"]) for s in spans])] for spans in lists],
                         dtype=object)

    gone = spans.groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("s")).select(
        F.col("doc").alias("_doc"), merged("s").alias("_spans"))
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    ends = F.transform("_spans", lambda s: s["end"])
    begins = F.transform("_spans", lambda s: s["start"])
    pieces = F.zip_with(F.concat(F.array(F.lit(0).cast("long")), ends),
                        F.concat(begins, F.array(F.octet_length(text).cast("long"))),
                        lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    kept = F.when(F.col("_spans").isNull(), text).otherwise(
        F.aggregate(pieces, F.lit(b""), lambda out, p: F.concat(
            out, F.substring(text, (p["a"] + 1).cast("int"), (p["b"] - p["a"]).cast("int")))))
    new = {"kept": kept, "n_bytes": F.octet_length(text).cast("long"),
           "n_removed": F.coalesce(F.aggregate("_spans", F.lit(0).cast("long"),
                                               lambda n, s: n + s["end"] - s["start"]), F.lit(0)),
           "n_spans": F.greatest(F.coalesce(F.size("_spans"), F.lit(0)), F.lit(0)).cast("long")}
    own = docs.select(*[c for c in docs.columns if c not in new])
    return own.join(written(gone, "spans"), F.col(id_col) == F.col("_doc"), "left").select(
        *own.columns, *[value.alias(name) for name, value in new.items()])


def without_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes seen before."""
    return without_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
