"""Periodic runs of words: stretches that repeat one sequence again and again.

Every run repeats a Lyndon word, a sequence smaller than all its proper
suffixes, under some order of the words or the reversed one. The first phase of
Baier's suffix sorter ("Linear-time Suffix Sorting", CPM 2016) groups positions
by the longest Lyndon word that starts there, and so gives these words directly.
Where a run holds three periods, such a word is followed by itself; the run extends as far as
words one period apart agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.tables import short_batches

MIN_WORDS, MIN_PERIODS = 6, 4
RUNS = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def lyndon_words(ranks: list[int], letters: int) -> tuple[list[int], list[int]]:
    """For each position the length of the longest Lyndon word that starts there
    and the group of positions with an equal one. ``ranks`` are the words as
    numbers below ``letters``, each of which occurs.

    Groups are taken from the highest down. Taking one completes its words: each
    is appended to the nearest position on its left that is not taken yet. That
    position rises above the rest of its group, the more so the more words of
    the taken group follow it.
    """
    n = len(ranks)
    group, length = list(ranks), [0] * n
    members: list[list[int]] = [[] for _ in range(letters)]
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    size = [len(m) for m in members]
    below, above = list(range(-1, letters - 1)), list(range(1, letters + 1))
    # Neighbours among the positions not taken yet; the last entry stands for both ends.
    left, right = list(range(-1, n)), list(range(1, n + 2))

    def raise_above(i: int, old: int) -> int:
        new, up = len(members), above[old]
        members.append([i])
        size.append(1)
        below.append(old)
        above.append(up)
        above[old] = below[up] = group[i] = new
        size[old] -= 1
        return new

    taken = letters - 1
    while taken >= 0:
        if size[taken] == 1:
            for i in members[taken]:
                if group[i] == taken:
                    before, after = left[i], right[i]
                    length[i] = after - i
                    right[before], left[after] = after, before
                    if before >= 0 and size[group[before]] > 1:
                        raise_above(before, group[before])
                    break
        elif size[taken]:
            last, followed = -1, {}
            for i in members[taken]:
                if group[i] == taken:
                    before, after = left[i], right[i]
                    length[i] = after - i
                    right[before], left[after] = after, before
                    if before >= 0:
                        followed[before] = followed.get(before, 0) + 1
            by_times: dict[int, list[int]] = {}
            for i, times in followed.items():
                by_times.setdefault(times, []).append(i)
            for times in sorted(by_times, reverse=True):
                risen: dict[int, int] = {}
                for i in by_times[times]:
                    old = group[i]
                    new = risen.get(old)
                    if new is not None:
                        members[new].append(i)
                        group[i] = new
                        size[new] += 1
                        size[old] -= 1
                    elif size[old] > 1:
                        risen[old] = raise_above(i, old)
        taken = below[taken]
    return length, group


def stretches(words: np.ndarray, least_words: int, times: int) -> list[tuple[int, np.ndarray]]:
    """Start and ranks of the stretches that can hold a run. A run repeats each
    of its words ``times`` times at least, so a word that is rarer ends it."""
    found, open_ = [], [(0, words)]
    while open_:
        start, part = open_.pop()
        if len(part) < least_words:
            continue
        _, ranks, counts = np.unique(part, return_inverse=True, return_counts=True)
        rare = np.flatnonzero(counts[ranks] < times)
        if len(rare):
            edges = np.concatenate(([-1], rare, [len(part)]))
            open_ += [(start + int(edges[k]) + 1, part[edges[k] + 1:edges[k + 1]])
                      for k in np.flatnonzero(np.diff(edges) > least_words)]
        else:
            found.append((start, ranks))
    return found


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """The number of leading places where ``a`` and ``b`` hold the same words."""
    size, done = min(len(a), len(b)), 0
    step = 16
    while done < size:
        other = a[done:min(done + step, size)] != b[done:min(done + step, size)]
        if other.any():
            return done + int(other.argmax())
        done, step = done + step, step * 2
    return size


def runs_of(words: np.ndarray, least_words: int = MIN_WORDS,
            periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of a sequence of words, given as
    numbers, that hold ``least_words`` words and ``periods`` periods (3 or
    more), by start and period."""
    if periods < 3:
        raise ValueError("a root is only sure to follow itself in runs of three periods or more")
    found = set()
    for offset, ranks in stretches(words, least_words, periods):
        letters = int(ranks.max()) + 1
        for order in (ranks, letters - 1 - ranks):
            length, group = map(np.array, lyndon_words(order.tolist(), letters))
            at = np.arange(len(ranks))
            after = at + length
            inside = after < len(ranks)
            again = np.zeros(len(ranks), bool)
            again[inside] = group[after[inside]] == group[inside]
            # Of the copies of a root that follow each other only the first counts.
            first = again.copy()
            first[after[again]] = False
            for i in np.flatnonzero(first).tolist():
                period = int(length[i])
                end = i + period + _agree(ranks[i + period:], ranks[i:])
                start = i - _agree(ranks[:i][::-1], ranks[:i + period][::-1])
                if end - start >= max(least_words, periods * period):
                    found.add((offset + start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _collapsed(tokens: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words without those that a run repeats after its first period."""
    if not runs:
        return b" ".join(tokens).decode()
    ends = np.zeros(len(tokens) + 1, np.int64)
    for start, length, period in runs:
        ends[start + period] += 1
        ends[start + length] -= 1
    covering = np.cumsum(ends).tolist()
    return b" ".join([t for t, runs_here in zip(tokens, covering) if not runs_here]).decode()


def word_runs(spark: SparkSession, text: str | Column, least_words: int = MIN_WORDS,
              periods: int = MIN_PERIODS) -> Column:
    """A struct of the periodic ``runs`` of each text and the text ``collapsed``.

    Words are stretches without ASCII white space and are compared exactly. A run
    is a longest stretch of consecutive words in which words one smallest
    ``period`` apart are the same, with at least ``least_words`` words and
    ``periods`` (3 or more) periods. ``runs`` gives its start (word number from 0), length and
    period, by start and period. ``collapsed`` keeps the first period of each run
    and all other words, joined by single blanks. A text that is null, empty or
    blank has no runs and an empty collapsed text.
    """
    short_batches(spark)

    @F.pandas_udf(RUNS)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for data in texts:
            tokens = (data or b"").split()
            numbers: dict[bytes, int] = {}
            words = np.fromiter((numbers.setdefault(t, len(numbers)) for t in tokens), np.int64,
                                len(tokens))
            runs = runs_of(words, least_words, periods)
            rows.append(([{"start": s, "length": n, "period": p} for s, n, p in runs],
                         _collapsed(tokens, runs)))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return find((F.col(text) if isinstance(text, str) else text).cast("binary"))


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_runs``, the longest run (``start``,
    ``length``, ``period`` and ``exponent_milli``, its length in thousandths of
    periods; ties go to the smallest start, then period; nulls without runs) and
    the SHA-256 digests of all runs, one ``start,length,period`` a line, and of the
    collapsed text. Other columns are not read, and repeated rows stay."""
    found = docs.select(id_col, word_runs(docs.sparkSession, text_col).alias("found"))
    lines = F.transform("found.runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_max(F.transform("found.runs", lambda r: F.struct(
        r["length"], (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    size, period = longest["length"], -longest["shorter"]
    return found.select(
        id_col, F.size("found.runs").cast("long").alias("n_runs"), (-longest["before"]).alias("start"),
        size.alias("length"), period.alias("period"),
        F.floor(size * 1000 / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("found.collapsed", 256).alias("collapsed_sha256"))
