"""Periodic runs of words against all stretches of all periods."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seatwise.llm import periods


def plain_runs(words, least, times):
    out = []
    for q in range(1, len(words) // times + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            run = words[start:i + q]
            shorter = any(run[d:] == run[:-d] for d in range(1, q))
            if len(run) >= max(least, times * q) and not shorter:
                out.append((start, len(run), q))
            i = max(i, start + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=12), st.integers(0, 12), st.integers(1, 9),
       st.lists(st.integers(0, 2), max_size=12))
def test_runs_equal_all_stretches(before, period, copies, after):
    words = before + before[-period:] * copies + after
    for least, times in ((6, 4), (2, 3), (9, 5)):
        assert periods.runs_of(np.array(words, np.int64), least, times) == plain_runs(words, least, times)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=16))
def test_positions_are_grouped_by_their_longest_lyndon_word(words):
    _, ranks = np.unique(words, return_inverse=True)
    ranks = ranks.tolist()
    length, group = periods.lyndon_words(ranks, max(ranks) + 1)
    found = [ranks[i:i + n] for i, n in enumerate(length)]
    for i, word in enumerate(found):
        longest = max(j for j in range(i + 1, len(ranks) + 1)
                      if all(ranks[i:j] < ranks[k:j] for k in range(i + 1, j)))
        assert i + len(word) == longest
        assert [group[j] == group[i] for j in range(len(ranks))] == [w == word for w in found]


def test_report_of_odd_texts(spark):
    # Made-up texts; the last one holds a run of each of two periods and a long word.
    texts = [None, "", " \n\t", "one two", "a " * 6, "x y z" + " loop the loop" * 5, "É é " * 7 + "É é",
             "w " * 30_000 + "q" * 70_000 + " b a b a b a b a b"]
    docs = spark.createDataFrame([(i, t, 9, "r") for i, t in enumerate(texts + texts[4:5])],
                                 "doc_id long, text string, n_runs int, found string")
    found = {r.doc_id: r for r in periods.run_report(docs).collect()}
    assert len(found) == 9
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words, 6, 4) if len(words) < 1000 else [(0, 30_000, 1), (30_001, 9, 2)]
        drop = {k for s, n, p in runs for k in range(s + p, s + n)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in drop)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        row = found[i]
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (best[1] * 1000 // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(kept).hexdigest()
    assert periods.run_report(docs.limit(0)).count() == 0


def test_two_periods_are_too_few():
    with pytest.raises(ValueError):
        periods.runs_of(np.zeros(4, np.int64), 2, 2)
