"""Properties of the distributed operators against naive computations."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seatwise.operators.intervals import DAY_SECONDS, _binned, _levelled, overlap_join
from seatwise.operators.ranking import running_total

BASE = dt.datetime(2024, 3, 1)
# Quarter-hour offsets over a few days: ties, touching and inverted intervals.
offsets = st.integers(min_value=0, max_value=4 * 24 * 4)
# Start day and length in days, from hours to millennia.
spans = st.lists(st.tuples(st.integers(-3000, 3000),
                           st.sampled_from([0, 1, 2, 63, 64, 65, 900, 4095, 4096, 300_000, 2_000_000])),
                 min_size=1, max_size=25)
intervals = st.lists(st.tuples(offsets, offsets), min_size=1, max_size=25)


def _ts(q):
    return BASE + dt.timedelta(minutes=15 * q)


def _naive(left, right, closed):
    out = set()
    for i, (ls, le) in enumerate(left):
        for j, (rs, re_) in enumerate(right):
            hit = (rs <= le and re_ >= ls) if closed else (rs < le and re_ > ls)
            if hit:
                out.add((i, j))
    return out


@settings(max_examples=12, deadline=None)
@given(left=intervals, right=intervals, closed=st.booleans(),
       width=st.sampled_from([3600, 86_400, 7 * 86_400]))
def test_overlap_join_equals_nested_loop(spark, left, right, closed, width):
    ldf = spark.createDataFrame([(i, _ts(s), _ts(e)) for i, (s, e) in enumerate(left)],
                                "i int, ls timestamp, le timestamp")
    rdf = spark.createDataFrame([(j, _ts(s), _ts(e)) for j, (s, e) in enumerate(right)],
                                "j int, rs timestamp, re timestamp")
    got = [(r.i, r.j) for r in overlap_join(ldf, rdf, "ls", "le", "rs", "re", closed=closed,
                                            width=width).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _naive(left, right, closed)


@settings(max_examples=12, deadline=None)
@given(left=spans, right=spans, closed=st.booleans(), keyed=st.booleans())
def test_overlap_join_of_short_and_very_long_intervals(spark, left, right, closed, keyed):
    def table(rows, p):
        made = [(i, 1, BASE + dt.timedelta(days=s), BASE + dt.timedelta(days=s + n))
                for i, (s, n) in enumerate(rows)]
        return spark.createDataFrame(made, f"{p} int, {p}k int, {p}s timestamp, {p}e timestamp")

    got = [(r.l, r.r) for r in overlap_join(table(left, "l"), table(right, "r"), "ls", "le", "rs", "re",
                                            closed=closed, keys=[("lk", "rk")] if keyed else None).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _naive([(s, s + n) for s, n in left], [(s, s + n) for s, n in right], closed)


def test_long_intervals_fill_few_blocks(spark):
    row = spark.createDataFrame([(dt.datetime(1, 1, 2), dt.datetime(9998, 12, 31))],
                                "s timestamp, e timestamp")
    for is_left in (True, False):
        assert _binned(_levelled(row, "s", "e", "x", DAY_SECONDS, is_left), "s", "e", "x",
                       DAY_SECONDS).count() < 100


@settings(max_examples=8, deadline=None)
@given(rows=st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]),
                               st.integers(0, 10_000), st.integers(0, 3)),
                     min_size=1, max_size=80, unique_by=lambda r: (r[0], r[1])))
def test_running_total_equals_per_key_cumulative_sum(spark, rows):
    df = spark.createDataFrame(
        [(k, BASE + dt.timedelta(seconds=t), t, w) for k, t, w in rows],
        "k string, ts timestamp, seq long, w long")
    got = {(r.k, r.seq): r.total for r in
           running_total(df, ["k"], ["ts", "seq"], weight=F.col("w"), out="total").collect()}
    want, acc = {}, {}
    for k, t, w in sorted(rows, key=lambda r: (r[0], r[1])):
        acc[k] = acc.get(k, 0) + w
        want[(k, t)] = acc[k]
    assert got == want


def test_keyset_pages_near_the_cursor(spark):
    from seatwise.operators.paging import seek_pages
    cands = spark.createDataFrame([("g", f"{i:02d}", f"n{i}") for i in range(1, 11)],
                                  "g string, k string, payload string")
    reqs = spark.createDataFrame([
        (1, "g", 3, None, "08"),   # before 08: the three nearest below it
        (2, "g", 3, "03", None),   # after 03
        (3, "g", 3, "02", "08"),   # both bounds: nearest below 08 above 02
        (4, "g", 3, None, None),   # first page
        (5, "g", 3, "10", None),   # nothing beyond the last
        (6, "x", 3, None, None),   # empty group
    ], "cmd_id long, g string, limit int, after_k string, before_k string")
    rows, env = seek_pages(reqs, cands, ["g"], ["k"], "k")
    pages = {}
    for r in rows.collect():
        pages.setdefault(r.cmd_id, []).append((r.rank, r.k))
    assert [k for _, k in sorted(pages[1])] == ["05", "06", "07"]
    assert [k for _, k in sorted(pages[2])] == ["04", "05", "06"]
    assert [k for _, k in sorted(pages[3])] == ["05", "06", "07"]
    assert [k for _, k in sorted(pages[4])] == ["01", "02", "03"]
    assert 5 not in pages and 6 not in pages
    e = {r.cmd_id: (r.n_rows, r.has_more, r.first_id, r.last_id) for r in env.collect()}
    assert e[1] == (3, True, "05", "07") and e[2] == (3, True, "04", "06")
    assert e[3] == (3, True, "05", "07") and e[4] == (3, True, "01", "03")
    assert e[5] == (0, False, None, None) and e[6] == (0, False, None, None)
