"""Interval-overlap joins without a nested loop.

A bare range predicate between two tables plans as a nested-loop join. Both
sides are cut into blocks of time instead, and the join is an equi-join on the
block plus any extra keys, with the exact predicate as a residual. Blocks come in
four lengths, each ``FANOUT`` times the one before. An interval is cut at the first
length at which it fills few blocks, so that one of thousands of years gives no
more rows than one of weeks. Of two intervals, the one with shorter blocks
is also placed in blocks of the other's length, where the two meet.

A matching pair is kept only in the block holding the later of the two span
starts, so every pair appears once and no ``distinct`` is needed. Spans use the
lesser and greater end, so inverted intervals still meet every partner the exact
predicate admits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


FANOUT = 64
TOP_LEVEL = 3


def _levelled(df: DataFrame, start: str, end: str, prefix: str, width: int,
              is_left: bool) -> DataFrame:
    """``df`` once per meeting place ``{prefix}_meet``. A place is twice a level,
    plus one where the right interval has the longer blocks. The interval with the
    longer blocks goes to its own level only; the other one to all levels above."""
    lo, hi = (F.floor(F.unix_seconds(f(start, end)) / width) for f in (F.least, F.greatest))
    own = sum((F.when(hi - lo >= FANOUT ** i, 1).when(hi >= lo, 0) for i in range(1, TOP_LEVEL + 1)),
              F.lit(0))
    if is_left:
        places = F.transform(F.sequence(own, F.lit(TOP_LEVEL)),
                             lambda level: 2 * level + (level > own).cast("int"))
    else:
        places = F.concat(F.array(2 * own + 1),
                          F.transform(F.sequence(own, F.lit(TOP_LEVEL)), lambda level: 2 * level))
    return df.withColumn(f"{prefix}_meet", F.explode(places))


def _binned(df: DataFrame, start: str, end: str, prefix: str, width: int) -> DataFrame:
    """One row per block that the interval fills at the level of its meeting place."""
    length = width * F.pow(F.lit(FANOUT), F.floor(F.col(f"{prefix}_meet") / 2))
    lo, hi = (F.floor(F.unix_seconds(f(start, end)) / length) for f in (F.least, F.greatest))
    return (df.withColumn(f"{prefix}_bin_lo", lo)
            .withColumn(f"{prefix}_bin", F.explode(F.sequence(lo, hi))))


def _met(df: DataFrame, prefix: str, other: DataFrame, other_prefix: str) -> DataFrame:
    """Rows whose meeting place the other side visits. There are eight places at
    most, so the list of them is always small enough to broadcast."""
    places = other.select(F.col(f"{other_prefix}_meet").alias("_place")).distinct()
    return df.join(F.broadcast(places), F.col(f"{prefix}_meet") == F.col("_place"), "left_semi")


def overlaps(a_start: Column, a_end: Column, b_start: Column, b_end: Column,
             closed: bool) -> Column:
    """``b`` starts before ``a`` ends and ends after ``a`` starts; with
    ``closed`` touching intervals count as overlapping."""
    if closed:
        return (b_start <= a_end) & (b_end >= a_start)
    return (b_start < a_end) & (b_end > a_start)


def overlap_join(left: DataFrame, right: DataFrame, left_start: str, left_end: str,
                 right_start: str, right_end: str, closed: bool = False,
                 keys: list[tuple[str, str]] | None = None,
                 extra: Column | None = None, width: int = DAY_SECONDS) -> DataFrame:
    """Inner join of rows whose intervals overlap.

    Column names of the two sides must be distinct. ``keys`` lists
    ``(left_col, right_col)`` pairs that must also be equal, and ``extra`` is
    any further residual condition.
    """
    ll = _levelled(left, left_start, left_end, "_l", width, True)
    rl = _levelled(right, right_start, right_end, "_r", width, False)
    # Keys spread the rows of a place. Without them, unmatched rows of one place
    # would pile up in a few long blocks, so both sides are thinned out.
    lb = _binned(ll if keys else _met(ll, "_l", rl, "_r"), left_start, left_end, "_l", width)
    rb = _binned(_met(rl, "_r", ll, "_l"), right_start, right_end, "_r", width)
    cond = (F.col("_l_meet") == F.col("_r_meet")) & (F.col("_l_bin") == F.col("_r_bin"))
    for lk, rk in keys or []:
        cond = cond & (F.col(lk) == F.col(rk))
    cond = (cond
            & (F.col("_l_bin") == F.greatest(F.col("_l_bin_lo"), F.col("_r_bin_lo")))
            & overlaps(F.col(left_start), F.col(left_end), F.col(right_start),
                       F.col(right_end), closed))
    if extra is not None:
        cond = cond & extra
    return lb.join(rb, cond, "inner").drop(
        "_l_meet", "_l_bin", "_l_bin_lo", "_r_meet", "_r_bin", "_r_bin_lo")
