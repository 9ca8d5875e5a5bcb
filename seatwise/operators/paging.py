"""Keyset paging for a whole table of page requests at once.

Two strategies, both returning the page rows and one envelope row per request
(``n_rows``, ``has_more``, ``first_id``, ``last_id``):

``seek_pages``: candidates do not depend on the request beyond a group key
(a conference's roster, its feedback). Candidates are ranked once per group
with a skew-safe running count; each cursor becomes a position by counting
the candidates before it in the same sort; each request then asks for at most
``limit`` exact ranks, an equi-join on (group, rank). Work is linear in the
candidates plus ``limit`` per request, however many requests hit one group.

``window_pages``: every request filters its own candidates (by its time, a
title, a host), so the caller joins requests to candidates with all filters
and cursor bounds applied, and the page is a per-request top-n with a
constant bound that Spark applies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.operators.ranking import running_total

MAX_PAGE = 20


def after_key(cols: list[str], cursor: list[Column], descending: bool = False) -> Column:
    """Lexicographic ``(cols) > (cursor)``, or ``<`` when ``descending``.

    Spelled out column by column: comparing structs would order NULL first
    instead of yielding NULL.
    """
    cond = None
    for i in range(len(cols) - 1, -1, -1):
        col, cur = F.col(cols[i]), cursor[i]
        step = (col < cur) if descending else (col > cur)
        cond = step if cond is None else (step | ((col == cur) & cond))
    return cond


def before_key(cols: list[str], cursor: list[Column], descending: bool = False) -> Column:
    return after_key(cols, cursor, not descending)


def seek_pages(requests: DataFrame, candidates: DataFrame, group: list[str],
               sort_cols: list[str], id_col: str) -> tuple[DataFrame, DataFrame]:
    """Ascending pages by rank.

    ``requests``: ``cmd_id``, the ``group`` columns, ``limit``, and optional
    cursor columns ``after_<c>`` / ``before_<c>`` for every sort column (NULL
    when that cursor is absent). Both cursors may be given: then both bounds
    apply and the page is the ``limit`` rows nearest ``before``.
    ``candidates``: the ``group`` and ``sort_cols`` columns (unique per group)
    plus payload. Returns ``(rows, envelopes)``; rows carry ``cmd_id``,
    ``rank`` and the candidate columns.
    """
    ranked = running_total(candidates, group, sort_cols, out="_pos")
    totals = candidates.groupBy(*group).agg(F.count(F.lit(1)).alias("_total"))

    def probes(kind: str, tie: int) -> DataFrame:
        cursor = [F.col(f"{kind}_{c}") for c in sort_cols]
        return (requests.where(cursor[0].isNotNull())
                .select(*group, *[cursor[i].alias(c) for i, c in enumerate(sort_cols)],
                        F.lit(0).alias("_w"), F.lit(tie).alias("_tie"),
                        F.col("cmd_id").alias("_probe"), F.lit(kind).alias("_kind")))

    cands = candidates.select(*group, *sort_cols, F.lit(1).alias("_w"), F.lit(1).alias("_tie"),
                              F.lit(None).cast("long").alias("_probe"),
                              F.lit(None).cast("string").alias("_kind"))
    # A probe sorts before equal candidates for "before" (strictly less) and
    # after them for "after" (less or equal), so its running count is the
    # number of candidates on its side of the cursor.
    merged = cands.unionByName(probes("after", 2)).unionByName(probes("before", 0))
    counted = running_total(merged, group, [*sort_cols, "_tie", "_probe"],
                            weight=F.col("_w"), out="_n")
    positions = (counted.where(F.col("_probe").isNotNull())
                 .groupBy(F.col("_probe").alias("cmd_id"))
                 .agg(F.max(F.when(F.col("_kind") == "after", F.col("_n"))).alias("_lo"),
                      F.max(F.when(F.col("_kind") == "before", F.col("_n"))).alias("_hi")))
    has_before = F.col(f"before_{sort_cols[0]}").isNotNull()
    lo = F.coalesce(F.col("_lo"), F.lit(0).cast("long"))
    hi = F.coalesce(F.col("_hi"), F.col("_total"), F.lit(0).cast("long"))
    window = (requests.join(totals, group, "left").join(positions, "cmd_id", "left")
              .select("cmd_id", *group, "limit", has_before.alias("_backward"),
                      lo.alias("_lo"), F.least(hi, F.coalesce(F.col("_total"), F.lit(0)))
                      .alias("_hi"))
              .withColumn("n_rows", F.greatest(F.least(F.col("limit").cast("long"),
                                                       F.col("_hi") - F.col("_lo")),
                                               F.lit(0).cast("long")))
              .withColumn("_first", F.when(F.col("_backward"), F.col("_hi") - F.col("n_rows") + 1)
                          .otherwise(F.col("_lo") + 1))
              .withColumn("has_more", F.when(F.col("_backward"),
                                             F.col("_hi") - F.col("n_rows") > F.col("_lo"))
                          .otherwise(F.col("_hi") > F.col("_lo") + F.col("n_rows"))))
    wanted = (window.where(F.col("n_rows") > 0)
              .select("cmd_id", *group, "_first",
                      F.explode(F.sequence(F.col("_first"),
                                           F.col("_first") + F.col("n_rows") - 1)).alias("_pos")))
    rows = (wanted.join(ranked, [*group, "_pos"], "inner")
            .withColumn("rank", (F.col("_pos") - F.col("_first") + 1).cast("int"))
            .drop("_pos", "_first"))
    ends = rows.groupBy("cmd_id").agg(F.min_by(id_col, "rank").alias("first_id"),
                                      F.max_by(id_col, "rank").alias("last_id"))
    envelopes = (window.join(ends, "cmd_id", "left")
                 .select("cmd_id", F.col("n_rows").cast("int").alias("n_rows"), "has_more",
                         "first_id", "last_id"))
    return rows, envelopes


def window_pages(pairs: DataFrame, requests: DataFrame, id_col: str,
                 max_limit: int = MAX_PAGE,
                 order: list[Column] | None = None) -> tuple[DataFrame, DataFrame]:
    """Pages from request-candidate pairs already filtered to the cursor side.

    ``pairs``: ``cmd_id``, ``limit``, ``_backward`` (a before-cursor page),
    ``_seek`` (a long that grows moving away from the cursor, so the rows
    nearest the cursor come first; ``order`` names other columns for it) and payload.
    ``requests``: ``cmd_id`` of
    every answered request, so that requests with no candidates still get an
    empty envelope. Returns ``(rows, envelopes)``; ranks follow the listing
    order, which for a backward page is the reverse of the seek order.
    """
    seek = Window.partitionBy("cmd_id").orderBy(*(order or ["_seek"]))
    whole = Window.partitionBy("cmd_id")
    near = (pairs.withColumn("_rn", F.row_number().over(seek))
            .where(F.col("_rn") <= max_limit + 1)
            .where(F.col("_rn") <= F.col("limit") + 1)
            .withColumn("_found", F.max("_rn").over(whole)))
    rows = (near.where(F.col("_rn") <= F.col("limit"))
            .withColumn("_n", F.least(F.col("_found"), F.col("limit")))
            .withColumn("rank", F.when(F.col("_backward"), F.col("_n") - F.col("_rn") + 1)
                        .otherwise(F.col("_rn")).cast("int")))
    ends = rows.groupBy("cmd_id").agg(F.first("_n").alias("_n"),
                                      F.max(F.col("_found") > F.col("limit")).alias("_more"),
                                      F.min_by(id_col, "rank").alias("first_id"),
                                      F.max_by(id_col, "rank").alias("last_id"))
    envelopes = (requests.select("cmd_id").join(ends, "cmd_id", "left")
                 .select("cmd_id", F.coalesce("_n", F.lit(0)).cast("int").alias("n_rows"),
                         F.coalesce("_more", F.lit(False)).alias("has_more"),
                         "first_id", "last_id"))
    return rows.drop("_rn", "_n", "_found"), envelopes
