"""First-come, first-served seat allocation: the capacity step alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.operators.ranking import rank_within
from seatwise.plans.common import live, seats_taken
from seatwise.plans.conflicts import seat_requests
from seatwise.sources.tables import CONFERENCE_CORE, Tables


def allocate_seats(requests: DataFrame, confs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rank each conference's seat requests by (ts, cmd_id) and admit while
    stored seats taken plus rank stays within the seats.

    A requester's later requests for the same conference, and requests from
    users already registered to it, are considered but neither ranked nor
    admitted. The rank is computed with a skew-safe running count, so the one
    conference that draws a large share of all requests is still spread over
    many tasks.
    """
    targets = live(confs).select(F.col("id").alias("target_id"), "seats")
    cmds = seat_requests(requests).join(targets, "target_id", "inner")
    registered = pairs.select(F.col("user_id").alias("requester_id"),
                              F.col("conference_id").alias("target_id"),
                              F.lit(True).alias("_registered"))
    firsts = (cmds.groupBy("requester_id", "target_id")
              .agg(F.min(F.struct("ts", "cmd_id")).alias("_first")))
    eligible = (firsts.join(registered, ["requester_id", "target_id"], "left_anti")
                .select(F.col("_first.cmd_id").alias("cmd_id"), "target_id",
                        F.col("_first.ts").alias("ts")))
    ranked = rank_within(eligible, ["target_id"], ["ts", "cmd_id"], out="rank").select(
        "cmd_id", "rank")
    taken = seats_taken(pairs.join(targets.select(F.col("target_id").alias("conference_id")),
                                   "conference_id", "left_semi"))
    return (cmds.join(ranked, "cmd_id", "left")
            .join(taken.withColumnRenamed("conference_id", "target_id"), "target_id", "left")
            .select("cmd_id", F.col("target_id").alias("conference_id"), "rank",
                    F.coalesce(F.coalesce(F.col("seats_taken"), F.lit(0)) + F.col("rank")
                               <= F.col("seats"),
                               F.lit(False)).alias("admitted")))


def allocate_seats_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return allocate_seats(t.raw("api_requests"), t.live("conferences", CONFERENCE_CORE), t.pairs())


ALLOCATE_SEATS_SQL = """
WITH q AS (SELECT DISTINCT ON (cmd_id) cmd_id, ts, requester_id,
                  json_extract_string(body, '$.conference_id') AS target_id
           FROM api_requests
           WHERE method = 'POST' AND route = '/api/v1/registrations'
             AND requester_id IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'),
     c AS (SELECT DISTINCT id, seats FROM conferences WHERE deleted_at IS NULL),
     r AS (SELECT DISTINCT user_id, conference_id FROM registrations),
     t AS (SELECT conference_id, count(*) AS n FROM r GROUP BY 1),
     k AS (SELECT q.*, c.seats FROM q JOIN c ON c.id = q.target_id
           WHERE regexp_full_match(q.target_id,
                 '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')),
     f AS (SELECT DISTINCT ON (requester_id, target_id) cmd_id FROM k
           WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = k.requester_id
                                               AND r.conference_id = k.target_id)
           ORDER BY requester_id, target_id, ts, cmd_id),
     ranked AS (SELECT k.cmd_id, row_number() OVER (PARTITION BY k.target_id
                                                   ORDER BY k.ts, k.cmd_id) AS rank
                FROM k JOIN f ON f.cmd_id = k.cmd_id)
SELECT k.cmd_id, k.target_id AS conference_id, ranked.rank,
       coalesce(coalesce(t.n, 0) + ranked.rank <= k.seats, false) AS admitted
FROM k LEFT JOIN ranked ON ranked.cmd_id = k.cmd_id
LEFT JOIN t ON t.conference_id = k.target_id
"""
