"""Calendar and attendee conflicts, conflict details for proposals, and each
host's active proposal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.functions.ids import is_lower_uuid
from seatwise.functions.times import parse_rfc3339
from seatwise.operators.intervals import overlap_join
from seatwise.plans.common import SNAPSHOT_TIME, live, ts_lit
from seatwise.sources.requests import body_object, requests_for
from seatwise.sources.tables import CONFERENCE_CORE, Tables

MAX_CONFLICT_DETAILS = 10


def approved_calendar(confs: DataFrame, prefix: str = "c") -> DataFrame:
    """Live approved conferences: the one shared calendar."""
    return (live(confs).where(F.col("status") == "approved")
            .select(F.col("id").alias(f"{prefix}_id"), F.col("title").alias(f"{prefix}_title"),
                    F.col("starts_at").alias(f"{prefix}_starts_at"),
                    F.col("ends_at").alias(f"{prefix}_ends_at")))


def calendar_conflicts(confs: DataFrame) -> DataFrame:
    """Pairs (live pending probe, live approved other) that strictly overlap."""
    probes = (live(confs).where(F.col("status") == "pending")
              .select(F.col("id").alias("conference_id"), F.col("starts_at").alias("p_starts_at"),
                      F.col("ends_at").alias("p_ends_at")))
    pairs = overlap_join(probes, approved_calendar(confs), "p_starts_at", "p_ends_at",
                         "c_starts_at", "c_ends_at", closed=False,
                         extra=F.col("c_id") != F.col("conference_id"))
    return pairs.select("conference_id", F.col("c_id").alias("conflicting_id"),
                        F.col("c_starts_at").alias("conflicting_starts_at"),
                        F.col("c_ends_at").alias("conflicting_ends_at"))


def calendar_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return calendar_conflicts(Tables(spark, root).live("conferences", CONFERENCE_CORE))


CALENDAR_CONFLICTS_SQL = """
WITH c AS (SELECT DISTINCT id, status, starts_at, ends_at, deleted_at FROM conferences)
SELECT p.id AS conference_id, a.id AS conflicting_id,
       a.starts_at AS conflicting_starts_at, a.ends_at AS conflicting_ends_at
FROM c p JOIN c a ON a.starts_at < p.ends_at AND a.ends_at > p.starts_at AND a.id <> p.id
WHERE p.deleted_at IS NULL AND p.status = 'pending'
  AND a.deleted_at IS NULL AND a.status = 'approved'
"""


def seat_requests(requests: DataFrame) -> DataFrame:
    """Seat requests with a requester and a well-formed body conference id."""
    cid = F.try_element_at(body_object(F.col("body")), F.lit("conference_id"))
    return (requests_for(requests, "POST", "/api/v1/registrations")
            .where(F.col("requester_id").isNotNull())
            .select("cmd_id", "ts", "requester_id", "requester_role", cid.alias("target_id"))
            .where(is_lower_uuid(F.col("target_id"))))


def registered_intervals(pairs: DataFrame, confs: DataFrame) -> DataFrame:
    """Each user's registrations on live conferences, with the intervals."""
    return pairs.join(live(confs).select(F.col("id").alias("conference_id"),
                                         F.col("starts_at").alias("r_starts_at"),
                                         F.col("ends_at").alias("r_ends_at")),
                      "conference_id", "inner")


def attendee_conflicts(requests: DataFrame, confs: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each seat request, the requester's registrations on other live
    conferences that overlap the target, touching included."""
    targets = (seat_requests(requests)
               .join(live(confs).select(F.col("id").alias("target_id"),
                                        F.col("starts_at").alias("t_starts_at"),
                                        F.col("ends_at").alias("t_ends_at")),
                     "target_id", "inner"))
    mine = registered_intervals(pairs, confs)
    hits = overlap_join(targets, mine, "t_starts_at", "t_ends_at", "r_starts_at", "r_ends_at",
                        closed=True, keys=[("requester_id", "user_id")],
                        extra=F.col("conference_id") != F.col("target_id"))
    return hits.select("cmd_id", "conference_id", F.col("r_starts_at").alias("starts_at"),
                       F.col("r_ends_at").alias("ends_at"))


def attendee_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return attendee_conflicts(t.raw("api_requests"), t.live("conferences", CONFERENCE_CORE), t.pairs())


ATTENDEE_CONFLICTS_SQL = """
WITH q AS (SELECT DISTINCT ON (cmd_id) cmd_id, requester_id,
                  json_extract_string(body, '$.conference_id') AS target_id
           FROM api_requests
           WHERE method = 'POST' AND route = '/api/v1/registrations'
             AND requester_id IS NOT NULL AND json_valid(body)
             AND json_type(body) = 'OBJECT'),
     c AS (SELECT DISTINCT id, starts_at, ends_at FROM conferences WHERE deleted_at IS NULL),
     r AS (SELECT DISTINCT user_id, conference_id FROM registrations)
SELECT q.cmd_id, o.id AS conference_id, o.starts_at, o.ends_at
FROM q JOIN c t ON t.id = q.target_id
JOIN r ON r.user_id = q.requester_id
JOIN c o ON o.id = r.conference_id
WHERE regexp_full_match(q.target_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
  AND o.id <> t.id AND o.starts_at <= t.ends_at AND o.ends_at >= t.starts_at
"""


def proposal_times(requests: DataFrame) -> DataFrame:
    """Proposals whose body parses, with both times as UTC instants."""
    fields = body_object(F.col("body"))
    return (requests_for(requests, "POST", "/api/v1/conferences")
            .select("cmd_id", "ts", "requester_id",
                    parse_rfc3339(F.try_element_at(fields, F.lit("starts_at"))).alias("p_starts_at"),
                    parse_rfc3339(F.try_element_at(fields, F.lit("ends_at"))).alias("p_ends_at"))
            .where(F.col("p_starts_at").isNotNull() & F.col("p_ends_at").isNotNull()))


def conflict_details(requests: DataFrame, confs: DataFrame,
                     limit: int = MAX_CONFLICT_DETAILS) -> DataFrame:
    """Per proposal, the count of clashing approved conferences and the first
    ``limit`` of them by (starts_at, id).

    The per-request limit is a window with a constant bound, which Spark
    applies per map task before the shuffle; the count is a partial
    aggregation. No request's full conflict list is ever collected.
    """
    hits = overlap_join(proposal_times(requests).drop("ts", "requester_id"),
                        approved_calendar(confs), "p_starts_at", "p_ends_at",
                        "c_starts_at", "c_ends_at", closed=False)
    counts = hits.groupBy("cmd_id").agg(F.count(F.lit(1)).alias("n_conflicts"))
    first = (hits.withColumn("_n", F.row_number().over(
                Window.partitionBy("cmd_id").orderBy("c_starts_at", "c_id")))
             .where(F.col("_n") <= limit)
             .groupBy("cmd_id")
             .agg(F.array_sort(F.collect_list(F.struct(
                 F.col("_n"), F.col("c_id").alias("id"), F.col("c_title").alias("title"),
                 F.col("c_starts_at").alias("starts_at"), F.col("c_ends_at").alias("ends_at")))
             ).alias("_items")))
    details = F.transform(F.col("_items"), lambda e: F.struct(
        e["id"].alias("id"), e["title"].alias("title"), e["starts_at"].alias("starts_at"),
        e["ends_at"].alias("ends_at")))
    return counts.join(first, "cmd_id").select("cmd_id", "n_conflicts",
                                               details.alias("conflicts"))


def conflict_details_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return conflict_details(t.raw("api_requests"), t.live("conferences", CONFERENCE_CORE))


def active_proposals(confs: DataFrame, as_of: dt.datetime = SNAPSHOT_TIME) -> DataFrame:
    """Per host, the live pending conference not yet ended with the greatest
    (starts_at, id), and how many such conferences the host has."""
    active = (live(confs).where((F.col("status") == "pending")
                                & (F.col("ends_at") > ts_lit(as_of))))
    return (active.groupBy("host_id")
            .agg(F.max(F.struct("starts_at", "id")).alias("_top"),
                 F.count(F.lit(1)).alias("n_active"))
            .select("host_id", F.col("_top.id").alias("conference_id"),
                    F.col("_top.starts_at").alias("starts_at"), "n_active"))


def active_proposals_job(spark: SparkSession, root: str) -> DataFrame:
    return active_proposals(Tables(spark, root).live("conferences", CONFERENCE_CORE))


ACTIVE_PROPOSALS_SQL = """
WITH a AS (SELECT DISTINCT id, host_id, starts_at FROM conferences
           WHERE deleted_at IS NULL AND status = 'pending'
             AND ends_at > TIMESTAMPTZ '2024-01-16 00:00:00+00')
SELECT host_id, arg_max(id, (starts_at, id)) AS conference_id,
       max(starts_at) AS starts_at, count(*) AS n_active
FROM a GROUP BY host_id
"""
