"""Catalog reads: the public catalog, title search, seat availability and
conference lookups from the request log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.auth import token_error
from seatwise.functions.ids import canonical_uuid, is_uuid
from seatwise.functions.patterns import contains_pattern
from seatwise.plans.common import SNAPSHOT_TIME, host_names, live, seats_taken, ts_lit
from seatwise.sources.requests import FAIL_PARSE_REQUEST, requests_for, route_segment
from seatwise.sources.tables import CONFERENCE_CORE, USER_NAMES, Tables

NOT_FOUND = "NOT_FOUND"
FORBIDDEN_USER = "FORBIDDEN_USER"


def catalog_view(confs: DataFrame, users: DataFrame, pairs: DataFrame,
                 as_of: dt.datetime = SNAPSHOT_TIME) -> DataFrame:
    """Live, approved conferences not yet ended, with host name and seats taken."""
    listed = (live(confs)
              .where((F.col("status") == "approved") & (F.col("ends_at") > ts_lit(as_of)))
              .select("id", "title", "host_id", "seats", "starts_at", "ends_at"))
    counts = seats_taken(pairs.join(listed.select(F.col("id").alias("conference_id")),
                                    "conference_id", "left_semi"))
    return (listed.join(host_names(users), "host_id", "inner")
            .join(counts.withColumnRenamed("conference_id", "id"), "id", "left")
            .select(F.col("id").alias("conference_id"), "title", "host_id", "host_name",
                    "seats", F.coalesce("seats_taken", F.lit(0).cast("long")).alias("seats_taken"),
                    "starts_at", "ends_at"))


def catalog_view_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog_view(t.live("conferences", CONFERENCE_CORE), t.distinct("users", USER_NAMES), t.pairs())


CATALOG_VIEW_SQL = """
WITH c AS (SELECT DISTINCT * FROM conferences),
     u AS (SELECT DISTINCT id, name FROM users),
     t AS (SELECT conference_id, count(*) AS n
           FROM (SELECT DISTINCT user_id, conference_id FROM registrations) GROUP BY 1)
SELECT c.id AS conference_id, c.title, c.host_id, u.name AS host_name, c.seats,
       coalesce(t.n, 0) AS seats_taken, c.starts_at, c.ends_at
FROM c JOIN u ON u.id = c.host_id LEFT JOIN t ON t.conference_id = c.id
WHERE c.deleted_at IS NULL AND c.status = 'approved'
  AND c.ends_at > TIMESTAMPTZ '2024-01-16 00:00:00+00'
"""


def title_search(confs: DataFrame, text: str = "widget") -> DataFrame:
    """Live conferences whose title contains ``text``, case-insensitively.

    ``%`` and ``_`` in ``text`` are wildcards, as in the service, and a
    backslash before an ordinary character is dropped.
    """
    pattern = F.lower(contains_pattern(F.lit(text)))
    return (live(confs).where(F.like(F.lower(F.col("title")), pattern))
            .select(F.col("id").alias("conference_id"), "title", "status"))


def title_search_job(spark: SparkSession, root: str) -> DataFrame:
    return title_search(Tables(spark, root).live("conferences", CONFERENCE_CORE))


TITLE_SEARCH_SQL = """
SELECT DISTINCT id AS conference_id, title, status FROM conferences
WHERE deleted_at IS NULL AND lower(title) LIKE '%widget%'
"""


def seat_availability(confs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Seats taken, seats left (floored at 0) and fullness of live conferences."""
    counts = seats_taken(pairs)
    return (live(confs).select("id", "seats")
            .join(counts.withColumnRenamed("conference_id", "id"), "id", "left")
            .select(F.col("id").alias("conference_id"), "seats",
                    F.coalesce("seats_taken", F.lit(0).cast("long")).alias("taken"))
            .withColumn("seats_left", F.greatest(F.col("seats") - F.col("taken"),
                                                 F.lit(0).cast("long")))
            .withColumn("is_full", F.col("taken") >= F.col("seats")))


def seat_availability_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return seat_availability(t.live("conferences", CONFERENCE_CORE), t.pairs())


SEAT_AVAILABILITY_SQL = """
WITH t AS (SELECT conference_id, count(*) AS n
           FROM (SELECT DISTINCT user_id, conference_id FROM registrations) GROUP BY 1)
SELECT c.id AS conference_id, c.seats, coalesce(t.n, 0) AS taken,
       greatest(c.seats - coalesce(t.n, 0), 0) AS seats_left,
       coalesce(t.n, 0) >= c.seats AS is_full
FROM (SELECT DISTINCT id, seats, deleted_at FROM conferences) c
LEFT JOIN t ON t.conference_id = c.id
WHERE c.deleted_at IS NULL
"""


def conference_details(requests: DataFrame, confs: DataFrame, users: DataFrame,
                       pairs: DataFrame) -> DataFrame:
    """Answer every conference lookup with the conference or the first error.

    Checks in order: NO_BEARER_TOKEN, INVALID_BEARER_TOKEN, FAIL_PARSE_REQUEST
    (target not a UUID), NOT_FOUND (no live conference, or its host missing
    from users), FORBIDDEN_USER (a plain user asking for a non-approved
    conference they do not host).
    """
    cmds = (requests_for(requests, "GET", "/api/v1/conferences/:id")
            .select("cmd_id", "ts", "requester_id", "requester_role", "token_expires_at",
                    route_segment(F.col("route"), F.col("path")).alias("target_id")))
    found = (live(confs).join(host_names(users), "host_id", "inner")
             .select(F.col("id").alias("conference_id"), "title", "status", "seats",
                     "starts_at", "ends_at", "host_id", "host_name"))
    counts = seats_taken(pairs.join(found.select("conference_id"), "conference_id", "left_semi"))
    found = (found.join(counts, "conference_id", "left")
             .withColumn("seats_taken", F.coalesce("seats_taken", F.lit(0).cast("long"))))
    joined = cmds.join(found, canonical_uuid(F.col("target_id")) == F.col("conference_id"), "left")
    error = F.coalesce(
        token_error(F.col("requester_id"), F.col("token_expires_at"), F.col("ts")),
        F.when(~F.coalesce(is_uuid(F.col("target_id")), F.lit(False)), F.lit(FAIL_PARSE_REQUEST)),
        F.when(F.col("conference_id").isNull(), F.lit(NOT_FOUND)),
        F.when((F.col("requester_role") == "user") & (F.col("status") != "approved")
               & (F.col("requester_id") != F.col("host_id")), F.lit(FORBIDDEN_USER)))
    out_cols = ["conference_id", "title", "status", "seats", "seats_taken", "starts_at",
                "ends_at", "host_id", "host_name"]
    return (joined.withColumn("error_code", error)
            .select("cmd_id", "error_code",
                    *[F.when(F.col("error_code").isNull(), F.col(c)).alias(c) for c in out_cols]))


def conference_details_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return conference_details(t.raw("api_requests"), t.live("conferences", CONFERENCE_CORE),
                              t.distinct("users", USER_NAMES), t.pairs())


CONFERENCE_DETAILS_SQL = """
WITH q AS (SELECT DISTINCT ON (cmd_id) cmd_id, ts, requester_id, requester_role,
                  token_expires_at, split_part(path, '/', 5) AS target_id
           FROM api_requests WHERE method = 'GET' AND route = '/api/v1/conferences/:id'),
     c AS (SELECT DISTINCT ON (c.id) c.id, c.title, c.status, c.seats, c.starts_at, c.ends_at,
                  c.host_id, u.name AS host_name
           FROM conferences c JOIN (SELECT DISTINCT id, name FROM users) u ON u.id = c.host_id
           WHERE c.deleted_at IS NULL),
     t AS (SELECT conference_id, count(*) AS n
           FROM (SELECT DISTINCT user_id, conference_id FROM registrations) GROUP BY 1),
     j AS (SELECT q.*, c.*, coalesce(t.n, 0) AS taken,
                  CASE WHEN q.requester_id IS NULL THEN 'NO_BEARER_TOKEN'
                       WHEN q.token_expires_at < q.ts THEN 'INVALID_BEARER_TOKEN'
                       WHEN NOT coalesce(regexp_full_match(q.target_id,
                         '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'),
                         false) THEN 'FAIL_PARSE_REQUEST'
                       WHEN c.id IS NULL THEN 'NOT_FOUND'
                       WHEN q.requester_role = 'user' AND c.status <> 'approved'
                            AND q.requester_id <> c.host_id THEN 'FORBIDDEN_USER' END AS code
           FROM q LEFT JOIN c ON c.id = lower(q.target_id)
           LEFT JOIN t ON t.conference_id = c.id)
SELECT cmd_id, code AS error_code,
       CASE WHEN code IS NULL THEN id END AS conference_id,
       CASE WHEN code IS NULL THEN title END AS title,
       CASE WHEN code IS NULL THEN status END AS status,
       CASE WHEN code IS NULL THEN seats END AS seats,
       CASE WHEN code IS NULL THEN taken END AS seats_taken,
       CASE WHEN code IS NULL THEN starts_at END AS starts_at,
       CASE WHEN code IS NULL THEN ends_at END AS ends_at,
       CASE WHEN code IS NULL THEN host_id END AS host_id,
       CASE WHEN code IS NULL THEN host_name END AS host_name
FROM j
"""
