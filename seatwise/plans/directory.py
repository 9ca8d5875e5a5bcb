"""Whole-table listings: rosters, schedules, feedback with authors, public
profiles and the first roster page of every conference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.plans.common import host_names, live
from seatwise.sources.tables import CONFERENCE_CORE, USER_NAMES, Tables


def conference_rosters(confs: DataFrame, users: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every live conference's attendees that exist in users, with names."""
    return (pairs.join(live(confs).select(F.col("id").alias("conference_id")),
                       "conference_id", "left_semi")
            .join(users.select(F.col("id").alias("user_id"), "name"), "user_id", "inner")
            .select("conference_id", "user_id", "name"))


def conference_rosters_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return conference_rosters(t.live("conferences", CONFERENCE_CORE), t.distinct("users", USER_NAMES), t.pairs())


CONFERENCE_ROSTERS_SQL = """
SELECT DISTINCT r.conference_id, r.user_id, u.name
FROM (SELECT DISTINCT user_id, conference_id FROM registrations) r
JOIN (SELECT DISTINCT id, name FROM users) u ON u.id = r.user_id
WHERE r.conference_id IN (SELECT id FROM conferences WHERE deleted_at IS NULL)
"""


def first_roster_pages(confs: DataFrame, users: DataFrame, pairs: DataFrame,
                       n: int = 20) -> DataFrame:
    """The first ``n`` attendees by user id of every live conference.

    ``row_number() <= n + 1`` with a constant bound lets Spark cut each
    conference to n + 1 rows per map task before the shuffle, so the
    conference with most registrations ships almost nothing.
    """
    roster = conference_rosters(confs, users, pairs)
    head = (roster.withColumn("rank", F.row_number().over(
                Window.partitionBy("conference_id").orderBy("user_id")))
            .where(F.col("rank") <= n + 1))
    return (head.withColumn("has_more", F.max("rank").over(
                Window.partitionBy("conference_id")) > n)
            .where(F.col("rank") <= n)
            .select("conference_id", F.col("rank").cast("int").alias("rank"), "user_id",
                    "name", "has_more"))


def first_roster_pages_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return first_roster_pages(t.live("conferences", CONFERENCE_CORE), t.distinct("users", USER_NAMES), t.pairs())


FIRST_ROSTER_PAGES_SQL = """
WITH r AS (SELECT DISTINCT r.conference_id, r.user_id, u.name
           FROM (SELECT DISTINCT user_id, conference_id FROM registrations) r
           JOIN (SELECT DISTINCT id, name FROM users) u ON u.id = r.user_id
           WHERE r.conference_id IN (SELECT id FROM conferences WHERE deleted_at IS NULL)),
     k AS (SELECT *, row_number() OVER (PARTITION BY conference_id ORDER BY user_id) AS rank,
                  count(*) OVER (PARTITION BY conference_id) AS n FROM r)
SELECT conference_id, rank, user_id, name, n > 20 AS has_more FROM k WHERE rank <= 20
"""


def user_schedules(confs: DataFrame, users: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every registration with its conference (deleted ones too) and host."""
    return (pairs.join(confs.select(F.col("id").alias("conference_id"), "title", "status",
                                    "starts_at", "ends_at", "deleted_at", "host_id"),
                       "conference_id", "inner")
            .join(host_names(users), "host_id", "inner")
            .select("user_id", "conference_id", "title", "status", "starts_at", "ends_at",
                    "deleted_at", "host_id", "host_name"))


def user_schedules_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return user_schedules(t.distinct("conferences", CONFERENCE_CORE), t.distinct("users", USER_NAMES), t.pairs())


USER_SCHEDULES_SQL = """
SELECT r.user_id, r.conference_id, c.title, c.status, c.starts_at, c.ends_at, c.deleted_at,
       c.host_id, u.name AS host_name
FROM (SELECT DISTINCT user_id, conference_id FROM registrations) r
JOIN (SELECT DISTINCT * FROM conferences) c ON c.id = r.conference_id
JOIN (SELECT DISTINCT id, name FROM users) u ON u.id = c.host_id
"""


def feedback_with_authors(feedbacks: DataFrame, users: DataFrame) -> DataFrame:
    """Live feedback of known authors (deleted authors included)."""
    return (live(feedbacks)
            .join(users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name")),
                  "user_id", "inner")
            .select(F.col("id").alias("feedback_id"), "conference_id", "user_id", "user_name",
                    "comment", "created_at"))


def feedback_with_authors_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return feedback_with_authors(t.distinct("feedbacks"), t.distinct("users", USER_NAMES))


FEEDBACK_WITH_AUTHORS_SQL = """
SELECT f.id AS feedback_id, f.conference_id, f.user_id, u.name AS user_name, f.comment,
       f.created_at
FROM (SELECT DISTINCT * FROM feedbacks) f
JOIN (SELECT DISTINCT id, name FROM users) u ON u.id = f.user_id
WHERE f.deleted_at IS NULL
"""


def public_profiles(users: DataFrame) -> DataFrame:
    """Live accounts with only public columns: never email, hash or times."""
    return live(users).select("id", "name", "role", "bio").dropDuplicates()


def public_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    return public_profiles(Tables(spark, root).raw("users"))


PUBLIC_PROFILES_SQL = """
SELECT DISTINCT id, name, role, bio FROM users WHERE deleted_at IS NULL
"""
