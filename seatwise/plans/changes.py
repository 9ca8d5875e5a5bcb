"""Set-based table changes: bulk enrollment, conditional soft deletes and a
cascading purge, each returning the next snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.plans.common import SNAPSHOT_TIME, live, ts_lit
from seatwise.plans.rulebook import publish
from seatwise.sources.tables import SCHEMAS, Tables

COHORT_SUFFIX = "@uni.example"


def bulk_enroll(users: DataFrame, confs: DataFrame, registrations: DataFrame,
                suffix: str = COHORT_SUFFIX, prefix: str = "Annual",
                as_of: dt.datetime = SNAPSHOT_TIME) -> DataFrame:
    """New (user, conference) pairs enrolling a cohort in chosen conferences.

    The enrollment is defined as every cohort user in every chosen
    conference, so the result is a product; the chosen conferences are the
    small side (titles with a prefix), and AQE broadcasts it when its
    measured size allows. Existing pairs are left out, and no seat, status,
    host or time rule applies.
    """
    cohort = live(users).where(F.col("email").endswith(suffix)).select(
        F.col("id").alias("user_id")).distinct()
    chosen = live(confs).where(F.col("title").startswith(prefix)).select(
        F.col("id").alias("conference_id")).distinct()
    existing = registrations.select("user_id", "conference_id").distinct()
    return (cohort.crossJoin(chosen)
            .join(existing, ["user_id", "conference_id"], "left_anti")
            .withColumn("created_at", ts_lit(as_of)))


def bulk_enroll_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    held = t.raw("registrations")
    added = bulk_enroll(t.distinct("users"), t.distinct("conferences"), held)
    return publish(spark, "bulk_enroll", added,
                   registrations=held.unionByName(added.select(held.columns)))


BULK_ENROLL_SQL = """
SELECT u.id AS user_id, c.id AS conference_id, TIMESTAMPTZ '2024-01-16 00:00:00+00' AS created_at
FROM (SELECT DISTINCT id FROM users WHERE deleted_at IS NULL AND ends_with(email, '@uni.example')) u
CROSS JOIN (SELECT DISTINCT id FROM conferences
            WHERE deleted_at IS NULL AND starts_with(title, 'Annual')) c
WHERE NOT EXISTS (SELECT 1 FROM registrations r
                  WHERE r.user_id = u.id AND r.conference_id = c.id)
"""


def bulk_soft_delete(confs: DataFrame, pattern: str = "%(snake_case edition)",
                     stamp: dt.datetime = dt.datetime(2024, 1, 15, tzinfo=dt.timezone.utc)
                     ) -> DataFrame:
    """Next conferences table: every row whose whole title matches the LIKE
    ``pattern`` (case-sensitive) gets ``deleted_at = stamp``; nothing else
    changes, updated_at included."""
    hit = F.col("title").like(pattern)
    return confs.withColumn("deleted_at", F.when(hit, ts_lit(stamp)).otherwise(F.col("deleted_at")))


def bulk_soft_delete_job(spark: SparkSession, root: str) -> DataFrame:
    nxt = publish(spark, "bulk_soft_delete",
                  bulk_soft_delete(Tables(spark, root).distinct("conferences")))
    return nxt.select("id", "title", "status", "starts_at", "ends_at", "host_id", "updated_at",
                      "deleted_at")


BULK_SOFT_DELETE_SQL = """
SELECT id, title, status, starts_at, ends_at, host_id, updated_at,
       CASE WHEN title LIKE '%(snake_case edition)' THEN TIMESTAMPTZ '2024-01-15 00:00:00+00'
            ELSE deleted_at END AS deleted_at
FROM (SELECT DISTINCT * FROM conferences)
"""


def purge_users(users: DataFrame, confs: DataFrame, registrations: DataFrame,
                feedbacks: DataFrame, sessions: DataFrame, suffix: str = COHORT_SUFFIX
                ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Hard-delete a cohort and everything that cascades from it.

    The cohort's hosted conferences go first, with their registrations and
    feedback. A cohort user whose feedback sits on a surviving conference is
    blocked (that reference does not cascade) and stays with all their rows;
    the others go with their registrations and sessions. Returns the report
    (table_name, row_key, outcome) and the next snapshots of all five tables.
    """
    cohort = users.where(F.col("email").endswith(suffix)).select(F.col("id").alias("uid")).distinct()
    gone_confs = (confs.join(cohort, F.col("host_id") == F.col("uid"), "left_semi")
                  .select(F.col("id").alias("cid")).distinct())
    surviving_fb = feedbacks.join(gone_confs, F.col("conference_id") == F.col("cid"), "left_anti")
    blocked = (cohort.join(surviving_fb, F.col("uid") == F.col("user_id"), "left_semi"))
    removed_users = cohort.join(blocked, "uid", "left_anti")
    reg_gone = (registrations.join(gone_confs, F.col("conference_id") == F.col("cid"), "left_semi")
                .unionByName(registrations.join(removed_users, F.col("user_id") == F.col("uid"),
                                                "left_semi")))
    fb_gone = feedbacks.join(gone_confs, F.col("conference_id") == F.col("cid"), "left_semi")
    ses_gone = sessions.join(removed_users, F.col("user_id") == F.col("uid"), "left_semi")

    def report(df: DataFrame, table: str, key, outcome: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), key.alias("row_key"),
                         F.lit(outcome).alias("outcome"))

    rep = (report(gone_confs, "conferences", F.col("cid"), "removed")
           .unionByName(report(removed_users, "users", F.col("uid"), "removed"))
           .unionByName(report(blocked, "users", F.col("uid"), "blocked"))
           .unionByName(report(reg_gone, "registrations",
                               F.concat_ws("|", "user_id", "conference_id"), "removed"))
           .unionByName(report(fb_gone, "feedbacks", F.col("id"), "removed"))
           .unionByName(report(ses_gone, "auth_sessions", F.col("token"), "removed"))
           .distinct())
    nxt = {
        "users": users.join(removed_users, F.col("id") == F.col("uid"), "left_anti"),
        "conferences": confs.join(gone_confs, F.col("id") == F.col("cid"), "left_anti"),
        "registrations": registrations.join(
            reg_gone.select("user_id", "conference_id").distinct(),
            ["user_id", "conference_id"], "left_anti"),
        "feedbacks": feedbacks.join(fb_gone.select("id").distinct(), "id", "left_anti"),
        "auth_sessions": sessions.join(ses_gone.select("token").distinct(), "token", "left_anti"),
    }
    nxt = {name: df.select(*SCHEMAS[name].fieldNames()) for name, df in nxt.items()}
    return rep, nxt


def purge_users_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    report, tables = purge_users(t.distinct("users"), t.distinct("conferences"),
                       t.raw("registrations").dropDuplicates(), t.distinct("feedbacks"),
                       t.raw("auth_sessions").dropDuplicates())
    return publish(spark, "purge_users", report, **tables)


PURGE_USERS_SQL = """
WITH cohort AS (SELECT DISTINCT id FROM users WHERE ends_with(email, '@uni.example')),
     gc AS (SELECT DISTINCT id FROM conferences WHERE host_id IN (SELECT id FROM cohort)),
     blocked AS (SELECT id FROM cohort WHERE id IN (
                   SELECT user_id FROM feedbacks WHERE conference_id NOT IN (SELECT id FROM gc))),
     ru AS (SELECT id FROM cohort WHERE id NOT IN (SELECT id FROM blocked))
SELECT 'conferences' AS table_name, id AS row_key, 'removed' AS outcome FROM gc
UNION SELECT 'users', id, 'removed' FROM ru
UNION SELECT 'users', id, 'blocked' FROM blocked
UNION SELECT 'registrations', user_id || '|' || conference_id, 'removed' FROM registrations
      WHERE conference_id IN (SELECT id FROM gc) OR user_id IN (SELECT id FROM ru)
UNION SELECT 'feedbacks', id, 'removed' FROM feedbacks WHERE conference_id IN (SELECT id FROM gc)
UNION SELECT 'auth_sessions', token, 'removed' FROM auth_sessions
      WHERE user_id IN (SELECT id FROM ru)
"""
