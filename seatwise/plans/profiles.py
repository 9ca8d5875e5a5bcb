"""Profile lookups from the request log: the full own profile on the me
route, the public view by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.auth import token_error
from seatwise.functions.ids import canonical_uuid, is_uuid
from seatwise.plans.common import live
from seatwise.sources.requests import FAIL_PARSE_REQUEST, requests_for, route_segment
from seatwise.sources.tables import Tables

PRIVATE = ["email", "created_at", "updated_at"]


def profiles(requests: DataFrame, users: DataFrame) -> DataFrame:
    """One answer per profile request; the password hash never leaves."""
    me = requests_for(requests, "GET", "/api/v1/users/me").withColumn("_me", F.lit(True))
    by_id = requests_for(requests, "GET", "/api/v1/users/:id").withColumn("_me", F.lit(False))
    cmds = me.unionByName(by_id).withColumn("target_id", route_segment(F.col("route"), F.col("path")))
    wanted = F.when(F.col("_me"), F.col("requester_id")).otherwise(canonical_uuid(F.col("target_id")))
    found = live(users).select(F.col("id").alias("_id"), "name", "email", "role", "bio",
                               "created_at", "updated_at").dropDuplicates()
    joined = cmds.withColumn("_wanted", wanted).join(found, F.col("_wanted") == F.col("_id"), "left")
    error = F.coalesce(
        token_error(F.col("requester_id"), F.col("token_expires_at"), F.col("ts")),
        F.when(~F.col("_me") & ~F.coalesce(is_uuid(F.col("target_id")), F.lit(False)),
               F.lit(FAIL_PARSE_REQUEST)),
        F.when(F.col("_id").isNull(), F.lit("NOT_FOUND")))
    ok = F.col("error_code").isNull()
    return (joined.withColumn("error_code", error)
            .select("cmd_id", "error_code", F.when(ok, F.col("_id")).alias("id"),
                    F.when(ok, F.col("name")).alias("name"),
                    F.when(ok & F.col("_me"), F.col("email")).alias("email"),
                    F.when(ok, F.col("role")).alias("role"), F.when(ok, F.col("bio")).alias("bio"),
                    F.when(ok & F.col("_me"), F.col("created_at")).alias("created_at"),
                    F.when(ok & F.col("_me"), F.col("updated_at")).alias("updated_at")))


def profiles_job(spark: SparkSession, root: str) -> DataFrame:
    return profiles(Tables(spark, root).raw("api_requests"), Tables(spark, root).distinct("users"))


PROFILES_SQL = """
WITH q AS (SELECT DISTINCT ON (cmd_id) cmd_id, ts, route, requester_id, token_expires_at,
                  split_part(path, '/', 5) AS target_id, route = '/api/v1/users/me' AS me
           FROM api_requests WHERE method = 'GET'
             AND route IN ('/api/v1/users/me', '/api/v1/users/:id')),
     u AS (SELECT DISTINCT ON (id) * FROM users WHERE deleted_at IS NULL),
     j AS (SELECT q.*, u.id AS uid, u.name, u.email, u.role, u.bio, u.created_at, u.updated_at,
                  CASE WHEN requester_id IS NULL THEN 'NO_BEARER_TOKEN'
                       WHEN token_expires_at < ts THEN 'INVALID_BEARER_TOKEN'
                       WHEN NOT me AND NOT coalesce(regexp_full_match(target_id,
                         '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'),
                         false) THEN 'FAIL_PARSE_REQUEST'
                       WHEN u.id IS NULL THEN 'NOT_FOUND' END AS error_code
           FROM q LEFT JOIN u ON u.id = CASE WHEN me THEN q.requester_id
                                             ELSE lower(q.target_id) END)
SELECT cmd_id, error_code,
       CASE WHEN error_code IS NULL THEN uid END AS id,
       CASE WHEN error_code IS NULL THEN name END AS name,
       CASE WHEN error_code IS NULL AND me THEN email END AS email,
       CASE WHEN error_code IS NULL THEN role END AS role,
       CASE WHEN error_code IS NULL THEN bio END AS bio,
       CASE WHEN error_code IS NULL AND me THEN created_at END AS created_at,
       CASE WHEN error_code IS NULL AND me THEN updated_at END AS updated_at
FROM j
"""
