"""Shared pieces of the rule jobs: typed command rows, the ordered checks
every write passes first, and the first-winner-per-key resolution.

A rule job judges a whole table of commands of one kind. In serial mode the
result equals running them one at a time in (ts, cmd_id) order. Where an
accepted command changes later outcomes only through one key (a conference
deleted once, an email taken once, one feedback per pair), the first command
that passes every check wins its key, found by a partial aggregation, and
every later one sees the effect; no iteration is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.auth import auth_error
from seatwise.sources.requests import (FAIL_PARSE_REQUEST, body_object, is_json_boolean,
                                       is_json_integer, is_json_string, requests_for,
                                       route_segment)
from seatwise.session import fresh_dir

VALIDATION_ERROR = "VALIDATION_ERROR"
NOT_FOUND = "NOT_FOUND"
FORBIDDEN_USER = "FORBIDDEN_USER"



def order() -> Column:
    """The serial order of commands: (ts, cmd_id)."""
    return F.struct("ts", "cmd_id")


def valid_then(since: str = "since", until: str = "until") -> Column:
    """True for versions that hold when the request comes; null is no limit. The
    request that ends a version still finds it."""
    return ((F.col(since).isNull() | (F.col(since) < order()))
            & (F.col(until).isNull() | (order() <= F.col(until))))


def commands_for(requests: DataFrame, method: str, route: str) -> DataFrame:
    """One typed row per command of one action.

    Columns: cmd_id, ts, requester_id, requester_role, token_expires_at,
    target_id, body, fields (body members, NULL when the body is not one JSON
    object) and auth_code (the middleware's verdict).
    """
    action = f"{method} {route}"
    return (requests_for(requests, method, route)
            .select("cmd_id", "ts", "requester_id", "requester_role", "token_expires_at",
                    route_segment(F.col("route"), F.col("path")).alias("target_id"), "body",
                    body_object(F.col("body")).alias("fields"),
                    auth_error(F.lit(action), F.col("requester_id"), F.col("requester_role"),
                               F.col("token_expires_at"), F.col("ts")).alias("auth_code")))


def member(name: str) -> Column:
    return F.try_element_at(F.col("fields"), F.lit(name))


def typed_ok(strings: list[str] = (), integers: list[str] = (), booleans: list[str] = ()
             ) -> Column:
    """The body is one JSON object and the named members have JSON types the
    service's binding accepts (a JSON null counts as absent)."""
    ok = F.col("fields").isNotNull()
    for name in strings:
        ok = ok & is_json_string(F.col("body"), name)
    for name in integers:
        ok = ok & is_json_integer(F.col("body"), name)
    for name in booleans:
        ok = ok & is_json_boolean(F.col("body"), name)
    return ok


def when(cond: Column, code: str) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(code))


def first_winners(cmds: DataFrame, key: list[str], candidate: Column) -> DataFrame:
    """Add ``_after_winner``: true when an earlier command of the same key is
    the first one that passes every check (the key's winner)."""
    winners = (cmds.where(candidate).groupBy(*key)
               .agg(F.min(order()).alias("_winner")))
    return (cmds.join(winners, key, "left")
            .withColumn("_after_winner", F.coalesce(order() > F.col("_winner"), F.lit(False)))
            .withColumn("_is_winner", F.coalesce(order() == F.col("_winner"), F.lit(False)))
            .drop("_winner"))


def publish(spark: SparkSession, job: str, result: DataFrame, **tables: DataFrame) -> DataFrame:
    """Write a job's result and its other tables side by side into a new folder
    under the checkpoint root, and return the result as written. Existing data
    is never replaced."""
    folder = fresh_dir(spark, job)
    for name, df in {"result": result, **tables}.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    return spark.read.schema(result.schema).parquet(f"{folder}/result.parquet")


__all__ = ["FAIL_PARSE_REQUEST", "VALIDATION_ERROR", "NOT_FOUND", "FORBIDDEN_USER", "order", "valid_then",
           "commands_for", "member", "typed_ok", "when", "first_winners", "publish"]
