"""One-time codes: replay of the code store, and the sign-up and password
reset flows built on it.

State lives per (email, purpose). An issue stores a code and restarts its
ten-minute life; a check only reads; a correct redeem consumes the code; a
wrong one changes nothing. In batch, events are cut into segments by a
running count of issues per key (skew-safe), each segment reads its issue's
code, and the first correct redeem of a segment, found by a partial
aggregation, consumes it for the rest of the segment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.ids import time_ordered_id
from seatwise.functions.validation import failures
from seatwise.operators.ranking import running_total
from seatwise.plans.accounts import (EMAIL_ALREADY_REGISTERED, SESSION_TTL, USER_COLUMNS,
                                     _ttl, account_by_email, merge_logins, session_token)
from seatwise.plans.common import live
from seatwise.plans.rulebook import (FAIL_PARSE_REQUEST, NOT_FOUND, VALIDATION_ERROR,
                                     commands_for, member, typed_ok, when, publish)
from seatwise.sources.tables import Tables

CODE_TTL = dt.timedelta(minutes=10)
INVALID_OTP = "INVALID_OTP"
KEY = ["email", "purpose"]


def replay_code_events(events: DataFrame, ttl: dt.timedelta = CODE_TTL) -> DataFrame:
    """Outcome of every event: ``issued``, ``ok`` or ``INVALID_OTP``.

    ``events``: event_id, ts, email, purpose, action (issue, check, redeem),
    code; one row per event. Order within a key is (ts, event_id).
    """
    seg = running_total(events, KEY, ["ts", "event_id"],
                        weight=(F.col("action") == "issue").cast("long"), out="_seg")
    issues = seg.where(F.col("action") == "issue").select(
        *KEY, "_seg", F.col("code").alias("_code"), F.col("ts").alias("_issued"))
    joined = seg.join(issues, [*KEY, "_seg"], "left")
    fits = (F.col("_code").isNotNull() & (F.col("code") == F.col("_code"))
            & (F.col("ts") < F.col("_issued") + F.make_dt_interval(
                F.lit(0), F.lit(0), F.lit(0), F.lit(ttl.total_seconds()))))
    joined = joined.withColumn("_fits", fits)
    consumer = (joined.where((F.col("action") == "redeem") & F.col("_fits"))
                .groupBy(*KEY, "_seg").agg(F.min(F.struct("ts", "event_id")).alias("_used")))
    out = joined.join(consumer, [*KEY, "_seg"], "left")
    after_use = F.coalesce(F.struct("ts", "event_id") > F.col("_used"), F.lit(False))
    outcome = (F.when(F.col("action") == "issue", F.lit("issued"))
               .when(F.col("_fits") & ~after_use, F.lit("ok"))
               .otherwise(F.lit(INVALID_OTP)))
    return out.withColumn("outcome", outcome).drop("_seg", "_code", "_issued", "_fits", "_used")


def replay_codes(code_events: DataFrame, ttl: dt.timedelta = CODE_TTL) -> DataFrame:
    events = code_events.dropDuplicates()
    return replay_code_events(events, ttl).select("event_id", "email", "purpose", "action",
                                                  "ts", "outcome")


def replay_codes_job(spark: SparkSession, root: str) -> DataFrame:
    return replay_codes(Tables(spark, root).raw("code_events"))


REPLAY_CODES_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM code_events),
     s AS (SELECT *, sum(CASE WHEN action = 'issue' THEN 1 ELSE 0 END)
                       OVER (PARTITION BY email, purpose ORDER BY ts, event_id
                             ROWS UNBOUNDED PRECEDING) AS seg FROM e),
     i AS (SELECT email, purpose, seg, code AS icode, ts AS its FROM s WHERE action = 'issue'),
     j AS (SELECT s.*, i.icode, i.its,
                  i.icode IS NOT NULL AND s.code = i.icode
                  AND s.ts < i.its + INTERVAL 10 MINUTE AS fits
           FROM s LEFT JOIN i USING (email, purpose, seg)),
     u AS (SELECT email, purpose, seg, min((ts, event_id)) AS used FROM j
           WHERE action = 'redeem' AND fits GROUP BY ALL)
SELECT event_id, email, purpose, action, ts,
       CASE WHEN action = 'issue' THEN 'issued'
            WHEN fits AND (u.used IS NULL OR (ts, event_id) <= u.used) THEN 'ok'
            ELSE 'INVALID_OTP' END AS outcome
FROM j LEFT JOIN u USING (email, purpose, seg)
"""


def drawn_code(cmd_id: Column, secret: str = "") -> Column:
    """A six-digit code drawn for an issue request, fixed by the command."""
    value = F.conv(F.substring(F.sha2(F.concat(F.lit(f"otp:{secret}:"), cmd_id.cast("string")),
                                      256), 1, 12), 16, 10).cast("decimal(20,0)")
    return F.lpad((value % 1_000_000).cast("long").cast("string"), 6, "0")


def _flow(requests: DataFrame, route: str, step: str, purpose: str, rules: str,
          strings: list[str]) -> DataFrame:
    cmds = commands_for(requests, "POST", route)
    code = F.coalesce(when(~typed_ok(strings=strings), FAIL_PARSE_REQUEST),
                      when(F.size(failures(F.col("fields"), rules)) > 0, VALIDATION_ERROR))
    return cmds.select("cmd_id", "ts", "fields", F.lit(step).alias("step"),
                       F.lit(purpose).alias("purpose"), member("email").alias("email"),
                       member("otp").alias("otp"), code.alias("_pre"))


def _replay_with_history(flows: DataFrame, code_events: DataFrame) -> DataFrame:
    """Replay request flows together with the recorded code events per
    (email, purpose). Request steps become issue, check and redeem events;
    event ids of requests are negative so the two sources never collide."""
    history = (code_events.dropDuplicates()
               .select("event_id", "ts", "email", "purpose", "action", "code",
                       F.lit(None).cast("long").alias("cmd_id")))
    action = (F.when(F.col("step") == "issue", "issue")
              .when(F.col("step") == "check", "check").otherwise("redeem"))
    mine = (flows.where(F.col("_pre").isNull() & F.col("_issue_ok"))
            .select((-F.col("cmd_id") - 1).alias("event_id"), "ts", "email", "purpose",
                    action.alias("action"),
                    F.when(F.col("step") == "issue", drawn_code(F.col("cmd_id")))
                    .otherwise(F.col("otp")).alias("code"), "cmd_id"))
    replayed = replay_code_events(history.unionByName(mine))
    return replayed.where(F.col("cmd_id").isNotNull()).select("cmd_id", "outcome")


def process_signups(requests: DataFrame, users: DataFrame, sessions: DataFrame,
                    ttl: dt.timedelta = SESSION_TTL) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(outcomes, next users, next sessions) of sign-ups with a one-time code.

    An issue stores its code for the email unless a live account holds it. A check
    needs the stored code. So does a redeem, which uses it up and opens an account
    and its first session. An email can open one account only: from then on it
    gets no code, and no code is left for it. So the first redeem that fits, in a
    replay that lets every email have codes, settles all later requests.
    """
    steps = requests.where("purpose = 'register'").dropDuplicates(["request_id"])
    held = live(users).select("email").distinct().withColumn("_held", F.lit(True))
    bare = (F.col("action") == "redeem") & (F.col("name").isNull() | F.col("password_hash").isNull())
    steps = steps.join(held, "email", "left").withColumn("_bare", bare)
    events = steps.where(~F.col("_bare") & F.col("_held").isNull()).select(
        F.col("request_id").alias("event_id"), "ts", "email", "purpose", "action", "code")
    fits = replay_code_events(events).where("outcome = 'ok'").select(
        F.col("event_id").alias("request_id"), "ts", "email", "action").checkpoint()
    at = F.struct("ts", "request_id")
    opened = fits.where("action = 'redeem'").groupBy("email").agg(F.min(at).alias("_opened"))
    judged = steps.join(fits.select("request_id", F.lit(True).alias("_fits")), "request_id", "left").join(
        opened, "email", "left")
    after = F.coalesce(at > F.col("_opened"), F.lit(False))
    code = F.when(F.col("action") == "issue", when(F.col("_held") | after, EMAIL_ALREADY_REGISTERED)).otherwise(
        F.coalesce(when(F.col("_bare"), VALIDATION_ERROR), when(F.col("_fits").isNull() | after, INVALID_OTP)))
    new_id = F.when(at == F.col("_opened"), time_ordered_id(F.col("ts"), F.col("request_id")))
    judged = judged.select("*", code.alias("error_code"), new_id.alias("user_id")).checkpoint()
    made = judged.where("user_id IS NOT NULL")
    added = made.select(
        F.col("user_id").alias("id"), "name", "email", "password_hash", F.lit("user").alias("role"),
        F.lit(None).cast("string").alias("bio"), F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"), F.lit(None).cast("timestamp").alias("deleted_at"))
    logins = made.select("user_id", "ts", F.col("request_id").alias("cmd_id"))
    return (judged.select("request_id", "error_code", "user_id"), users.select(*USER_COLUMNS).unionByName(added),
            merge_logins(sessions, logins, ttl, session_token(F.col("cmd_id"), "sign-up")))


def process_signups_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    outcomes, users, auth_sessions = process_signups(
        t.raw("account_requests"), t.distinct("users"), t.distinct("auth_sessions"))
    return publish(spark, "process_signups", outcomes, users=users, auth_sessions=auth_sessions)


def process_resets(requests: DataFrame, code_events: DataFrame, users: DataFrame,
                   sessions: DataFrame, ttl: dt.timedelta = SESSION_TTL
                   ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(outcomes, next users, next sessions) of password resets.

    Issue: NOT_FOUND unless a live account holds the email, else a code is
    drawn. Reset: INVALID_OTP unless the code matches; the code is consumed,
    then NOT_FOUND without a live account; otherwise the hash is replaced
    (the latest reset wins) and the account is logged in.
    """
    flows = (_flow(requests, "/api/v1/auth/reset-password/otp", "issue", "reset", "reset_issue",
                   ["email"])
             .unionByName(_flow(requests, "/api/v1/auth/reset-password", "reset", "reset",
                                "reset", ["email", "otp", "new_password_hash"])))
    accounts = account_by_email(users)
    flows = (flows.join(accounts, "email", "left")
             .withColumn("_issue_ok", ~((F.col("step") == "issue") & F.col("account_id").isNull())))
    judged = flows.join(_replay_with_history(flows, code_events), "cmd_id", "left")
    code = F.coalesce(
        F.col("_pre"),
        when((F.col("step") == "issue") & F.col("account_id").isNull(), NOT_FOUND),
        when((F.col("step") == "reset") & (F.col("outcome") != "ok"), INVALID_OTP),
        when((F.col("step") == "reset") & F.col("account_id").isNull(), NOT_FOUND))
    judged = judged.withColumn("error_code", code)
    done = judged.where((F.col("step") == "reset") & F.col("error_code").isNull())
    latest = (done.groupBy(F.col("account_id").alias("id"))
              .agg(F.max(F.struct("ts", "cmd_id",
                                  F.try_element_at(F.col("fields"), F.lit("new_password_hash"))
                                  .alias("h"))).alias("_last")))
    nxt_users = (users.join(latest, "id", "left")
                 .withColumn("password_hash", F.coalesce("_last.h", "password_hash"))
                 .withColumn("updated_at", F.coalesce("_last.ts", "updated_at"))
                 .select(*USER_COLUMNS))
    logins = done.select(F.col("account_id").alias("user_id"), "ts", "cmd_id")
    outcomes = judged.select("cmd_id", "step", "error_code")
    return outcomes, nxt_users, merge_logins(sessions, logins, ttl, session_token(F.col("cmd_id")))


def process_resets_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    outcomes, users, auth_sessions = process_resets(t.raw("api_requests"), t.raw("code_events"), t.distinct("users"),
                          t.raw("auth_sessions").dropDuplicates())
    return publish(spark, "process_resets", outcomes, users=users, auth_sessions=auth_sessions)


__all__ = ["replay_codes", "replay_code_events", "process_signups", "process_resets", "_ttl"]
