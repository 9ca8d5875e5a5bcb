"""Replay of login, refresh and logout events per user.

A login replaces the session; a refresh needs the current token unexpired; a
logout needs any session, expired or not, and removes it. In batch, events
are cut into segments by a running count of logins per user (skew-safe):
segment 0 starts from the stored session, segment k from the k-th login. The
first logout of a segment removes its session, found by a partial
aggregation; everything after it in the segment sees no session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.operators.ranking import running_total
from seatwise.plans.accounts import INVALID_REFRESH_TOKEN, SESSION_TTL, _ttl
from seatwise.functions.auth import INVALID_BEARER_TOKEN
from seatwise.sources.tables import Tables


def initial_sessions(sessions: DataFrame) -> DataFrame:
    """Per user, the stored session with the latest created_at, ties to the greater token."""
    return (sessions.dropDuplicates().where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.max(F.struct("created_at", "token", "expires_at")).alias("_s"))
            .select("user_id", F.col("_s.token").alias("_token0"),
                    F.col("_s.expires_at").alias("_expires0")))


def replay_session_events(events: DataFrame, sessions: DataFrame,
                          ttl: dt.timedelta = SESSION_TTL) -> DataFrame:
    seg = running_total(events, ["user_id"], ["ts", "event_id"],
                        weight=(F.col("action") == "login").cast("long"), out="_seg")
    logins = seg.where(F.col("action") == "login").select(
        "user_id", "_seg", F.col("token").alias("_token_k"),
        _ttl(F.col("ts"), ttl).alias("_expires_k"))
    joined = (seg.join(logins, ["user_id", "_seg"], "left")
              .join(initial_sessions(sessions), "user_id", "left"))
    first_seg = F.col("_seg") == 0
    token = F.when(first_seg, F.col("_token0")).otherwise(F.col("_token_k"))
    expires = F.when(first_seg, F.col("_expires0")).otherwise(F.col("_expires_k"))
    has = F.when(first_seg, F.col("_expires0").isNotNull()).otherwise(F.lit(True))
    joined = joined.withColumn("_stoken", token).withColumn("_sexp", expires).withColumn("_has", has)
    removal = (joined.where((F.col("action") == "logout") & F.col("_has"))
               .groupBy("user_id", "_seg").agg(F.min(F.struct("ts", "event_id")).alias("_gone")))
    out = joined.join(removal, ["user_id", "_seg"], "left")
    me = F.struct("ts", "event_id")
    alive = F.col("_has") & (F.col("_gone").isNull() | (me < F.col("_gone")))
    outcome = (F.when(F.col("action") == "login", F.lit("ok"))
               .when(F.col("action") == "refresh",
                     F.when(alive & (F.col("token") == F.col("_stoken"))
                            & (F.col("_sexp") >= F.col("ts")), F.lit("ok"))
                     .otherwise(F.lit(INVALID_REFRESH_TOKEN)))
               .when(F.col("action") == "logout",
                     F.when(F.col("_has") & (me == F.col("_gone")), F.lit("ok"))
                     .otherwise(F.lit(INVALID_BEARER_TOKEN))))
    after = (F.when(F.col("action") == "login", F.col("_sexp"))
             .when(alive, F.col("_sexp")))
    return out.select("event_id", "user_id", "action", "ts", outcome.alias("outcome"),
                      after.alias("expires_at"))


def replay_sessions(session_events: DataFrame, sessions: DataFrame,
                    ttl: dt.timedelta = SESSION_TTL) -> DataFrame:
    return replay_session_events(session_events.dropDuplicates(), sessions, ttl)


def replay_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return replay_sessions(t.raw("session_events"), t.raw("auth_sessions"))


REPLAY_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM session_events),
     s0 AS (SELECT user_id, arg_max(token, (created_at, token)) AS token0,
                   arg_max(expires_at, (created_at, token)) AS exp0
            FROM (SELECT DISTINCT * FROM auth_sessions) WHERE user_id IS NOT NULL GROUP BY 1),
     s AS (SELECT *, sum(CASE WHEN action = 'login' THEN 1 ELSE 0 END)
                       OVER (PARTITION BY user_id ORDER BY ts, event_id
                             ROWS UNBOUNDED PRECEDING) AS seg FROM e),
     l AS (SELECT user_id, seg, token AS tk, ts + INTERVAL 30 DAY AS ek FROM s
           WHERE action = 'login'),
     j AS (SELECT s.*, CASE WHEN seg = 0 THEN s0.token0 ELSE l.tk END AS stoken,
                  CASE WHEN seg = 0 THEN s0.exp0 ELSE l.ek END AS sexp,
                  CASE WHEN seg = 0 THEN s0.exp0 IS NOT NULL ELSE true END AS has
           FROM s LEFT JOIN l USING (user_id, seg) LEFT JOIN s0 USING (user_id)),
     g AS (SELECT user_id, seg, min((ts, event_id)) AS gone FROM j
           WHERE action = 'logout' AND has GROUP BY ALL),
     k AS (SELECT j.*, g.gone, has AND (g.gone IS NULL OR (ts, event_id) < g.gone) AS alive
           FROM j LEFT JOIN g USING (user_id, seg))
SELECT event_id, user_id, action, ts,
       CASE WHEN action = 'login' THEN 'ok'
            WHEN action = 'refresh' THEN CASE WHEN alive AND token = stoken AND sexp >= ts
                                              THEN 'ok' ELSE 'INVALID_REFRESH_TOKEN' END
            WHEN action = 'logout' THEN CASE WHEN has AND (ts, event_id) = gone
                                             THEN 'ok' ELSE 'INVALID_BEARER_TOKEN' END END
         AS outcome,
       CASE WHEN action = 'login' THEN sexp WHEN alive THEN sexp END AS expires_at
FROM k
"""
