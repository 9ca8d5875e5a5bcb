"""The conferences behind refused requests.

With a refusal for a clash or an active proposal the service returns the
conferences concerned. They are looked up among the versions of all conferences,
as they stood when the request was judged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.plans import admissions, proposals
from seatwise.plans import request_log as log
from seatwise.session import checkpoint_root
from seatwise.sources.tables import USER_NAMES, Tables

SHOWN = 10


def _ranked(found: DataFrame, code: str, most: int | None, latest_first: bool = False) -> DataFrame:
    """The first ``most`` conferences behind each request, all if null."""
    by = [F.col(c).desc() if latest_first else F.col(c) for c in ("v_s", "v_conf")]
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("cmd_id").orderBy(*by)))
    return (ranked if most is None else ranked.where(F.col("rank") <= most)).select(
        "cmd_id", "rank", F.lit(code).alias("error_code"), F.col("v_conf").alias("conference_id"),
        F.col("v_s").alias("starts_at"), F.col("v_e").alias("ends_at"), F.col("v_title").alias("title"))


def _behind_conferences(cmds: DataFrame, confs: DataFrame) -> DataFrame:
    """Details of the refused requests of one kind, judged by themselves."""
    codes = proposals.settle_conferences(cmds, confs)
    changes = cmds.join(codes.where("error_code IS NULL"), "cmd_id", "left_semi")
    versions = proposals.conference_versions(confs, changes).checkpoint()
    refused = cmds.join(codes.where("error_code IS NOT NULL"), "cmd_id")
    clashing = proposals.with_target(refused.where(F.col("error_code") == proposals.TIME_WINDOW_CONFLICT), versions)
    clashes = proposals.calendar_clashes(clashing.select("cmd_id", "ts", "conf", "m_s", "m_e"), versions)
    active = proposals.active_proposals(refused.where(F.col("error_code") == proposals.USER_HAS_ACTIVE_PROPOSAL), versions)
    return _ranked(clashes, proposals.TIME_WINDOW_CONFLICT, SHOWN).unionByName(
        _ranked(active, proposals.USER_HAS_ACTIVE_PROPOSAL, 1, latest_first=True))


def refusal_details(requests: DataFrame, confs: DataFrame, users: DataFrame, pairs: DataFrame) -> DataFrame:
    """``cmd_id, rank, error_code, conference_id, title, starts_at, ends_at``.

    Proposals, edits, reviews and seat requests are each judged as a run of their
    own. TIME_WINDOW_CONFLICT lists the first ten clashing conferences by start and
    id, USER_HAS_ACTIVE_PROPOSAL the latest pending one, CONFLICTING_REGISTRATIONS all
    that the requester was registered to. Other requests give no row.
    """
    checkpoint_root(requests.sparkSession)
    cmds = proposals.conference_commands(requests).checkpoint()
    parts = [_behind_conferences(cmds.where(F.col("kind") == kind), confs)
             for kind in (proposals.PROPOSE, proposals.EDIT, proposals.REVIEW)]

    versions = proposals.conference_versions(confs, cmds.limit(0)).checkpoint()
    seats = log.seat_requests(requests, versions, users, pairs).checkpoint()
    codes = log.settle_seats(seats)
    accepted = codes.where("error_code IS NULL").select("cmd_id")
    refused = seats.join(codes.where(F.col("error_code") == admissions.CONFLICTING_REGISTRATIONS), "cmd_id", "left_semi")
    wanted = ["cmd_id", "v_conf", "v_s", "v_e"]
    clashes = log.stored_clashes(refused, versions, pairs).select(wanted).unionByName(
        log.seat_clashes(seats, accepted).join(refused, "cmd_id", "left_semi").select(wanted))
    clashes = clashes.join(versions.select("v_conf", "v_title"), "v_conf")
    found = _ranked(clashes, admissions.CONFLICTING_REGISTRATIONS, None)
    for part in parts:
        found = found.unionByName(part)
    return found.select("cmd_id", "rank", "error_code", "conference_id", "title", "starts_at", "ends_at")


def refusal_details_job(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    return refusal_details(tables.raw("api_requests"), tables.distinct("conferences"),
                           tables.distinct("users", USER_NAMES), tables.pairs())
