"""Repair of stored registrations that break the booking rules.

The service checks seats and clashes before it stores a registration, but not in
one step with storing it, so conferences get overbooked and users get two seats
at once. The repair keeps what would have been admitted had the registrations
come one at a time, earliest first.

A conference takes pairs up to the one that fills it, its *cut*, and all later ones
find it full. Pairs are numbered within their conference once. The cuts then follow
from the few pairs that are refused for a clash, and clashes follow from the cuts, for
each user alone. Both are found in turn until no cut changes. Each round settles at
least the earliest wrong verdict for good, and moves only pairs that can clash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.operators.ranking import rank_within
from seatwise.operators.serial import RoundLimitExceeded
from seatwise.plans.admissions import CONFERENCE_FULL, CONFLICTING_REGISTRATIONS
from seatwise.plans.common import live
from seatwise.plans.rulebook import publish
from seatwise.session import checkpoint_root
from seatwise.sources.tables import CONFERENCE_CORE, Tables

MAX_ROUNDS = 200
PAIR = ["user_id", "conference_id"]

# Goes through a user's pairs in order and returns those that overlap an earlier kept one.
CLASHES = """aggregate(items,
    named_struct('kept', CAST(array() AS array<struct<s:timestamp,e:timestamp>>),
                 'lost', CAST(array() AS array<struct<conference_id:string,pos:bigint>>)),
    (acc, x) -> CASE
        WHEN exists(acc.kept, k -> k.s <= x.e AND k.e >= x.s) THEN named_struct(
            'kept', acc.kept, 'lost', array_append(acc.lost, named_struct('conference_id', x.conference_id, 'pos', x.pos)))
        WHEN x.full THEN acc
        ELSE named_struct('kept', array_append(acc.kept, named_struct('s', x.s, 'e', x.e)), 'lost', acc.lost) END,
    acc -> acc.lost)"""


def _entangled(booked: DataFrame) -> DataFrame:
    """Pairs that share a stretch of time without a gap with others of the same user,
    which ``stretch`` numbers. No other pair can clash."""
    spans = booked.withColumn("_lo", F.least("s", "e")).withColumn("_hi", F.greatest("s", "e"))
    by_start = Window.partitionBy("user_id").orderBy("_lo", "conference_id")
    reached = F.max("_hi").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("_lo") <= F.col("_reached"), 0).otherwise(1)
    stretches = (spans.withColumn("_reached", reached).withColumn("_opens", opens)
                 .withColumn("stretch", F.sum("_opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0))))
    return (stretches.withColumn("_n", F.count("*").over(Window.partitionBy("user_id", "stretch"))).where("_n > 1")
            .select(*PAIR, "created_at", "pos", "s", "e", "stretch"))


def _clashing(entangled: DataFrame, cuts: DataFrame) -> DataFrame:
    """Pairs that overlap an earlier one which their user keeps if conferences are full
    from their cuts on."""
    full = F.coalesce(F.col("pos") > F.col("cut"), F.lit(False)).alias("full")
    items = F.array_sort(F.collect_list(F.struct("created_at", "conference_id", "pos", "s", "e", full)))
    return (entangled.join(F.broadcast(cuts.select("conference_id", "cut")), "conference_id", "left")
            .groupBy("user_id", "stretch").agg(items.alias("items"))
            .select("user_id", F.explode(F.expr(CLASHES)).alias("_lost")).select("user_id", "_lost.*"))


def _cuts(crowded: DataFrame, clashing: DataFrame) -> DataFrame:
    """The number of the pair that fills each crowded conference, given the pairs that
    take no seat because they clash."""
    lost = clashing.join(F.broadcast(crowded.select("conference_id", "seats")), "conference_id")
    passed = (rank_within(lost, ["conference_id"], ["pos"], out="_nth").where(F.col("pos") - F.col("_nth") < F.col("seats"))
              .groupBy("conference_id").agg(F.count("*").alias("_passed")))
    return crowded.select("conference_id", "seats").join(passed, "conference_id", "left").select(
        "conference_id", "seats", (F.col("seats") + F.coalesce("_passed", F.lit(0))).alias("cut"))


def repair_registrations(registrations: DataFrame, confs: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``user_id, conference_id, created_at, error_code`` of every registered pair.

    A pair counts once, at its earliest time. ``error_code`` is null if it stays,
    else CONFERENCE_FULL or CONFLICTING_REGISTRATIONS. Pairs that name no live
    conference stay. Fails if verdicts still change after ``max_rounds`` rounds.
    """
    checkpoint_root(registrations.sparkSession)
    pairs = registrations.groupBy(*PAIR).agg(F.min("created_at").alias("created_at"))
    known = live(confs).select(F.col("id").alias("conference_id"), "seats", F.col("starts_at").alias("s"),
                               F.col("ends_at").alias("e")).checkpoint()
    numbered = rank_within(pairs.join(known.select("conference_id"), "conference_id", "left_semi"), ["conference_id"],
                           ["created_at", "user_id"], out="pos").checkpoint()
    crowded = numbered.groupBy("conference_id").agg(F.max("pos").alias("n")).join(known, "conference_id").where(
        "n > seats").select("conference_id", "seats").checkpoint()
    entangled = _entangled(numbered.join(known.drop("seats"), "conference_id")).checkpoint()
    cuts = crowded.withColumn("cut", F.col("seats").cast("long"))
    for _ in range(max_rounds):
        clashing = _clashing(entangled, cuts).checkpoint()
        before, cuts = cuts, _cuts(crowded, clashing).checkpoint()
        if cuts.join(before.select("conference_id", F.col("cut").alias("_before")), "conference_id").where(
                "cut != _before").isEmpty():
            break
    else:
        raise RoundLimitExceeded(f"registrations did not settle in {max_rounds} rounds")
    full = numbered.join(F.broadcast(cuts), "conference_id").where("pos > cut").select(
        *PAIR, F.lit(CONFERENCE_FULL).alias("error_code"))
    clash = clashing.join(F.broadcast(cuts), "conference_id", "left").where("cut IS NULL OR pos <= cut").select(
        *PAIR, F.lit(CONFLICTING_REGISTRATIONS).alias("error_code"))
    return pairs.join(full.unionByName(clash), PAIR, "left").select(*PAIR, "created_at", "error_code")


def repair_registrations_job(spark: SparkSession, root: str) -> DataFrame:
    """Judge all stored registrations; write those that stay and, with their
    reasons, those that go."""
    tables = Tables(spark, root)
    judged = repair_registrations(tables.raw("registrations"), tables.live("conferences", CONFERENCE_CORE)).checkpoint()
    return publish(spark, "repair_registrations", judged,
                   registrations=judged.where("error_code IS NULL").drop("error_code"),
                   removed=judged.where("error_code IS NOT NULL"))
