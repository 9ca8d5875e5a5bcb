"""Windowed counts and rates over streams: access-log minutes per response
class, counter rates on the metric grid, seats taken per conference."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.plans.access import response_class
from seatwise.plans.common import live, ts_lit
from seatwise.plans.metrics import (COUNTERS, GRID_END, GRID_START, LOOKBACK_SECONDS, MICROS,
                                    epoch_micros)
from seatwise.sources.tables import Tables
from seatwise.streaming.common import (BEFORE_FIRST, StreamRun, VersionLog, is_marker,
                                       run_until_closed, state_partitions)


def access_log_counts_stream(spark: SparkSession, root: str, delay: str = "5 seconds",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests per tumbling minute and response class, each (minute, class)
    appended once when the watermark passes the minute's end. Exact repeats
    count once, however late the copy within the watermark."""
    run = StreamRun(spark, "access-log-counts")

    def start():
        src = run.source(root, "access_log", max_files_per_trigger)
        counts = (src.withWatermark("time", delay).dropDuplicatesWithinWatermark()
                  .where(~is_marker("time"))
                  .groupBy(F.window("time", "1 minute").alias("w"),
                           response_class(F.col("status")).alias("class"))
                  .agg(F.count(F.lit(1)).alias("requests"))
                  .select(F.col("w.start").alias("minute"), "class", "requests"))
        return (counts.writeStream.outputMode("append").format("parquet")
                .option("path", run.output).option("checkpointLocation", run.checkpoint)
                .trigger(availableNow=True).start())

    run_until_closed(run, "access_log", start)
    return spark.read.parquet(run.output)


def access_log_stream_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return access_log_counts_stream(spark, root)


def counter_rate_stream(spark: SparkSession, root: str, delay: str = "60 seconds",
                        start_at: dt.datetime = GRID_START, end_at: dt.datetime = GRID_END,
                        step_s: int = 60, lookback_s: int = LOOKBACK_SECONDS,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Counter rates on the grid ``start_at + k * step_s``, each grid time t
    appended once the watermark passes it.

    A grid time t reads the samples in (t - lookback, t]: a sliding window that
    ends one microsecond after t. Its last two samples give the rate; a window
    holds at most one lookback (or step, if longer) of scrapes, so the list of
    each window is bounded.
    """
    run = StreamRun(spark, "counter-rate")
    one_us = F.expr("INTERVAL 1 MICROSECOND")
    # Windows are at least as long as their step; older samples are left out below.
    width_s = max(lookback_s, step_s)
    offset = (epoch_micros(start_at) + 1 - width_s * MICROS) % (step_s * MICROS)

    def start():
        src = run.source(root, "metric_samples", max_files_per_trigger)
        samples = (src.withWatermark("ts", delay)
                   .dropDuplicatesWithinWatermark(["metric", "instance", "ts"])
                   .where(~is_marker("ts") & F.col("metric").isin(COUNTERS)
                          & ~F.isnan("value")))
        last_two = F.slice(F.array_sort(F.collect_list(F.struct("ts", "value"))), -2, 2)
        windows = (samples.groupBy("metric", "instance",
                                   F.window("ts", f"{width_s} seconds", f"{step_s} seconds",
                                            f"{offset} microseconds").alias("w"))
                   .agg(last_two.alias("_p")))
        a, b = F.col("_p")[0], F.col("_p")[1]
        secs = (F.unix_micros(b["ts"]) - F.unix_micros(a["ts"])) / MICROS
        rate = F.when(b["value"] >= a["value"], (b["value"] - a["value"]) / secs) \
            .otherwise(b["value"] / secs)
        t = F.col("w.end") - one_us
        recent = F.unix_micros(a["ts"]) > F.unix_micros(t) - lookback_s * MICROS
        rates = (windows.where((F.size("_p") == 2) & recent)
                 .select("metric", "instance", t.alias("ts"), rate.alias("rate"))
                 .where(F.col("ts").between(ts_lit(start_at), ts_lit(end_at))))
        return (rates.writeStream.outputMode("append").format("parquet")
                .option("path", run.output).option("checkpointLocation", run.checkpoint)
                .trigger(availableNow=True).start())

    run_until_closed(run, "metric_samples", start)
    return spark.read.parquet(run.output)


def counter_rate_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return counter_rate_stream(spark, root)


def seats_taken_stream(spark: SparkSession, root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Seats taken of every live conference, kept current from the registration log.

    Pairs are de-duplicated in streaming state (a pair counts once however
    often it recurs). The availability table starts with all live conferences
    and no seat taken; each micro-batch merges its changed counts into a new
    version, written once per batch id. Pairs of other conferences count nowhere.
    """
    run = StreamRun(spark, "seats-taken")
    versions = VersionLog(spark, run.path("availability"))

    def availability(taken: Column) -> list[Column]:
        return [F.col("conference_id"), F.col("seats"), taken.alias("taken"),
                (taken >= F.col("seats")).alias("is_full")]

    def merge(batch: DataFrame, batch_id: int) -> None:
        if versions.committed(batch_id):
            return
        table = versions.read(versions.latest(batch_id))
        merged = table.join(batch, "conference_id", "left").select(
            *availability(F.coalesce("count", "taken")))
        versions.write(merged, batch_id)

    def start():
        src = run.source(root, "registrations", max_files_per_trigger)
        counts = (src.where(F.col("user_id").isNotNull())
                  .dropDuplicates(["user_id", "conference_id"])
                  .groupBy("conference_id").count())
        return (counts.writeStream.outputMode("update").foreachBatch(merge)
                .option("checkpointLocation", run.checkpoint)
                .trigger(availableNow=True).start())

    confs = live(Tables(spark, root).distinct("conferences")).withColumnRenamed(
        "id", "conference_id")
    versions.write(confs.select(*availability(F.lit(0).cast("long"))), BEFORE_FIRST)
    with state_partitions(spark):
        start().awaitTermination()
    return versions.read(versions.latest()).select("conference_id", "taken", "is_full")


def seats_taken_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return seats_taken_stream(spark, root)
