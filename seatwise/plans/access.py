"""Access records: typed loading, response classes, latency quantiles,
distinct clients and retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.times import utc_day, utc_floor
from seatwise.plans.metrics import retain, rewrite_by_day
from seatwise.session import fresh_dir
from seatwise.sources.tables import Tables

# One number-unit part of a duration such as 1m2.5s: the number, then one of
# the units ns, us, µs (U+00B5), μs (U+03BC), ms, s, m, h.
_PART = r"(\d+\.?\d*|\.\d+)(ns|us|\x{00B5}s|\x{03BC}s|ms|s|m|h)"
_DURATION = r"\A(?:" + _PART.replace("(", "(?:") + r")+\z"
# Microseconds in one unit of each duration suffix.
UNIT_MICROS = {"ns": 0.001, "us": 1.0, "µs": 1.0, "μs": 1.0, "ms": 1000.0,
               "s": 1_000_000.0, "m": 60_000_000.0, "h": 3_600_000_000.0}
UUID_SEGMENT = r"(?<=/)[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}(?=/|$)"


def duration_micros(text: Column) -> Column:
    """Microseconds of a duration text, NULL when it does not parse."""
    numbers = F.regexp_extract_all(text, F.lit(_PART), 1)
    units = F.regexp_extract_all(text, F.lit(_PART), 2)
    factors = F.create_map(*[x for k, v in UNIT_MICROS.items() for x in (F.lit(k), F.lit(v))])
    parts = F.arrays_zip(numbers.alias("n"), units.alias("u"))
    total = F.aggregate(parts, F.lit(0.0),
                        lambda acc, p: acc + p["n"].cast("double") * F.element_at(factors, p["u"]))
    return F.when(text.rlike(_DURATION), total)


def response_class(status: Column) -> Column:
    return (F.when(status >= 500, "server_error").when(status >= 400, "client_error")
            .otherwise("success"))


def read_access_logs(log: DataFrame) -> DataFrame:
    """Distinct records with path and query split, latency in microseconds
    and the response class."""
    url = F.col("url")
    has_q = F.instr(url, "?") > 0
    return (log.dropDuplicates()
            .select("time", "method",
                    F.when(has_q, F.substring_index(url, "?", 1)).otherwise(url).alias("path"),
                    F.when(has_q, F.expr("substr(url, instr(url, '?') + 1)")).alias("query"),
                    "status", duration_micros(F.col("latency")).alias("latency_us"),
                    response_class(F.col("status")).alias("class"), "ip", "ua"))


def read_access_logs_job(spark: SparkSession, root: str) -> DataFrame:
    folder = fresh_dir(spark, "access_logs")
    typed = read_access_logs(Tables(spark, root).raw("access_log"))
    write_access_logs(typed, folder)
    return spark.read.schema(typed.schema).parquet(folder).select(typed.columns)


def write_access_logs(typed: DataFrame, out_dir: str) -> None:
    """Write typed records partitioned by UTC day."""
    (typed.withColumn("day", utc_day(F.col("time"))).write.mode("errorifexists")
     .partitionBy("day").parquet(out_dir))


def response_class_counts(log: DataFrame) -> DataFrame:
    """Distinct records per minute and response class."""
    return (log.dropDuplicates()
            .groupBy(utc_floor(F.col("time"), 60).alias("minute"),
                     response_class(F.col("status")).alias("class"))
            .agg(F.count(F.lit(1)).alias("requests")))


def response_class_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return response_class_counts(Tables(spark, root).raw("access_log"))


RESPONSE_CLASS_COUNTS_SQL = """
SELECT date_trunc('minute', time) AS minute,
       CASE WHEN status >= 500 THEN 'server_error' WHEN status >= 400 THEN 'client_error'
            ELSE 'success' END AS class,
       count(*) AS requests
FROM (SELECT DISTINCT * FROM access_log) GROUP BY 1, 2
"""


def route_of(url: Column) -> Column:
    """The url path with every UUID segment replaced by ``:id``."""
    return F.regexp_replace(F.substring_index(url, "?", 1), UUID_SEGMENT, ":id")


def latency_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate p50, p90, p99 latency (ms) per route.

    ``percentile_approx`` is a mergeable sketch: each task summarizes its
    rows before the shuffle, so a route holding most records stays cheap.
    Its rank error is at most n / accuracy.
    """
    typed = (log.dropDuplicates()
             .select(route_of(F.col("url")).alias("route"),
                     (duration_micros(F.col("latency")) / 1000.0).alias("ms"))
             .where(F.col("ms").isNotNull()))
    q = F.percentile_approx("ms", [0.5, 0.9, 0.99], accuracy)
    return (typed.groupBy("route").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("route", "n", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"),
                    F.col("_q")[2].alias("p99_ms")))


def latency_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return latency_quantiles(Tables(spark, root).raw("access_log"))


def distinct_clients_approx(log: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact distinct records and estimated distinct ip texts per hour.

    The estimate is a mergeable HyperLogLog sketch built per task before the
    shuffle. It keeps exact coupons while a group is small and switches to
    registers beyond that; with ``lg_k`` 14 its relative standard error is
    about 0.8%, well within 5%.
    """
    return (log.dropDuplicates()
            .groupBy(utc_floor(F.col("time"), 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("ip", lg_k)).cast("double")
                 .alias("clients_estimate")))


def distinct_clients_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_clients_approx(Tables(spark, root).raw("access_log"))


def retain_logs(log: DataFrame, as_of: dt.datetime = dt.datetime(2024, 1, 20, tzinfo=dt.timezone.utc),
                max_age: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Distinct records with ``time >= as_of - max_age``."""
    return retain(log, "time", as_of, max_age).dropDuplicates()


def retain_logs_job(spark: SparkSession, root: str) -> DataFrame:
    return rewrite_by_day(retain_logs(Tables(spark, root).raw("access_log")), "time",
                          fresh_dir(spark, "retained_logs"))


RETAIN_LOGS_SQL = """
SELECT DISTINCT * FROM access_log WHERE time >= TIMESTAMPTZ '2024-01-13 00:00:00+00'
"""
