"""Exporter metrics: counter rates and gauges on a time grid, liveness,
series selection and retention.

Grid answers are generated from the samples rather than from the grid: each
sample (or pair of consecutive samples) is the answer for a half-open span of
grid times, so only grid points that have an answer are produced, and a series
is never crossed with the whole grid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.functions.times import utc_day
from seatwise.plans.common import ts_lit
from seatwise.session import fresh_dir
from seatwise.sources.tables import Tables

GRID_START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
GRID_END = dt.datetime(2024, 1, 23, tzinfo=dt.timezone.utc)
COUNTERS = ["nginx_connections_accepted", "nginx_connections_handled",
            "nginx_http_requests_total"]
GAUGES = ["nginx_connections_active", "nginx_connections_reading",
          "nginx_connections_waiting", "nginx_connections_writing"]
LOOKBACK_SECONDS = 300
MICROS = 1_000_000


def epoch_micros(value: dt.datetime) -> int:
    return int(value.timestamp()) * MICROS + value.microsecond


def _grid_times(lo: Column, hi: Column, start: dt.datetime, end: dt.datetime,
                step_s: int) -> Column:
    """Grid times ``start + k * step`` (k >= 0, up to ``end``) with lo <= t < hi,
    all in epoch microseconds."""
    s0, step = epoch_micros(start), step_s * MICROS
    k_max = (epoch_micros(end) - s0) // step
    first = F.greatest(F.ceil((lo - s0) / step), F.lit(0))
    last = F.least(F.ceil((hi - s0) / step) - 1, F.lit(k_max))
    return F.when(first <= last, F.sequence(first, last))


def _series(samples: DataFrame, metrics: list[str]) -> DataFrame:
    return (samples.where(F.col("metric").isin(metrics))
            .dropDuplicates(["metric", "instance", "ts"])
            .withColumn("_t", F.unix_micros("ts")))


def counter_rate(samples: DataFrame, start: dt.datetime = GRID_START,
                 end: dt.datetime = GRID_END, step_s: int = 60,
                 lookback_s: int = LOOKBACK_SECONDS, metrics: list[str] = COUNTERS) -> DataFrame:
    """Per-second rate from the last two samples in (t - lookback, t].

    A decrease means the counter restarted, so the later value alone is the
    increase. Consecutive samples (a, b) answer the grid times from b's time
    up to, but excluding, the next sample or a's time plus the lookback.
    """
    s0, step = epoch_micros(start), step_s * MICROS
    series = Window.partitionBy("metric", "instance").orderBy("_t")
    pairs = (_series(samples, metrics).where(~F.isnan("value"))
             .withColumn("_a", F.lag("value").over(series))
             .withColumn("_ta", F.lag("_t").over(series))
             .withColumn("_next", F.lead("_t").over(series))
             .where(F.col("_ta").isNotNull()))
    hi = F.least(F.coalesce(F.col("_next"), F.lit(2 ** 62)), F.col("_ta") + lookback_s * MICROS)
    secs = (F.col("_t") - F.col("_ta")) / MICROS
    rate = F.when(F.col("value") >= F.col("_a"), (F.col("value") - F.col("_a")) / secs) \
        .otherwise(F.col("value") / secs)
    return (pairs.select("metric", "instance", rate.alias("rate"),
                         F.explode(_grid_times(F.col("_t"), hi, start, end, step_s)).alias("_k"))
            .select("metric", "instance",
                    F.timestamp_micros(F.lit(s0) + F.col("_k") * step).alias("ts"), "rate"))


def counter_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return counter_rate(Tables(spark, root).raw("metric_samples"))


def gauge_series(samples: DataFrame, start: dt.datetime = GRID_START,
                 end: dt.datetime = GRID_END, step_s: int = 60,
                 lookback_s: int = LOOKBACK_SECONDS, metrics: list[str] = GAUGES) -> DataFrame:
    """The latest sample in (t - lookback, t] for every grid time t.

    A latest sample that is NaN is a stale marker and yields no row.
    """
    s0, step = epoch_micros(start), step_s * MICROS
    series = Window.partitionBy("metric", "instance").orderBy("_t")
    spans = (_series(samples, metrics)
             .withColumn("_next", F.lead("_t").over(series))
             .where(~F.isnan("value")))
    hi = F.least(F.coalesce(F.col("_next"), F.lit(2 ** 62)), F.col("_t") + lookback_s * MICROS)
    return (spans.select("metric", "instance", "value",
                         F.explode(_grid_times(F.col("_t"), hi, start, end, step_s)).alias("_k"))
            .select("metric", "instance",
                    F.timestamp_micros(F.lit(s0) + F.col("_k") * step).alias("ts"), "value"))


def gauge_series_job(spark: SparkSession, root: str) -> DataFrame:
    return gauge_series(Tables(spark, root).raw("metric_samples"))


def instance_status(samples: DataFrame, start: dt.datetime = GRID_START,
                    end: dt.datetime = GRID_END) -> DataFrame:
    """Up or Down per instance from its latest non-NaN liveness sample."""
    latest = (samples.where((F.col("metric") == "nginx_up") & ~F.isnan("value")
                            & F.col("ts").between(ts_lit(start), ts_lit(end)))
              .groupBy("instance").agg(F.max(F.struct("ts", "value")).alias("_l")))
    value = F.col("_l.value")
    return latest.select("instance", F.col("_l.ts").alias("ts"), value.alias("value"),
                         F.when(value == 1, "Up").when(value == 0, "Down").alias("state"))


def instance_status_job(spark: SparkSession, root: str) -> DataFrame:
    return instance_status(Tables(spark, root).raw("metric_samples"))


INSTANCE_STATUS_SQL = """
WITH s AS (SELECT DISTINCT instance, ts, value FROM metric_samples
           WHERE metric = 'nginx_up' AND lower(value::VARCHAR) NOT LIKE '%nan%'
             AND ts BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00'
                        AND TIMESTAMPTZ '2024-01-23 00:00:00+00'),
     l AS (SELECT instance, max(ts) AS ts FROM s GROUP BY instance)
SELECT l.instance, l.ts, max(s.value) AS value,
       CASE max(s.value) WHEN 1 THEN 'Up' WHEN 0 THEN 'Down' END AS state
FROM l JOIN s ON s.instance = l.instance AND s.ts = l.ts GROUP BY l.instance, l.ts
"""


def _runs(rows: DataFrame, part: list[str]) -> DataFrame:
    """Neighbouring rows of one state within ``part``, in ``ts`` order, as one
    row each: ``down``, the first ``ts`` and the total of ``samples``."""
    series = Window.partitionBy(*part).orderBy("ts")
    turned = F.col("down") != F.lag("down").over(series)
    return (rows.withColumn("_turn", F.coalesce(turned, F.lit(False)).cast("long"))
            .withColumn("_run", F.sum("_turn").over(series))
            .groupBy(*part, "_run")
            .agg(F.first("down").alias("down"), F.min("ts").alias("ts"),
                 F.sum("samples").alias("samples")).drop("_run"))


def outages(samples: DataFrame) -> DataFrame:
    """Every outage of every instance: a run of liveness samples of value 0.

    It ends at the instance's next sample of another value, or is still open
    (``ended_at`` null). Missing and NaN samples neither start nor end one. Runs
    are found per day first, so a long history is spread over many tasks and
    only its few runs are joined across days.
    """
    seen = (samples.where((F.col("metric") == "nginx_up") & ~F.isnan("value"))
            .dropDuplicates(["instance", "ts"])
            .select("instance", "ts", (F.col("value") == 0).alias("down"),
                    F.lit(1).cast("long").alias("samples"), utc_day(F.col("ts")).alias("day")))
    after = Window.partitionBy("instance").orderBy("ts")
    return (_runs(_runs(seen, ["instance", "day"]), ["instance"])
            .withColumn("ended_at", F.lead("ts").over(after)).where("down")
            .select("instance", F.col("ts").alias("started_at"), "ended_at", "samples"))


def outages_job(spark: SparkSession, root: str) -> DataFrame:
    return outages(Tables(spark, root).raw("metric_samples"))


OUTAGES_SQL = """
WITH s AS (SELECT DISTINCT instance, ts, value = 0 AS down FROM metric_samples
           WHERE metric = 'nginx_up' AND lower(value::VARCHAR) NOT LIKE '%nan%'),
     n AS (SELECT *, min(CASE WHEN NOT down THEN ts END) OVER (
               PARTITION BY instance ORDER BY ts
               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_up FROM s)
SELECT instance, min(ts) AS started_at, next_up AS ended_at, count(*) AS samples
FROM n WHERE down GROUP BY instance, next_up
"""


def label_values(samples: DataFrame, metric: str = "nginx_up") -> DataFrame:
    """Distinct instance texts of one metric."""
    return samples.where(F.col("metric") == metric).select("instance").distinct()


def label_values_job(spark: SparkSession, root: str) -> DataFrame:
    return label_values(Tables(spark, root).raw("metric_samples"))


LABEL_VALUES_SQL = "SELECT DISTINCT instance FROM metric_samples WHERE metric = 'nginx_up'"


def select_series(samples: DataFrame, metric: str = "nginx_http_requests_total",
                  pattern: str = "edge-[0-4][0-9]-.*") -> DataFrame:
    """Samples of one metric whose instance fully matches ``pattern``."""
    anchored = r"\A(?:" + pattern + r")\z"
    return (samples.where((F.col("metric") == metric) & F.col("instance").rlike(anchored))
            .dropDuplicates(["metric", "instance", "ts"]))


def select_series_job(spark: SparkSession, root: str) -> DataFrame:
    return select_series(Tables(spark, root).raw("metric_samples"))


SELECT_SERIES_SQL = """
SELECT DISTINCT ON (metric, instance, ts) metric, instance, ts, value FROM metric_samples
WHERE metric = 'nginx_http_requests_total' AND regexp_full_match(instance, 'edge-[0-4][0-9]-.*')
"""


def retain(df: DataFrame, ts_col: str, as_of: dt.datetime, max_age: dt.timedelta) -> DataFrame:
    """Rows with ``ts_col >= as_of - max_age``; later rows are kept too."""
    return df.where(F.col(ts_col) >= ts_lit(as_of - max_age))


def retain_samples(samples: DataFrame, as_of: dt.datetime = GRID_END,
                   max_age: dt.timedelta = dt.timedelta(days=15)) -> DataFrame:
    return retain(samples, "ts", as_of, max_age).dropDuplicates(["metric", "instance", "ts"])


def retain_samples_job(spark: SparkSession, root: str) -> DataFrame:
    return rewrite_by_day(retain_samples(Tables(spark, root).raw("metric_samples")), "ts",
                          fresh_dir(spark, "retained_samples"))


RETAIN_SAMPLES_SQL = """
SELECT DISTINCT ON (metric, instance, ts) metric, instance, ts, value FROM metric_samples
WHERE ts >= TIMESTAMPTZ '2024-01-08 00:00:00+00'
"""


def rewrite_by_day(df: DataFrame, ts_col: str, out_dir: str) -> DataFrame:
    """Write a table partitioned by UTC day of ``ts_col`` into a new folder and
    read it back, so that days beyond the retention have no partition."""
    (df.withColumn("day", utc_day(F.col(ts_col))).write.mode("errorifexists")
     .partitionBy("day").parquet(out_dir))
    return df.sparkSession.read.schema(df.schema).parquet(out_dir).select(df.columns)


COUNTER_RATE_SQL = """
WITH s AS (SELECT DISTINCT ON (metric, instance, ts) metric, instance, ts, value
           FROM metric_samples
           WHERE metric IN ('nginx_connections_accepted', 'nginx_connections_handled',
                            'nginx_http_requests_total') AND lower(value::VARCHAR) NOT LIKE '%nan%'),
     g AS (SELECT t FROM generate_series(TIMESTAMPTZ '2024-01-01 00:00:00+00',
                                         TIMESTAMPTZ '2024-01-23 00:00:00+00',
                                         INTERVAL 60 SECOND) AS x(t)),
     w AS (SELECT s.metric, s.instance, g.t, s.ts, s.value,
                  row_number() OVER (PARTITION BY s.metric, s.instance, g.t
                                     ORDER BY s.ts DESC) AS k
           FROM g JOIN s ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t),
     p AS (SELECT b.metric, b.instance, b.t, a.value AS va, b.value AS vb,
                  epoch_us(b.ts) - epoch_us(a.ts) AS us
           FROM w b JOIN w a ON a.metric = b.metric AND a.instance = b.instance
                             AND a.t = b.t AND a.k = 2 AND b.k = 1)
SELECT metric, instance, t AS ts,
       CASE WHEN vb >= va THEN (vb - va) / (us / 1e6) ELSE vb / (us / 1e6) END AS rate
FROM p
"""

GAUGE_SERIES_SQL = """
WITH s AS (SELECT DISTINCT ON (metric, instance, ts) metric, instance, ts, value
           FROM metric_samples
           WHERE metric IN ('nginx_connections_active', 'nginx_connections_reading',
                            'nginx_connections_waiting', 'nginx_connections_writing')),
     g AS (SELECT t FROM generate_series(TIMESTAMPTZ '2024-01-01 00:00:00+00',
                                         TIMESTAMPTZ '2024-01-23 00:00:00+00',
                                         INTERVAL 60 SECOND) AS x(t)),
     w AS (SELECT s.metric, s.instance, g.t, s.value,
                  row_number() OVER (PARTITION BY s.metric, s.instance, g.t
                                     ORDER BY s.ts DESC) AS k
           FROM g JOIN s ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t)
SELECT metric, instance, t AS ts, value FROM w WHERE k = 1 AND lower(value::VARCHAR) NOT LIKE '%nan%'
"""
