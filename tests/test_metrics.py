import datetime as dt

from seatwise.plans import access, metrics
from tests.sql_check import assert_same, duck


def test_counter_rate_matches_brute_force(spark, medium):
    assert_same(metrics.counter_rate_job(spark, medium), medium, metrics.COUNTER_RATE_SQL)


def test_gauge_series_matches_brute_force(spark, medium):
    assert_same(metrics.gauge_series_job(spark, medium), medium, metrics.GAUGE_SERIES_SQL)


def test_metric_selections(spark, medium):
    assert_same(metrics.instance_status_job(spark, medium), medium, metrics.INSTANCE_STATUS_SQL)
    assert_same(metrics.label_values_job(spark, medium), medium, metrics.LABEL_VALUES_SQL)
    assert_same(metrics.select_series_job(spark, medium), medium, metrics.SELECT_SERIES_SQL)
    assert_same(metrics.retain_samples_job(spark, medium), medium, metrics.RETAIN_SAMPLES_SQL)


def test_outages_match_sql(spark, medium):
    assert_same(metrics.outages_job(spark, medium), medium, metrics.OUTAGES_SQL)


def test_outage_over_midnights_is_one(spark):
    start = dt.datetime(2024, 1, 5, 12)
    values = [1.0, 0.0, 0.0, float("nan"), 0.0, 0.0, 1.0, 0.0]
    rows = [("nginx_up", "a", start + dt.timedelta(hours=8 * i), v) for i, v in enumerate(values)]
    got = metrics.outages(spark.createDataFrame(
        rows + rows[:3], "metric string, instance string, ts timestamp, value double"))
    assert sorted((r.started_at, r.ended_at, r.samples) for r in got.collect()) == [
        (rows[1][2], rows[6][2], 4), (rows[7][2], None, 1)]


def test_access_counts_and_retention(spark, medium):
    assert_same(access.response_class_counts_job(spark, medium), medium,
                access.RESPONSE_CLASS_COUNTS_SQL)
    assert_same(access.retain_logs_job(spark, medium), medium, access.RETAIN_LOGS_SQL)


def test_duration_parsing(spark):
    texts = ["824.2µs", "12.5ms", "1.2s", "1m2.5s", "3μs", "7us", "500ns", "2h",
             "0", "abc", "1.2", "", "-1.5s", ".5s"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.us for r in df.select("t", access.duration_micros(df.t).alias("us")).collect()}
    assert got["824.2µs"] == 824.2 and got["12.5ms"] == 12500.0
    assert got["1.2s"] == 1_200_000.0 and got["1m2.5s"] == 62_500_000.0
    assert got["3μs"] == 3.0 and got["7us"] == 7.0 and abs(got["500ns"] - 0.5) < 1e-9
    assert got["2h"] == 7_200_000_000.0
    assert got["abc"] is None and got["1.2"] is None and got[""] is None
    assert got["-1.5s"] is None and got["0"] is None and got[".5s"] == 500_000.0


def test_latency_quantiles_within_rank_error(spark, medium):
    got = {r.route: r for r in access.latency_quantiles_job(spark, medium).collect()}
    typed = access.read_access_logs_job(spark, medium).where("latency_us is not null")
    routes = typed.select(access.route_of(typed.path).alias("route"),
                          (typed.latency_us / 1000).alias("ms")).toPandas()
    for route, group in routes.groupby("route"):
        values = sorted(group.ms)
        n = len(values)
        assert got[route].n == n
        for q, est in ((0.5, got[route].p50_ms), (0.9, got[route].p90_ms),
                       (0.99, got[route].p99_ms)):
            lo = values[max(1, int((q - 0.01) * n // 1)) - 1]
            hi = values[min(n, -(-int((q + 0.01) * n * 1e9) // int(1e9))) - 1]
            assert lo <= est <= hi, (route, q, est, lo, hi)


def test_distinct_clients_within_five_percent(spark, medium):
    got = {r.hour: r for r in access.distinct_clients_approx_job(spark, medium).collect()}
    _, exact = duck(medium, "SELECT date_trunc('hour', time) AS h, count(*), count(DISTINCT ip) "
                            "FROM (SELECT DISTINCT * FROM access_log) GROUP BY 1")
    assert len(exact) == len(got)
    for hour, requests, clients in exact:
        key = hour.astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert got[key].requests == requests
        assert abs(got[key].clients_estimate - clients) <= 0.05 * clients
