import pytest
from pyspark.sql import functions as F

from seatwise.functions.patterns import pattern_grams, text_grams
from seatwise.plans import pages
from tests import page_loops as ref

ENV = ["cmd_id", "error_code", "n_rows", "has_more", "first_id", "last_id"]


def _envs(df):
    return {r.cmd_id: tuple(r[c] for c in ENV) for r in df.collect()}


def _want_envs(envs):
    return {e["cmd_id"]: tuple(e[c] for c in ENV) for e in envs}


def _check(got, want):
    diff = [(k, got.get(k), want.get(k)) for k in set(got) | set(want) if got.get(k) != want.get(k)]
    assert not diff, diff[:8]


def test_catalog_pages_equal_one_at_a_time(spark, medium):
    from seatwise.sources.tables import Tables
    envs, rows = ref.catalog(medium)
    t = Tables(spark, medium)
    got_rows, got_envs = pages.catalog_pages(t.raw("api_requests"), t.distinct("conferences"),
                                             t.distinct("users"), t.pairs())
    _check(_envs(got_envs), _want_envs(envs))
    got = sorted((r.cmd_id, r.rank, r.conference_id, r.seats_taken, r.host_name)
                 for r in got_rows.collect())
    assert got == sorted(rows)


def test_roster_pages_equal_one_at_a_time(spark, medium):
    envs, rows = ref.rosters(medium)
    _check(_envs(pages.roster_page_info_job(spark, medium)), _want_envs(envs))
    got = sorted((r.cmd_id, r.rank, r.user_id, r.name)
                 for r in pages.attendee_pages_job(spark, medium).collect())
    assert got == sorted(rows)


def test_feedback_pages_equal_one_at_a_time(spark, medium):
    envs, rows = ref.feedback(medium)
    _check(_envs(pages.feedback_page_info_job(spark, medium)), _want_envs(envs))
    got = sorted((r.cmd_id, r.rank, r.feedback_id)
                 for r in pages.feedback_pages_job(spark, medium).collect())
    assert got == sorted(rows)


def test_schedule_pages_equal_one_at_a_time(spark, medium):
    envs, rows = ref.schedules(medium)
    _check(_envs(pages.schedule_page_info_job(spark, medium)), _want_envs(envs))
    got = sorted((r.cmd_id, r.rank, r.conference_id)
                 for r in pages.schedule_pages_job(spark, medium).collect())
    assert got == sorted(rows)


def _upcoming_after(spark, ended, title="'Talk'", more=""):
    """Pages and envelopes of one request for the next two conferences, and the number
    of Spark jobs they took, in a made-up catalog where ``ended`` others are over.
    ``title`` is an expression of their number, and ``more`` is added to the query."""
    confs = spark.range(ended + 3).selectExpr(
        "concat('018b0000-0000-7000-8000-', lpad(id, 12, '0')) AS id", f"{title} AS title", "'approved' AS status",
        "10 AS seats", f"timestampadd(HOUR, id - {ended}, timestamp'2024-01-16 12:00:00') AS starts_at",
        "'018a0000-0000-7000-8000-000000000000' AS host_id", "CAST(NULL AS timestamp) AS deleted_at").selectExpr(
        "*", "timestampadd(MINUTE, 30, starts_at) AS ends_at")
    users = spark.sql("SELECT '018a0000-0000-7000-8000-000000000000' AS id, 'Host' AS name")
    request = spark.sql(f"""SELECT 1L AS cmd_id, timestamp'2024-01-16 12:00:00' AS ts, 'GET' AS method,
        '/api/v1/conferences' AS route, '/api/v1/conferences' AS path, 'u' AS requester_id, 'admin' AS requester_role,
        timestamp'2025-01-01' AS token_expires_at, CAST(NULL AS string) AS body,
        'limit=2&status=approved&order_by=starts_at&order=asc{more}' AS query""")
    pairs = spark.createDataFrame([], "user_id string, conference_id string")
    group = f"catalog-after-{ended}"
    spark.sparkContext.setJobGroup(group, group)
    rows, envelopes = pages.catalog_pages(request, confs, users, pairs)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    spark.sparkContext.setJobGroup("tests", "tests")
    return sorted((r.rank, int(r.conference_id[-12:])) for r in rows.collect()), envelopes.first(), jobs


@pytest.fixture(scope="module")
def short_and_long_catalog(spark):
    return _upcoming_after(spark, 10), _upcoming_after(spark, 3000)


def test_catalog_pages_pass_over_ended_conferences(short_and_long_catalog):
    (few, _, jobs), (many, _, jobs_of_many) = short_and_long_catalog
    assert (few, many) == ([(1, 10), (2, 11)], [(1, 3000), (2, 3001)])
    assert jobs_of_many <= jobs + 2  # not one more scan for every doubling of the catalog


def test_catalog_envelopes_pass_over_ended_conferences(short_and_long_catalog):
    (_, few, jobs), (_, many, jobs_of_many) = short_and_long_catalog
    assert (few.n_rows, few.has_more, many.n_rows, many.has_more) == (2, True, 2, True)
    assert jobs_of_many <= jobs + 2


def test_title_search_passes_over_conferences_without_its_text(spark):
    jobs = []
    for ended in (10, 3000):
        rows, envelope, n = _upcoming_after(spark, ended, f"IF(id = {ended - 2}, 'A quiet hour', 'Talk')",
                                            "&include_past=true&title=QUI_T")
        assert (rows, envelope.n_rows, envelope.has_more) == ([(1, ended - 2)], 1, False)
        jobs.append(n)
    assert jobs[1] <= jobs[0] + 2  # no scan after scan of titles that cannot match


def test_pieces_of_a_pattern_are_pieces_of_what_it_matches(spark):
    found = spark.createDataFrame([(r"%100\% sn_ke%", "a 100% snake"), ("%é_%", "éa"), ("%_%", "x")], "p string, t string").select(
        pattern_grams(F.col("p")).alias("p"), text_grams(F.col("t")).alias("t")).collect()
    assert [sorted(r.p) for r in found] == [[" sn", "100", "ke"], ["é"], []]
    assert all(set(r.p) <= set(r.t) for r in found)
