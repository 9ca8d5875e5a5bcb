"""Bodies, addresses and edits at the edge of what is accepted. All requests
and addresses are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from seatwise.operators import ranking
from seatwise.sources.requests import body_object, is_json_integer
from seatwise.sources.tables import SCHEMAS, Tables

HOST = "018cd000-0000-7000-8000-000000000001"
CONF = "018cd000-0000-7000-8000-000000000002"
NOW = dt.datetime(2024, 1, 16, 12, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("body, ok", [
    ('{"title":"abc"}', True), ("{'title':'abc'}", False), ('{"seats":NaN}', False),
    ('{"a":1} {"b":2}', False), ("[]", False)])
def test_only_standard_json_objects(spark, body, ok):
    df = spark.createDataFrame([(body,)], "body string")
    assert (df.select(body_object(F.col("body"))).first()[0] is not None) == ok


@pytest.mark.parametrize("seats, ok", [("10", True), ("10.5", False), ("3000000000", False), ('"1"', False)])
def test_seats_are_whole_numbers_of_the_column(spark, seats, ok):
    df = spark.createDataFrame([(f'{{"seats":{seats}}}',)], "body string")
    assert df.select(is_json_integer(F.col("body"), "seats")).first()[0] == ok


def _edits(spark, bodies):
    rows = [(i, NOW + dt.timedelta(seconds=i), "PATCH", "/api/v1/conferences/:id",
             f"/api/v1/conferences/{CONF}", HOST, "user", NOW + dt.timedelta(days=1), None, b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMAS["api_requests"])


def test_ranks_of_a_hot_key(spark, medium):
    """The ids are ordered by time, so many share a prefix."""
    pairs = Tables(spark, medium).pairs()
    ranked = ranking.rank_within(pairs, ["conference_id"], ["user_id"])
    hot = pairs.groupBy("conference_id").count().orderBy(F.desc("count")).first()
    ranks = [r.rank for r in ranked.where(F.col("conference_id") == hot.conference_id)
             .orderBy("user_id").collect()]
    assert ranks == list(range(1, hot["count"] + 1))
