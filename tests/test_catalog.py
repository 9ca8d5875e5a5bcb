from seatwise.plans import catalog
from tests.sql_check import assert_same


def test_catalog_view_matches_sql(spark, medium):
    assert_same(catalog.catalog_view_job(spark, medium), medium, catalog.CATALOG_VIEW_SQL)


def test_title_search_matches_sql(spark, medium):
    assert_same(catalog.title_search_job(spark, medium), medium, catalog.TITLE_SEARCH_SQL)


def test_seat_availability_matches_sql(spark, medium):
    assert_same(catalog.seat_availability_job(spark, medium), medium,
                catalog.SEAT_AVAILABILITY_SQL)


def test_conference_details_matches_sql(spark, medium):
    assert_same(catalog.conference_details_job(spark, medium), medium,
                catalog.CONFERENCE_DETAILS_SQL)
