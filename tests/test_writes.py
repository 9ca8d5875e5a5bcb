"""Jobs that write tables write complete, readable folders and never
replace existing data."""

import os

import pytest

from seatwise.plans import pages


def test_catalog_pages_and_envelopes_are_written(spark, small, tmp_path):
    out = str(tmp_path / "catalog")
    pages.serve_catalog(spark, small, os.path.join(small, "api_requests.parquet"), out)
    rows = spark.read.parquet(f"{out}/pages")
    envelopes = spark.read.parquet(f"{out}/envelopes")
    assert envelopes.count() == pages.catalog_page_info_job(spark, small).count()
    assert rows.count() == pages.catalog_pages_job(spark, small).count()
    with pytest.raises(Exception):
        pages.serve_catalog(spark, small, os.path.join(small, "api_requests.parquet"), out)
