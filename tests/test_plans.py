"""The physical plans have the shape the jobs rely on at scale."""

import contextlib
import io

from seatwise.plans import allocation, catalog, conflicts


def _plan(df):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def test_per_conference_rank_is_chunked(spark, medium):
    plan = _plan(allocation.allocate_seats_job(spark, medium))
    assert "_chunk" in plan
    assert "NestedLoopJoin" not in plan


def test_scans_read_only_needed_columns_and_push_filters(spark, medium):
    df = catalog.catalog_view_job(spark, medium)
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    text = buffer.getvalue()
    assert "ReadSchema: struct<user_id:string,conference_id:string>" in text
    assert "description" not in text and "password_hash" not in text
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("IsNull(deleted_at)" in line and "EqualTo(status,approved)" in line
               for line in pushed), pushed
