"""Streams read as several micro-batches must end equal to the batch jobs."""

import datetime as dt
import os
import shutil

import pandas as pd
import pytest

from seatwise.plans import access, catalog, metrics
from seatwise.sources.tables import Tables
from seatwise.streaming import counts as stream_counts

STATIC = ["users", "conferences", "feedbacks", "auth_sessions"]


@pytest.fixture(scope="module")
def split_root(small, tmp_path_factory):
    """The small tables, with each event table cut into four files in row order."""
    root = tmp_path_factory.mktemp("split")
    for name in STATIC:
        shutil.copy(os.path.join(small, f"{name}.parquet"), root / f"{name}.parquet")
    for name in ["api_requests", "code_events", "session_events", "metric_samples",
                 "access_log", "registrations"]:
        frame = pd.read_parquet(os.path.join(small, f"{name}.parquet"))
        folder = root / f"{name}.parquet"
        folder.mkdir()
        step = -(-len(frame) // 4)
        for i in range(4):
            part = frame.iloc[i * step:(i + 1) * step]
            part.to_parquet(folder / f"part-{i}.parquet", index=False)
            os.utime(folder / f"part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    return str(root)


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_counts_and_rates_streams_equal_batch(spark, small, split_root):
    got = stream_counts.access_log_counts_stream(spark, split_root, max_files_per_trigger=1)
    cols = ["minute", "class", "requests"]
    assert _rows(got, cols) == _rows(access.response_class_counts_job(spark, small), cols)
    got = stream_counts.counter_rate_stream(spark, split_root, max_files_per_trigger=1)
    cols = ["metric", "instance", "ts", "rate"]
    assert _rows(got, cols) == _rows(metrics.counter_rate_job(spark, small), cols)


@pytest.mark.parametrize("step", [45, 600])
def test_rate_stream_follows_start_and_step(spark, small, split_root, step):
    grid = {"step_s": step, "end": dt.datetime(2024, 1, 23, tzinfo=dt.timezone.utc),
            "start": dt.datetime(2024, 1, 5, 0, 0, 7, tzinfo=dt.timezone.utc)}
    got = stream_counts.counter_rate_stream(spark, split_root, start_at=grid["start"],
                                            end_at=grid["end"], step_s=step)
    want = metrics.counter_rate(Tables(spark, small).raw("metric_samples"), **grid)
    cols = ["metric", "instance", "ts", "rate"]
    assert _rows(want, cols) and _rows(got, cols) == _rows(want, cols)


def test_seats_taken_stream_equals_batch(spark, small, split_root):
    got = stream_counts.seats_taken_stream(spark, split_root, max_files_per_trigger=1)
    want = catalog.seat_availability_job(spark, small)
    cols = ["conference_id", "taken", "is_full"]
    assert _rows(got, cols) == _rows(want, cols)
