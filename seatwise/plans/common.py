"""Pieces shared by the read and rule jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The snapshot time of the service's table exports, the default "now".
SNAPSHOT_TIME = dt.datetime(2024, 1, 16, tzinfo=dt.timezone.utc)


def ts_lit(value: dt.datetime | str) -> Column:
    """A UTC timestamp literal from a datetime or ``YYYY-MM-DD hh:mm:ss`` text."""
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def live(df: DataFrame) -> DataFrame:
    """Rows that are not soft-deleted."""
    return df.where(F.col("deleted_at").isNull())


def seats_taken(pairs: DataFrame) -> DataFrame:
    """``(conference_id, seats_taken)`` from distinct registration pairs.

    Partial aggregation runs before the shuffle, so a conference holding a
    large share of all registrations costs one row per map task.
    """
    return pairs.groupBy("conference_id").agg(F.count(F.lit(1)).alias("seats_taken"))


def host_names(users: DataFrame) -> DataFrame:
    """``(host_id, host_name)`` for every user row, deleted ones included."""
    return users.select(F.col("id").alias("host_id"), F.col("name").alias("host_name"))


def with_host_and_seats(confs: DataFrame, users: DataFrame, pairs: DataFrame) -> DataFrame:
    """Inner join to the host's name, then the seat count (0 when none)."""
    return (confs.join(host_names(users), "host_id", "inner")
            .join(seats_taken(pairs).withColumnRenamed("conference_id", "id"), "id", "left")
            .withColumn("seats_taken", F.coalesce(F.col("seats_taken"), F.lit(0).cast("long"))))
