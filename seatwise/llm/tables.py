"""Reading tables, writing intermediate tables and splitting long batches."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.session import fresh_dir

SMALL_ROWS = 100_000
BATCH_SETTING, BATCH_DEFAULT, TEXTS_PER_BATCH = (
    "spark.sql.execution.arrow.maxRecordsPerBatch", "10000", "1000")


def short_batches(spark: SparkSession) -> None:
    """Hand Python workers a thousand texts at a time. Spark's usual ten thousand
    can fill a worker's memory with long texts; any other setting stays."""
    if spark.conf.get(BATCH_SETTING) == BATCH_DEFAULT:
        spark.conf.set(BATCH_SETTING, TEXTS_PER_BATCH)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    The written copy cuts the lineage, survives the loss of executors and gives
    the planner its true size, so that only tables that are really small are
    broadcast.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def beside(df: DataFrame, small: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join ``df`` with the written table ``small``: a broadcast up to
    ``SMALL_ROWS`` rows, a shuffled join beyond."""
    if small.count() <= SMALL_ROWS:
        small = F.broadcast(small)
    return df.join(small, on, how)


def runs(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Cut items of the given sizes into runs ``(start, end)`` of about
    ``limit`` in total; an item above the limit gets a run of its own."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)
