"""Copies between the service's relational database and the lake.

Reads split a table into parallel ranges of one column so every executor
pulls its own slice; writes go batch by batch from every partition. Both use
Spark's JDBC source and need the database's driver on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwise.sources.tables import SCHEMAS

# Column each table is split on when read in parallel.
SPLIT_COLUMN = {"users": "created_at", "conferences": "created_at",
                "registrations": "created_at", "feedbacks": "created_at",
                "auth_sessions": "created_at"}


def read_jdbc(spark: SparkSession, url: str, table: str, lower: str, upper: str,
              partitions: int, properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of its split column
    between ``lower`` and ``upper`` (rows outside land in the end ranges),
    keeping the declared columns."""
    df = spark.read.jdbc(url, table, column=SPLIT_COLUMN[table], lowerBound=lower,
                         upperBound=upper, numPartitions=partitions,
                         properties=properties or {})
    return df.select(*SCHEMAS[table].fieldNames())


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               batch_size: int = 10_000, properties: dict | None = None) -> None:
    """Write a snapshot into ``table``: ``append`` adds rows, ``overwrite``
    replaces the table's rows (truncating rather than dropping it)."""
    props = {"batchsize": str(batch_size), "truncate": "true", **(properties or {})}
    df.write.jdbc(url, table, mode=mode, properties=props)


def copy_to_lake(spark: SparkSession, url: str, out_dir: str, bounds: dict[str, tuple[str, str]],
                 partitions: int = 8, properties: dict | None = None) -> None:
    """Copy the five service tables into Parquet folders under ``out_dir``."""
    for table, (lower, upper) in bounds.items():
        (read_jdbc(spark, url, table, lower, upper, partitions, properties)
         .write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{table}.parquet"))
