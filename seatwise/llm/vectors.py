"""Vector columns, and searches of many queries over many rows in blocks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.tables import beside, written

ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 8192, 1024


def usable(vector: str) -> Column:
    """True for vectors without null, infinite or undefined components."""
    number = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < number, F.lit(False))
                               & ~F.isnan(x)), F.lit(False)) & (F.size(vector) > 0)


def in_blocks(queries: DataFrame, rows: DataFrame, key: str, search: Callable, schema: str,
              rows_per_block: int = ROWS_PER_BLOCK,
              queries_per_block: int = QUERIES_PER_BLOCK) -> DataFrame:
    """Call ``search(queries, rows)`` on every pair of blocks that share ``key``.

    Both tables hold ``key``, ``id`` and ``vector``. Queries and rows of one key
    are cut into blocks of bounded size, so that a key that holds many rows is
    spread over many tasks. ``search`` gets two pandas frames and returns one
    of the given schema.
    """
    sizes = queries.groupBy(key).agg(F.ceil(F.count("*") / queries_per_block).alias("q_blocks")).join(
        rows.groupBy(key).agg(F.ceil(F.count("*") / rows_per_block).alias("r_blocks")), key)
    sizes = written(sizes, "blocks")

    def spread(table: DataFrame, own: str, other: str) -> DataFrame:
        # New names keep both sides apart where they come from one table.
        return beside(table, sizes, [key]).select(
            *[F.col(c).alias(c) for c in (key, "id", "vector")], F.pmod(F.xxhash64("id"), own + "_blocks").alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other + "_blocks") - 1)).alias(other))

    def pair(these, those):
        return search(these, those)

    pairs = [key, "q", "r"]
    return (spread(queries, "q", "r").groupBy(*pairs)
            .cogroup(spread(rows, "r", "q").groupBy(*pairs)).applyInPandas(pair, schema))


def ranked(found: DataFrame, k: int, best: Column) -> DataFrame:
    """The first ``k`` rows of each ``query_id`` by ``best``, ties to the smaller
    ``vec_id``, with their ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy(best, "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
