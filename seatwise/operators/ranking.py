"""Running counts and ranks within a key that stay balanced under skew.

A window partitioned by a key sends every row of that key to one task, so a
key holding a third of all rows becomes a third of the job on one core. Here
the rows are range-partitioned once by key and order, from boundaries that
Spark samples from the data, and written to the checkpoint folder. Each piece
of a key is counted on its own, and a table with one total per key and piece
supplies the count that every piece starts from. A key has at most as many
pieces as there are partitions, whatever its values look like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from seatwise.session import checkpoint_root

_CHUNK = "_chunk"


def running_totals(df: DataFrame, keys: list[str], order: list[str],
                   weights: dict[str, Column]) -> DataFrame:
    """Add one column per entry of ``weights``: the sum of that weight over
    the rows of the same ``keys`` up to and including this one in ``order``
    (column names, ascending).

    ``order`` must make rows of one key distinct, or ties are broken
    arbitrarily. The result keeps every input row.
    """
    checkpoint_root(df.sparkSession)
    names = list(weights)
    tmp = {name: f"_w_{i}" for i, name in enumerate(names)}
    chunked = df
    for name in names:
        chunked = chunked.withColumn(tmp[name], weights[name].cast("long"))
    # The pieces are fixed by writing them, so every use below agrees on them.
    chunked = chunked.repartitionByRange(*keys, *order).withColumn(
        _CHUNK, F.spark_partition_id()).checkpoint()
    within = Window.partitionBy(*keys, _CHUNK).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = chunked
    for name in names:
        local = local.withColumn(f"{tmp[name]}_l", F.sum(tmp[name]).over(within))
    totals = chunked.groupBy(*keys, _CHUNK).agg(
        *[F.sum(tmp[name]).alias(f"{tmp[name]}_t") for name in names])
    before = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(
        Window.unboundedPreceding, -1)
    for name in names:
        totals = totals.withColumn(f"{tmp[name]}_o", F.coalesce(
            F.sum(f"{tmp[name]}_t").over(before), F.lit(0).cast("long")))
    offsets = totals.select(*keys, _CHUNK, *[f"{tmp[name]}_o" for name in names])
    out = local.join(offsets, [*keys, _CHUNK], "inner")
    for name in names:
        out = out.withColumn(name, F.col(f"{tmp[name]}_o") + F.col(f"{tmp[name]}_l"))
    drop = [_CHUNK] + [f"{tmp[n_]}{sfx}" for n_ in names for sfx in ("", "_l", "_o")]
    return out.drop(*drop)


def running_total(df: DataFrame, keys: list[str], order: list[str],
                  weight: Column | None = None, out: str = "running") -> DataFrame:
    """Add ``out``: the sum of ``weight`` (1 by default) over the rows of the
    same ``keys`` up to and including this one in ``order``."""
    weight = F.lit(1) if weight is None else weight
    return running_totals(df, keys, order, {out: weight})


def rank_within(df: DataFrame, keys: list[str], order: list[str],
                out: str = "rank") -> DataFrame:
    """Row number 1, 2, ... within ``keys`` in ``order``, balanced under skew."""
    return running_total(df, keys, order, None, out)
