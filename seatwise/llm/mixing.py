"""Choosing documents so that sources meet target weights.

Sources form a tree of domain, language and source. A token budget is divided
from the root down by weight. A branch never gets more than its documents can
supply; what it cannot take goes to its siblings first, and only what a whole
branch cannot take goes to the siblings of that branch. Each source then reads
its documents in a seeded order, epoch after epoch, and takes tokens until its
budget is reached.

Everything runs as DataFrame expressions. Documents are ordered by a hash, and
token counts are kept per range of that hash, so that one large source is spread
over many tasks. Texts are joined only with one row per source, which says where
its budget ends.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.llm.tables import read, written

LEVELS = ("domain", "lang", "source")
RANGE_BITS = 12
#: Half of all tokens, every source at most twice.
SHARE, EPOCHS = 0.5, 2
BYTES_PER_TOKEN = 4


def estimated_tokens(text: str = "text") -> Column:
    """Tokens of a text at four bytes each, rounded up; 0 for null."""
    return F.coalesce(F.ceil(F.octet_length(text) / BYTES_PER_TOKEN), F.lit(0)).cast("long")


def _weight(path: list[str], weights: Mapping[tuple, float]) -> Column:
    """The weight given for a node, by its values from the root; 1 otherwise."""
    weight = F.lit(1.0)
    for values, given in weights.items():
        if len(values) == len(path):
            here = F.lit(True)
            for name, value in zip(path, values):
                here = here & F.col(name).eqNullSafe(F.lit(value))
            weight = F.when(here, F.lit(float(given))).otherwise(weight)
    return weight


def budgets(leaves: DataFrame, levels: list[str], total: int,
            weights: Mapping[tuple, float] | None = None) -> DataFrame:
    """``leaves`` with a new column ``budget`` that divides ``total`` tokens.

    ``leaves`` has one row for each combination of ``levels`` and its
    ``capacity``. ``weights`` gives the weight of nodes among their siblings by
    their path of values, such as ``("web",)`` or ``("web", "en")``; others have
    weight 1, and nodes of weight 0 take nothing. Null is a value like any other.
    """
    open_path = F.lit(True)
    for depth in range(1, len(levels) + 1):
        open_path = open_path & (_weight(levels[:depth], weights or {}) > 0)
    plan = leaves.withColumn("_given", F.lit(float(total))).withColumn(
        "_open", F.when(open_path, F.col("capacity")).otherwise(0))
    for depth, name in enumerate(levels, 1):
        path, parent = levels[:depth], levels[:depth - 1]
        nodes = plan.groupBy(*path).agg(F.sum("_open").cast("double").alias("_holds"),
                                        F.first("_given").alias("_given"))
        nodes = nodes.withColumn("_weight", _weight(path, weights or {}))
        # Siblings fill up in the order of capacity by weight. The first that does
        # not fill up sets the level of the rest; later ones would give lower levels.
        full_at = F.when(F.col("_weight") > 0, F.col("_holds") / F.col("_weight"))
        order = [full_at.asc_nulls_last(), F.col(name)]
        before = Window.partitionBy(*parent).orderBy(*order).rowsBetween(
            Window.unboundedPreceding, -1)
        onward = Window.partitionBy(*parent).orderBy(*order).rowsBetween(
            Window.currentRow, Window.unboundedFollowing)
        spare = F.greatest(F.col("_given") - F.coalesce(F.sum("_holds").over(before), F.lit(0.0)),
                           F.lit(0.0))
        level = spare / F.nullif(F.sum("_weight").over(onward), F.lit(0.0))
        nodes = nodes.withColumn("_full", full_at).withColumn("_level", level)
        open_level = F.max(F.when(F.col("_full") > F.col("_level"), F.col("_level"))).over(
            Window.partitionBy(*parent))
        nodes = nodes.withColumn("_share", F.when(F.col("_weight") <= 0, F.lit(0.0)).otherwise(
            F.least("_holds", F.coalesce(open_level, F.lit(float("inf"))) * F.col("_weight"))))
        share = nodes.select(*[F.col(p).alias(f"_{p}") for p in path], "_share")
        same = [F.col(p).eqNullSafe(F.col(f"_{p}")) for p in path]
        plan = plan.join(share, same).select(*leaves.columns, "_open",
                                            F.col("_share").alias("_given"))
    return plan.select(*leaves.columns, F.floor("_given").alias("budget"))


def mixed(docs: DataFrame, levels: Mapping[str, Column], total: int | None = None,
          weights: Mapping[tuple, float] | None = None, epochs: int = EPOCHS, seed: int = 0,
          tokens: Column | None = None, id_col: str = "doc_id") -> DataFrame:
    """The chosen rows of ``docs``, with new columns ``epoch`` (from 1) and ``tokens``.

    ``levels`` names the tree's levels, from the root, with their values for a
    row; null is a value of its own. ``total`` is the token budget, ``SHARE`` of
    all tokens unless given. A source whose budget exceeds its tokens reads its
    documents again in another order, up to ``epochs`` times. A document is taken
    if the tokens before it in its source have not reached the budget, so a
    source exceeds it by less than one document. Rows without tokens take part
    and cost nothing. Repeated rows count each time they occur and are taken
    together. Columns of ``docs`` named ``epoch`` or ``tokens`` are replaced.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    kept = [c for c in docs.columns if c not in ("epoch", "tokens")]
    nodes = [value.alias(n) for n, value in zip(names, levels.values())]
    own = docs.select(F.struct(*kept).alias("_row"), F.col(id_col).alias("_id"),
                      (estimated_tokens() if tokens is None else tokens).alias("tokens"), *nodes)
    leaf = F.xxhash64(*names, *[F.col(n).isNull() for n in names]).alias("_leaf")
    sizes = written(own.select("_id", "tokens", *names, leaf), "sizes")
    supply = written(sizes.groupBy(*names).agg(F.sum("tokens").alias("_supply")), "supply")
    if total is None:
        total = int((supply.agg(F.sum("_supply")).first()[0] or 0) * SHARE)
    plan = budgets(supply.withColumn("capacity", F.col("_supply") * epochs), names, total, weights)
    last = F.ceil(F.col("budget") / F.greatest("_supply", F.lit(1))).cast("int")
    targets = written(plan.where("budget > 0").select(leaf, "budget", last.alias("_epochs")), "budgets")

    def placed(rows: DataFrame, plan: DataFrame) -> DataFrame:
        """Rows of every epoch of their leaf with their place in it."""
        return rows.join(plan, "_leaf").withColumn(
            "epoch", F.explode(F.sequence(F.lit(1), "_epochs"))).withColumn(
            "_place", F.xxhash64(F.lit(seed), "epoch", "_id", "_leaf"))

    # The row where a leaf's budget is used up is found in two steps: first the range of
    # places that holds it, by sums of all ranges, then the row by the order in that range.
    spot = F.shiftright("_place", 64 - RANGE_BITS).alias("_range")
    sums = placed(sizes, targets).groupBy("_leaf", "epoch", spot).agg(
        F.sum("tokens").alias("_tokens"), F.first("budget").alias("_budget"))
    earlier = Window.partitionBy("_leaf").orderBy("epoch", "_range").rowsBetween(
        Window.unboundedPreceding, -1)
    used_up = F.col("_before") + F.col("_tokens") >= F.col("_budget")
    ranges = written(sums.withColumn("_before", F.coalesce(F.sum("_tokens").over(earlier), F.lit(0)))
                     .where(F.col("_before") < F.col("_budget")).where(used_up).select(
        "_leaf", F.col("epoch").alias("_epoch"), F.col("_range").alias("_spot"), "_before"), "ranges")
    within = Window.partitionBy("_leaf").orderBy("_place", "_id").rowsBetween(Window.unboundedPreceding, -1)
    place = F.struct("epoch", "_place", "_id")
    cuts = (placed(sizes, targets.join(ranges, "_leaf")).where((F.col("epoch") == F.col("_epoch")) & (spot == F.col("_spot")))
            .withColumn("_sum", F.col("_before") + F.coalesce(F.sum("tokens").over(within), F.lit(0)))
            .where("_sum < budget").groupBy("_leaf").agg(F.max(place).alias("_last")))
    limits = written(targets.join(cuts, "_leaf", "left"), "limits")
    taken = placed(own.select("_row", "_id", "tokens", leaf), limits).where(F.col("_last").isNull() | (place <= F.col("_last")))
    return taken.select("_row.*", "epoch", "tokens")


def source_tree() -> dict[str, Column]:
    """Levels for documents: the family of a source is its name without the
    number at its end."""
    return {"domain": F.regexp_replace("source", r"\d+$", ""), "lang": F.col("lang"),
            "source": F.col("source")}


def mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Half of all tokens, in equal parts by domain, language and source."""
    return mixed(read(spark, folder, "documents"), source_tree())
