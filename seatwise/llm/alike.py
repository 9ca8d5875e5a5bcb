"""Near-duplicate vectors by cross-polytope hashing.

A hash turns a vector with a fast pseudo-random rotation, three rounds of random
signs and a Hadamard transform, and takes the axis it then lies nearest to
(Andoni et al., "Practical and Optimal LSH for Angular Distance", NIPS 2015). A
table joins several hashes into one bucket. A vector is stored in its own bucket
and looks for others there and in the next most likely ones. Vectors that meet
are candidates, and only those whose cosine is high enough are linked.

Large groups of much alike vectors would meet in too many pairs. They are found
first, as *balls*: vectors so near to one centre that any two of them are linked.
Balls then meet as wholes. Mostly the distance of their centres tells that all
or none of their vectors are linked; where it doesn't, the vectors are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from seatwise.llm.components import connected_components
from seatwise.llm.tables import read, written
from seatwise.llm.vectors import in_blocks, usable

LINKED = 0.9
#: Buckets a vector looks into per table, and axes it considers per hash.
PROBES, AXES = 8, 3
#: Share of the pairs right at the least cosine that meet in some table.
FOUND = 0.995
#: Angles this near to a limit are not decided by centres.
SLACK = 1e-6
#: Two balls with more pairs of vectors than this are compared as matrices.
MATRIX_PAIRS = 10_000


def rotated(vectors: np.ndarray, seed: list[int]) -> np.ndarray:
    """The vectors, of a length that is a power of two, turned at random."""
    n, size = vectors.shape
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, size)) / np.sqrt(size)
    for sign in signs:
        vectors, half = vectors * sign, 1
        while half < size:
            pairs = vectors.reshape(n, size // (2 * half), 2, half)
            vectors = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2)
            vectors, half = vectors.reshape(n, size), 2 * half
    return vectors


def buckets(vectors: np.ndarray, table: int, hashes: int, probes: int = 1) -> np.ndarray:
    """For each vector the numbers of its own bucket and of the next most likely
    ones: those reached over axes that lie nearly as near."""
    size = 1 << max(vectors.shape[1] - 1, 1).bit_length()
    vectors = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    choices = np.array(list(product(range(min(AXES, size) if probes > 1 else 1), repeat=hashes)))
    numbers, missed = np.zeros((2, len(vectors), len(choices)))
    numbers = numbers.astype(np.int64)
    for h in range(hashes):
        turned = rotated(vectors, [table, hashes, h])
        axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :AXES]
        near = np.take_along_axis(turned, axes, axis=1)
        gap = (np.abs(near[:, :1]) - np.abs(near)) ** 2
        numbers = numbers * (2 * size) + (2 * axes + (near < 0))[:, choices[:, h]]
        missed += gap[:, choices[:, h]]
    best = np.argsort(missed, axis=1, kind="stable")[:, :probes]
    return np.take_along_axis(numbers, best, axis=1)


def tables_needed(size: int, hashes: int, cosine: float, found: float = FOUND) -> int:
    """How many tables let the share ``found`` of all pairs at ``cosine`` meet,
    measured on random pairs."""
    rng = np.random.default_rng(0)
    a, other = rng.normal(size=(2, 2000, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    other -= (other * a).sum(axis=1, keepdims=True) * a
    other /= np.linalg.norm(other, axis=1, keepdims=True) + 1e-300
    b = cosine * a + np.sqrt(1 - cosine**2) * other
    asked, stored = buckets(a, 0, hashes, PROBES), buckets(b, 0, hashes, PROBES)
    met = (asked == stored[:, :1]).any(axis=1) | (stored == asked[:, :1]).any(axis=1)
    return int(np.ceil(np.log(1 - found) / np.log(1 - min(max(met.mean(), 1e-3), found))))


def _by_length(vectors: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lengths = vectors.map(len).to_numpy()
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield at, np.stack(vectors.iloc[at]).astype(np.float64)


def _bucket_of(vector: str, hashes: int) -> Column:
    @F.pandas_udf("long")
    def bucket(vectors: pd.Series) -> pd.Series:
        out = np.zeros(len(vectors), np.int64)
        for at, block in _by_length(vectors):
            out[at] = buckets(block, 0, hashes)[:, 0]
        return pd.Series(out)

    return bucket(vector)


@F.pandas_udf(DoubleType())
def cosine_of(a: pd.Series, b: pd.Series) -> pd.Series:
    """The cosine of two vectors of one length, in double precision."""
    out = np.zeros(len(a))
    for at, left in _by_length(a):
        right = np.stack(b.iloc[at]).astype(np.float64)
        sizes = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
        out[at] = np.einsum("ij,ij->i", left, right) / np.where(sizes > 0, sizes, 1)
    return pd.Series(out)


def _balls(rows: DataFrame, hashes: int, cosine: float) -> tuple[DataFrame, DataFrame]:
    """``rows`` with their ``ball``, and the balls with ``centre``, ``radius``,
    ``size`` and ``least`` id. Wide buckets come first, as only large groups stand
    out there; a vector that fits in no ball is one by itself."""
    tight = float(np.cos(np.arccos(cosine) / 2 - SLACK))
    inside, free = [], rows
    for width in range(1, hashes + 1):
        keyed = free.select("row", "id", "vector", F.size("vector").alias("length"),
                            _bucket_of("vector", width).alias("bucket"))
        keyed = written(keyed, "buckets")
        centres = keyed.groupBy("length", "bucket").agg(
            (-(F.min("row") * hashes + width)).alias("ball"), F.count("*").alias("n"),
            vector_to_array(Summarizer.mean(array_to_vector(F.col("vector").cast("array<double>"))))
            .alias("centre")).where("n > 1").drop("n")
        placed = keyed.join(centres, ["length", "bucket"], "left").withColumn(
            "near", F.when(F.col("ball").isNotNull(), cosine_of("vector", F.coalesce("centre", "vector"))))
        placed = written(placed.select("row", "id", "vector", F.when(F.col("near") >= tight, F.struct(
            "ball", "centre", "near")).alias("in")), "placed")
        inside.append(placed.where("in IS NOT NULL").select("row", "id", "vector", "in.*"))
        free = placed.where("in IS NULL").select("row", "id", "vector")
    full = inside[0]
    for more in inside[1:]:
        full = full.unionByName(more)
    balls = full.groupBy("ball").agg(
        F.first("centre").alias("centre"), F.acos(F.least(F.min("near"), F.lit(1.0))).alias("radius"),
        F.count("*").alias("size"), F.min("id").alias("least"))
    alone = free.select(F.col("row").alias("ball"), F.col("vector").cast("array<double>").alias("centre"),
                        F.lit(0.0).alias("radius"), F.lit(1).cast("long").alias("size"), F.col("id").alias("least"))
    members = full.select("row", "id", "vector", "ball").unionByName(
        free.select("row", "id", "vector", F.col("row").alias("ball")))
    return members, written(balls.unionByName(alone), "balls")


def _meetings(members: DataFrame, tables: int, hashes: int) -> DataFrame:
    """Pairs ``a, b`` of balls that share a bucket of some table."""
    @F.pandas_udf("array<array<long>>")
    def of_tables(vectors: pd.Series) -> pd.Series:
        out = np.zeros((len(vectors), tables), object)
        for at, block in _by_length(vectors):
            for table in range(tables):
                out[at, table] = list(buckets(block, table + 1, hashes, PROBES))
        return pd.Series([list(row) for row in out])

    met = written(members.select("ball", F.size("vector").alias("length"),
                                 F.posexplode(of_tables("vector")).alias("table", "all"))
                  .select("ball", "length", "table", F.posexplode("all").alias("probe", "bucket"))
                  .groupBy("length", "table", "bucket", "ball").agg(F.min("probe").alias("probe")), "met")
    place = ["length", "table", "bucket"]
    stored = met.where("probe = 0").select(*place, F.col("ball").alias("other"))
    return (met.join(stored, place).where("ball <> other")
            .select(F.least("ball", "other").alias("a"), F.greatest("ball", "other").alias("b")).distinct())


def _compare(cosine: float):
    def compare(these: pd.DataFrame, those: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"pair": [], "row": [], "links": []}, dtype="int64")]
        if len(these) and len(those):
            units = [np.stack(side["vector"]).astype(np.float64) for side in (these, those)]
            units = [u / np.linalg.norm(u, axis=1, keepdims=True) for u in units]
            linked = units[0] @ units[1].T >= cosine
            parts += [pd.DataFrame({"pair": these["pair"].iloc[0], "row": side["id"], "links": linked.sum(axis=axis)})
                      for side, axis in ((these, 1), (those, 0))]
        return pd.concat(parts)

    return compare


def _links_between(pairs: DataFrame, members: DataFrame, cosine: float) -> DataFrame:
    """``pair, row, links``: for each vector of two balls ``a`` and ``b`` how many of
    the other ball it is linked to."""
    def of_side(some: DataFrame, name: str) -> DataFrame:
        return (some.select("pair", F.col(name).alias("ball")).join(members, "ball")
                .select("pair", F.col("row").alias("id"), "vector"))

    small = F.col("size_a") * F.col("size_b") <= MATRIX_PAIRS
    few, many = pairs.where(small), pairs.where(~small)
    one_by_one = of_side(few, "a").join(of_side(few, "b").toDF("pair", "other", "second"), "pair").where(
        cosine_of("vector", "second") >= cosine).select("pair", F.explode(F.array("id", "other")).alias("row"))
    blocks = in_blocks(of_side(many, "a"), of_side(many, "b"), "pair", _compare(cosine),
                       "pair long, row long, links long")
    return one_by_one.groupBy("pair", "row").agg(F.count("*").alias("links")).unionByName(
        blocks.where("links > 0"))


def linked_vectors(vectors: DataFrame, cosine: float = LINKED) -> DataFrame:
    """One row per row of ``vectors`` (``id`` and ``vector``): ``id``, ``n_links``, the
    number of other vectors found with at least this cosine, ``component_id``, the
    smallest id reachable by links, and ``kept``, true for the row of that id.

    No pair below ``cosine`` is linked. Vectors that are null, zero or empty, or
    hold null or non-finite components, link with nothing, and vectors of different
    lengths don't link. Repeated rows are vectors of their own, and rows that repeat
    an id share its component. A row without an id is kept if nothing linked has one.
    """
    spark = vectors.sparkSession
    able = usable("vector") & F.exists("vector", lambda x: x != 0)
    rows = written(vectors.select(F.monotonically_increasing_id().alias("row"), "id",
                                  F.when(able, F.col("vector")).alias("vector")), "vectors")
    alone = rows.where("vector IS NULL").select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    rows = rows.where("vector IS NOT NULL")
    n, length = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n:
        return alone
    # Enough hashes that a bucket holds about one vector of no group.
    hashes = max(int(np.ceil(np.log(n) / np.log(2 * max(length, 2)))), 1)
    members, balls = _balls(rows, hashes, cosine)
    pairs = _meetings(members, tables_needed(length, hashes, cosine), hashes)

    def side(name: str) -> DataFrame:
        return balls.select(F.col("ball").alias(name), *[F.col(c).alias(f"{c}_{name}")
                                                         for c in ("centre", "radius", "size")])

    limit, apart = float(np.arccos(cosine)), F.acos(F.least("cosine", F.lit(1.0)))
    wide = F.col("radius_a") + F.col("radius_b")
    single = (F.col("size_a") == 1) & (F.col("size_b") == 1) & (wide == 0)
    checked = written(
        pairs.join(side("a"), "a").join(side("b"), "b")
        .withColumn("cosine", cosine_of("centre_a", "centre_b"))
        .withColumn("linked", F.when(single, F.col("cosine") >= cosine)
                    .when(apart + wide <= limit - SLACK, True).when(apart - wide > limit + SLACK, False))
        .where("linked IS NULL OR linked").select(F.monotonically_increasing_id().alias("pair"), "a", "b",
                                                  "size_a", "size_b", "linked"), "checked")
    single_links = written(_links_between(checked.where("linked IS NULL"), members, cosine), "links")
    edges = checked.where("linked").select("a", "b").unionByName(
        checked.join(single_links.select("pair").distinct(), "pair", "left_semi").select("a", "b"))
    parts = balls.select("ball", "least", "size").join(
        connected_components(edges, "a", "b").withColumnRenamed("node", "ball"), "ball", "left").select(
        "ball", "least", "size", F.coalesce("component", "ball").alias("component"))
    names = parts.groupBy("component").agg(F.min("least").alias("component_id"))
    whole = checked.where("linked")
    others = whole.select(F.col("a").alias("ball"), F.col("size_b").alias("more")).unionByName(
        whole.select(F.col("b").alias("ball"), F.col("size_a").alias("more"))).groupBy("ball").agg(
        F.sum("more").alias("more"))
    of_ball = parts.join(names, "component").join(others, "ball", "left").select(
        "ball", "component_id", (F.col("size") - 1 + F.coalesce("more", F.lit(0))).alias("links"))
    of_row = single_links.groupBy("row").agg(F.sum("links").alias("more"))
    return alone.unionByName(
        members.select("row", "id", "ball").join(of_ball, "ball").join(of_row, "row", "left").select(
            "id", (F.col("links") + F.coalesce("more", F.lit(0))).alias("n_links"), "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))


def linked_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate component of every embedding."""
    vectors = read(spark, folder, "embeddings").select(F.col("vec_id").alias("id"),
                                                       F.col("embedding").alias("vector"))
    return linked_vectors(vectors).withColumnRenamed("id", "vec_id")
