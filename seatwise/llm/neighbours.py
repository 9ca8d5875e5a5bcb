"""Approximate nearest neighbours with balanced posting lists.

Vectors are kept in lists around centroids of about equal weight. A vector near
the border of several lists is stored in each of them. A query walks a small
graph that links neighbouring centroids, and reads the lists whose centroids
are within a ratio of the distance to the nearest one. Distances to the vectors
in those lists are exact.

The centroids come from a bounded sample and fit in memory; every vector is
indexed. A list that grows long is cut into blocks that are read in parallel.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.tables import read, written
from seatwise.llm.vectors import in_blocks, ranked, usable

K = 10
QUERY_EVERY = 100
SAMPLE = 50_000
LIST_SIZE = 500
MAX_LISTS = 4096
LINKS, ENTRY_EVERY = 16, 4
#: A vector is stored in lists up to this ratio of its distance to the nearest centroid.
STORE_RATIO, STORE_LISTS = 1.03, 4
#: A query reads lists up to this ratio, and at least so many: where a group of
#: alike vectors fills several lists, the nearest centroid can be all but reached.
READ_RATIO, READ_LISTS = 1.25, 16


def _halves(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two halves of equal size, divided between two moving centres."""
    far = points[((points - points.mean(axis=0)) ** 2).sum(axis=1).argmax()]
    side = ((points - far) ** 2).sum(axis=1)
    for _ in range(6):
        order = np.argsort(side, kind="stable")
        a, b = order[:len(order) // 2], order[len(order) // 2:]
        side = points @ (points[b].mean(axis=0) - points[a].mean(axis=0))
    return points[a], points[b]


@dataclass
class Centroids:
    """Centres of the lists and the graph of their nearest others."""

    centres: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Centroids:
        """Halve the sample until there are at least ``lists`` parts."""
        parts = [sample]
        while len(parts) < lists and min(map(len, parts)) > 1:
            parts = [half for part in parts for half in _halves(part)]
        centres = np.array([part.mean(axis=0) for part in parts])
        return cls(centres, np.argsort(_distances(centres, centres), axis=1)[:, :LINKS + 1])

    def stored_in(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The lists that keep each vector: the nearest and those about as near."""
        apart = _distances(vectors, self.centres)
        order = np.argsort(apart, axis=1)[:, :STORE_LISTS]
        near = np.take_along_axis(apart, order, axis=1)
        return [o[d <= STORE_RATIO * d[0]] for o, d in zip(order, near)]

    def read_by(self, query: np.ndarray, ratio: float = READ_RATIO) -> np.ndarray:
        """The lists a query reads, found by a best-first walk of the graph that
        follows centroids within the ratio of the nearest one so far."""
        # Lists of one half of the sample stand together, so that every group of
        # alike vectors has an entry, also one that no link leads into.
        entries = range(0, len(self.centres), ENTRY_EVERY)
        near = np.linalg.norm(self.centres[::ENTRY_EVERY] - query, axis=1).tolist()
        open_, reached, seen, least = list(zip(near, entries)), [], set(entries), min(near)
        heapq.heapify(open_)
        while open_:
            apart, node = heapq.heappop(open_)
            if apart > ratio * least and len(reached) >= 2 * READ_LISTS:
                break
            reached.append((apart, node))
            new = [c for c in self.links[node].tolist() if c not in seen]
            seen.update(new)
            for d, c in zip(np.linalg.norm(self.centres[new] - query, axis=1).tolist(), new):
                heapq.heappush(open_, (d, c))
                least = min(least, d)
        reached.sort()
        return np.array([c for i, (d, c) in enumerate(reached)
                         if d <= ratio * least or i < READ_LISTS])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None] - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _search(k: int):
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query_id": np.array([], "i8"), "vec_id": np.array([], "i8"),
                               "score": np.array([], "f8")})]
        if len(queries) and len(rows):
            vectors = np.stack(rows["vector"]).astype(np.float64)
            ids = rows["id"].to_numpy()
            asked = np.stack(queries["vector"]).astype(np.float64)
            rough = _distances(asked, vectors)
            for name, query, apart in zip(queries["id"], asked, rough):
                last = min(k, len(ids) - 1)  # one more than k, for the query itself
                near = np.flatnonzero(apart <= np.partition(apart, last)[last] + 1e-6)
                near = near[ids[near] != name]
                exact = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
                first = np.lexsort((ids[near], exact))[:k]
                parts.append(pd.DataFrame({"query_id": name, "vec_id": ids[near][first],
                                           "score": exact[first]}))
        return pd.concat(parts)

    return search


def nearest(queries: DataFrame, rows: DataFrame, k: int = K, sample_size: int = SAMPLE) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each
    query by Euclidean distance, nearest first, ties to the smaller id.

    Both tables hold ``id`` and ``vector``. A query does not find its own id.
    Vectors that are null, zero, or hold null or non-finite components take no
    part, nor do those of another length than most. Of rows that repeat an id
    one takes part. About ``sample_size`` vectors fit the centroids, copies once.
    """
    def known(table: DataFrame) -> DataFrame:
        return table.where(F.col("id").isNotNull() & usable("vector")
                           & F.exists("vector", lambda x: x != 0)).dropDuplicates(["id"])

    rows = written(known(rows).select("id", "vector"), "vectors")
    total = rows.count()
    draw = F.pmod(F.xxhash64(F.col("id"), F.lit("sample")), F.lit(1 << 30))
    sample = rows.where(draw <= int(min(1, sample_size / max(total, 1)) * (1 << 30))).toPandas()
    if sample.empty:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"),
                           F.col("id").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)
    length = int(sample["vector"].map(len).mode()[0])
    points = np.unique(np.stack([v for v in sample["vector"] if len(v) == length]), axis=0)
    centroids = Centroids.fit(points.astype(np.float64), min(MAX_LISTS, -(-total // LIST_SIZE)))
    shared = rows.sparkSession.sparkContext.broadcast(centroids)

    @F.pandas_udf("array<int>")
    def stored(vectors: pd.Series) -> pd.Series:
        return pd.Series(shared.value.stored_in(np.stack(vectors).astype(np.float64)), dtype=object)

    @F.pandas_udf("array<int>")
    def read_lists(vectors: pd.Series) -> pd.Series:
        return pd.Series([shared.value.read_by(v.astype(np.float64)) for v in vectors], dtype=object)

    same = F.size("vector") == length
    index = rows.where(same).select(F.explode(stored("vector")).alias("list"), "id", "vector")
    asked = known(queries).where(same).select(F.explode(read_lists("vector")).alias("list"),
                                              "id", "vector")
    found = in_blocks(asked, index, "list", _search(k), "query_id long, vec_id long, score double")
    return ranked(found.dropDuplicates(["query_id", "vec_id"]), k, F.col("score").asc())


def nearest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    vectors = read(spark, folder, "embeddings").select(F.col("vec_id").alias("id"),
                                                       F.col("embedding").alias("vector"))
    return nearest(vectors.where(F.col("id") % QUERY_EVERY == 0), vectors)
