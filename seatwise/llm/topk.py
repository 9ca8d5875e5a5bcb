"""Exact top-k search by aggregating sorted lists without random access.

The score of a row is the sum of one contribution per dimension. Each dimension
is a list of the rows sorted by value, read from its best end: the high end for
a positive query component, the low end for a negative one. Entries that have been
read add up to a partial score for each row met so far. A part not yet read is no
worse than the far end of its list and no better than the last entry read, which
bounds every score from below and above. Reading stops once rows that were not met
cannot reach the k-th best lower bound. The final scores of those that still can are
resolved then.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.tables import read
from seatwise.llm.vectors import in_blocks, ranked, usable

K = 5
SCALE = 256
QUERY_EVERY = 50
#: The share of each list that is read before bounds are first compared; it
#: doubles from one comparison to the next.
FIRST_READ = 1 / 64
#: Whole numbers below this are exact in floating point.
EXACT = 2 ** 53


class SortedLists:
    """One list per dimension with all rows of a block, by rising value."""

    def __init__(self, rows: np.ndarray):
        order = np.argsort(rows.T, axis=1)
        self.values = np.take_along_axis(rows.T, order, axis=1).astype(np.float64)
        self.rows = order.astype(np.int32)

    def best_rows(self, query: np.ndarray, k: int, own: int | None = None) -> tuple[np.ndarray, int]:
        """The positions of all rows that may be among the ``k`` best for ``query``,
        ties included, and the number of list entries read. The row at position
        ``own`` is not to be found."""
        n = self.rows.shape[1]
        k = min(k, n - (own is not None))
        if k == 0:
            return np.arange(0), 0
        if np.abs(self.values[:, [0, -1]]).max(axis=1) @ np.abs(query) >= EXACT:
            raise ValueError("inner products must stay below 2**53")
        # Lists that don't count for this query are not read.
        sides = [(np.flatnonzero(query > 0), True), (np.flatnonzero(query < 0), False)]
        weights = [query[lists, None].astype(np.float64) for lists, _ in sides]
        worst = [self.values[lists, 0 if from_top else -1][:, None] * w
                 for (lists, from_top), w in zip(sides, weights)]
        lower = np.full(n, sum(w.sum() for w in worst))
        start, end = 0, max(int(n * FIRST_READ), k)
        while True:
            end = min(end, n)
            last = []
            for (lists, from_top), weight, least in zip(sides, weights, worst):
                part = slice(n - end, n - start) if from_top else slice(start, end)
                gains = self.values[lists, part] * weight - least
                lower += np.bincount(self.rows[lists, part].ravel(), gains.ravel(), n)
                last.append(gains[:, 0 if from_top else -1])
            if own is not None:
                lower[own] = -np.inf
            limit = np.partition(lower, n - k)[n - k]
            unmet = sum(w.sum() for w in worst) + sum(g.sum() for g in last)
            if end == n or unmet < limit:
                break
            start, end = end, 2 * end
        upper = lower
        if end < n:
            upper = lower + sum(g.sum() for g in last)
            for (lists, from_top), gain in zip(sides, last):
                part = slice(n - end, n) if from_top else slice(0, end)
                upper -= np.bincount(self.rows[lists, part].ravel(), np.repeat(gain, end), n)
        return np.flatnonzero((upper >= limit) & (lower > -np.inf)), end * np.count_nonzero(query)


def _search(k: int):
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(queries) and len(rows):
            vectors, ids = np.stack(rows["vector"]), rows["id"].to_numpy()
            lists, places = SortedLists(vectors), {name: at for at, name in enumerate(ids)}
            for name, query in zip(queries["id"], queries["vector"]):
                able, _ = lists.best_rows(query, k, places.get(name))
                scores = vectors[able] @ query
                first = np.lexsort((ids[able], -scores))[:k]
                parts.append(pd.DataFrame({"query_id": name, "vec_id": ids[able][first],
                                           "score": scores[first]}))
        return pd.concat(parts)

    return search


def top_k(queries: DataFrame, rows: DataFrame, k: int = K) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` rows with the greatest
    inner product for each query, ties to the smaller id.

    Both tables hold ``id`` and ``vector``, an array of whole numbers. Inner
    products that could reach 2**53 raise an error. A query does not find its own id, and finds only
    vectors of its length. Null vectors and ids take no part; of rows that
    repeat an id one does. Queries without any candidate return nothing.
    """
    def known(table: DataFrame) -> DataFrame:
        return (table.where(F.col("id").isNotNull() & F.col("vector").isNotNull())
                .dropDuplicates(["id"]).withColumn("length", F.size("vector")))

    found = in_blocks(known(queries), known(rows), "length", _search(k),
                      "query_id long, vec_id long, score long")
    return ranked(found, k, F.col("score").desc())


def top_k_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of greatest inner product for every fiftieth vector,
    with components in units of 1/256."""
    vectors = read(spark, folder, "embeddings").where(usable("embedding")).select(
        F.col("vec_id").alias("id"), F.transform(
            "embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))
    return top_k(vectors.where(F.col("id") % QUERY_EVERY == 0), vectors)
