"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint holds, bit by bit, the majority over the hashes of a document's
word shingles, so similar texts differ in few bits. Two fingerprints within
``max_bits`` of each other have a value half way between them. Every
fingerprint therefore emits all values within half the radius, the values are
shuffled, and fingerprints that meet at one are linked: no pair is compared
that does not share a half-way value, and none within the radius is missed.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.llm.components import connected_components
from seatwise.llm.tables import read, short_batches, written

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BLOCK = 65_536


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of one UTF-8 text; 0 without any word."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(tokens) - words, 0)
    starts, ends = starts[:last + 1].tolist(), ends[min(words, len(tokens)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, last + 1, BLOCK):
        hashes = np.array([digest(joined[s:e], SEED) for s, e in
                           zip(starts[k:k + BLOCK], ends[k:k + BLOCK])], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    majority = (2 * ones > last + 1).astype(np.uint8)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprint_of(text: str | Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit number."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, words) for t in texts], dtype="<u8")
        return pd.Series(values.view("<i8"))

    return simhash(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(node, other)`` that connect all fingerprints within
    ``max_bits``, given distinct ``(fingerprint, node)`` rows.

    A half-way value is met by at most as many fingerprints as there are
    masks. Those within the smaller half are all within ``max_bits`` of every
    other one there, so linking each to the first of them loses no connection.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    masks = [sum(1 << b for b in bits) for n in range(far + 1) for bits in combinations(range(64), n)]
    signed = F.lit([m - (1 << 64) if m >> 63 else m for m in masks])
    met = prints.select("fingerprint", "node", F.explode(signed).alias("mask")).select(
        "fingerprint", "node", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("half_way"))
    close = F.bit_count(F.col("half_way").bitwiseXOR(F.col("fingerprint"))) <= near
    first = F.min(F.when(close, F.struct("node", "fingerprint"))).over(
        Window.partitionBy("half_way"))
    apart = F.bit_count(F.col("first.fingerprint").bitwiseXOR(F.col("fingerprint")))
    return (met.withColumn("first", first).where(F.col("first.node") != F.col("node"))
            .where(apart <= max_bits)
            .select("node", F.col("first.node").alias("other")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per input row: its id, ``fingerprint`` (signed long) and
    ``component_id``, the smallest id linked to it directly or through others.

    A null, empty or blank text has fingerprint 0 and is linked like any other.
    Texts shorter than a shingle are hashed whole. Rows without an id get the
    component of their fingerprint, or null if no row near them has an id.
    Repeated rows share their component. Other columns are not read.
    """
    short_batches(docs.sparkSession)
    prints = written(docs.select(F.col(id_col).alias("id"),
                                 fingerprint_of(text_col, words).alias("fingerprint")), "prints")
    nodes = written(prints.groupBy("fingerprint").agg(F.min("id").alias("node")), "nodes")
    parts = connected_components(near_links(nodes, max_bits), "node", "other")
    labels = nodes.join(parts, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with
    the smallest id. Of rows that repeat an id one stays; rows without an id
    cannot be named and stay."""
    groups = near_duplicates(docs, id_col, text_col, words, max_bits)
    copies = groups.where(F.col("component_id") < F.col(id_col)).select(id_col).distinct()
    left = docs.join(copies, id_col, "left_anti").select(docs.columns)
    nth = F.row_number().over(Window.partitionBy(id_col).orderBy(id_col))
    return (left.select(F.struct(*left.columns).alias("row"), id_col, nth.alias("nth"))
            .where((F.col("nth") == 1) | F.col(id_col).isNull()).select("row.*"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate component of every document."""
    found = near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
