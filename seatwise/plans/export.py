"""Nested JSON documents of the live conference view, shaped like the
service's responses: empty members are left out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.times import utc_text
from seatwise.plans.common import host_names, live, seats_taken
from seatwise.plans.rulebook import publish
from seatwise.session import fresh_dir
from seatwise.sources.tables import Tables

TEXT = ["title", "description", "speaker_name", "speaker_title", "target_audience", "status"]


def rfc3339(ts: Column) -> Column:
    """UTC text with Z; a fraction only when non-zero, trailing zeros cut.

    """
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros == 0, F.lit("")).otherwise(F.concat(
        F.lit("."), F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")))
    return F.concat(utc_text(ts, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("Z"))


def conference_documents(confs: DataFrame, users: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(conference_id, doc)`` for every live conference whose host exists.

    ``to_json`` drops NULL members, so a member to be left out is set to
    NULL: empty or missing text (``prerequisites`` only when missing), and
    ``seats`` when it is 0. ``seats_taken`` always stays, 0 included.
    """
    counts = seats_taken(pairs)
    rows = (live(confs).join(host_names(users), "host_id", "inner")
            .join(counts.withColumnRenamed("conference_id", "id"), "id", "left"))
    doc = F.struct(
        F.col("id").alias("id"),
        *[F.nullif(F.col(c), F.lit("")).alias(c) for c in TEXT if c != "status"],
        F.col("prerequisites").alias("prerequisites"),
        F.when(F.col("seats") != 0, F.col("seats")).alias("seats"),
        F.coalesce("seats_taken", F.lit(0).cast("long")).alias("seats_taken"),
        rfc3339(F.col("starts_at")).alias("starts_at"),
        rfc3339(F.col("ends_at")).alias("ends_at"),
        F.struct(F.col("host_id").alias("id"), F.col("host_name").alias("name")).alias("host"),
        F.nullif(F.col("status"), F.lit("")).alias("status"),
        rfc3339(F.col("created_at")).alias("created_at"),
        rfc3339(F.col("updated_at")).alias("updated_at"))
    return rows.select(F.col("id").alias("conference_id"), F.to_json(doc).alias("doc"))


def export_conferences_json_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    docs = publish(spark, "conference_documents", conference_documents(
        t.live("conferences"), t.distinct("users"), t.pairs()))
    write_documents(docs, fresh_dir(spark, "conference_documents_json"))
    return docs


def write_documents(docs: DataFrame, out_dir: str) -> None:
    """Write one JSON document per line into a new folder."""
    docs.select("doc").write.mode("errorifexists").text(out_dir)
