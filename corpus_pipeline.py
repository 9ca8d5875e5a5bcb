"""Raw documents to token ids, in five stages.

Each stage takes all documents that the one before it kept and returns
documents of the same columns; the last returns their token ids. The result of
every stage is written as Parquet and read again, so a lost executor costs no
more than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwise.llm import bpe, language, mixing, simhash, surrogates
from seatwise.llm.tables import read, written


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set the language of every document and drop those without one."""
    return language.keep_identified(spark, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give personal data consistent surrogates."""
    replaced = surrogates.with_surrogates(docs, surrogates.secret_key(spark))
    return replaced.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents so that languages and sources meet their weights. A
    document that is read in two epochs appears twice."""
    return mixing.mixed(docs, mixing.source_tree()).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into token ids."""
    return docs.select("doc_id", "lang", "source",
                       bpe.token_ids(spark, bpe.default_ranks(), "text").alias("token_ids"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
