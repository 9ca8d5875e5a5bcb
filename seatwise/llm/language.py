"""Language identification that allows for several languages in one document.

A text is read as a sequence of short segments, each written in one language.
The chance of a segment under a language comes from byte trigram counts of
labelled documents. Expectation-maximisation then estimates the share of each
language in the document. Languages are added one by one while the likelihood
gains more than a penalty, so that a text in one language keeps one language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.tables import read, runs, short_batches

DOCS_PER_LANGUAGE = 3000
SEGMENT = 64
GRAM_BITS = 16
PENALTY = 12.0
ROUNDS = 12
RUN_BYTES = 1 << 19
UNKNOWN = "und"

LETTER = regex.compile(r"\p{L}")
#: ASCII signs and digits read as blanks, letters in lower case.
PLAIN = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in range(256)).lower()


def _grams(data: np.ndarray) -> np.ndarray:
    """A slot for the byte trigram that starts at each position."""
    wide = np.concatenate((data, np.full(2, 0x20, np.uint8))).astype(np.uint32)
    code = wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16
    return (code * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)


def _segments(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, each padded to whole segments, and their segment counts."""
    plain = [t.lower().encode().translate(PLAIN) for t in texts]
    counts = np.array([-(-len(p) // SEGMENT) for p in plain])
    joined = b"".join(p.ljust(n * SEGMENT) for p, n in zip(plain, counts))
    return np.frombuffer(joined, np.uint8), counts


@dataclass
class LanguageModel:
    """Log-probabilities of trigram slots, one column for each language."""

    languages: list[str]
    table: np.ndarray

    def segment_scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihoods (segment, language) and the segment count of each text."""
        data, counts = _segments(texts)
        parts = []
        for k in range(0, len(data), RUN_BYTES):
            slots = _grams(data[k:k + RUN_BYTES])
            parts.append(np.stack([column.take(slots).reshape(-1, SEGMENT).sum(axis=1)
                                   for column in self.table], axis=1))
        scores = np.concatenate(parts) if parts else np.zeros((0, len(self.languages)))
        return scores.astype(np.float64), counts

    def shares(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Share of each language (column) in each text (row) with a letter,
        and a score of the main one: its share, drawn towards a guess among all
        languages as if one more segment had told nothing."""
        scores, counts = self.segment_scores(texts)
        begins = np.cumsum(counts) - counts
        top = scores.max(axis=1, keepdims=True)
        chance = np.exp(np.maximum(scores - top, -60.0))
        owner = np.repeat(np.arange(len(texts)), counts)
        base = np.add.reduceat(top[:, 0], begins)
        single = np.add.reduceat(scores, begins)
        best = single.argmax(axis=1)
        shares = np.eye(len(self.languages))[best]
        value = single[np.arange(len(texts)), best]
        active = np.arange(len(texts))
        while len(active):
            keep = np.isin(owner, active)
            own, part = np.searchsorted(active, owner[keep]), chance[keep]
            starts = np.cumsum(counts[active]) - counts[active]
            gain, chosen = np.full(len(active), -np.inf), shares[active]
            for language in range(len(self.languages)):
                allowed = shares[active] > 0
                new = ~allowed[:, language]
                allowed[:, language] = True
                weights = allowed / allowed.sum(axis=1, keepdims=True)
                for _ in range(ROUNDS):
                    mixed = part * weights[own]
                    mixed /= mixed.sum(axis=1, keepdims=True)
                    weights = np.add.reduceat(mixed, starts) / counts[active, None]
                fit = np.add.reduceat(np.log((part * weights[own]).sum(axis=1)), starts)
                better = fit + base[active] - value[active]
                better = np.where(new & (better > gain), better, -np.inf)
                chosen = np.where((better > gain)[:, None], weights, chosen)
                gain = np.maximum(gain, better)
            grew = gain > PENALTY + np.log(counts[active]) / 2
            shares[active[grew]] = chosen[grew]
            value[active[grew]] += gain[grew]
            active = active[grew]
        return shares, (shares.max(axis=1) * counts + 1 / len(self.languages)) / (counts + 1)


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
        docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn trigram counts from labelled rows of ``docs``.

    About ``docs_per_language`` documents of each language are read, whole,
    picked by a hash of their id; all of them where there are fewer. Rows
    without text or label teach nothing. If no row has both, the model
    knows no language and finds none.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
        F.pmod(F.xxhash64(id_col), F.lit(1 << 20)).alias("draw"))
    totals = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not totals:
        return LanguageModel([], np.zeros((0, 1 << GRAM_BITS), np.float32))
    chance = F.create_map(*[F.lit(x) for lang, n in totals.items()
                            for x in (lang, int(docs_per_language / n * (1 << 20)) + 1)])

    def count(batches):
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                texts = rows["text"].tolist()
                sums = np.zeros(1 << GRAM_BITS, np.int64)
                for a, b in runs([len(t) for t in texts], RUN_BYTES):
                    sums += np.bincount(_grams(_segments(texts[a:b])[0]), minlength=len(sums))
                slots = np.flatnonzero(sums)
                yield pd.DataFrame({"lang": lang, "slot": slots, "n": sums[slots]})

    sample = labelled.where(F.col("draw") < chance[F.col("lang")]).select("lang", "text")
    counts = (sample.mapInPandas(count, "lang string, slot long, n long")
              .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), 1 << GRAM_BITS), 0.5)
    rows = counts["lang"].map({lang: i for i, lang in enumerate(languages)})
    table[rows, counts["slot"]] += counts["n"]
    table = np.log(table / table.sum(axis=1, keepdims=True))
    table[:, _grams(np.full(1, 0x20, np.uint8))] = 0  # blanks alone tell nothing
    return LanguageModel(languages, table.astype(np.float32))


def detected(spark: SparkSession, model: LanguageModel, text: str | Column) -> Column:
    """A struct with the main language ``lang``, its ``score`` and the
    selected ``shares`` by language. A null text, or one without a letter, is
    ``und`` with score 0 and no shares."""
    short_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, shares map<string, double>")
    def detect(texts: pd.Series) -> pd.DataFrame:
        known, out = shared.value, [(UNKNOWN, 0.0, {})] * len(texts)
        where = [i for i, t in enumerate(texts) if known.languages and t and LETTER.search(t)]
        for a, b in runs([len(texts[i]) for i in where], RUN_BYTES):
            for i, row, score in zip(where[a:b], *known.shares([texts[i] for i in where[a:b]])):
                out[i] = (known.languages[row.argmax()], float(score),
                          {known.languages[k]: float(row[k]) for k in np.flatnonzero(row)})
        return pd.DataFrame(out, columns=["lang", "score", "shares"])

    return detect(text)


def keep_identified(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without those that have no language, with ``lang`` as detected."""
    found = detected(spark, fit(docs), "text")
    return (docs.withColumn("_found", found).where(F.col("_found.lang") != UNKNOWN)
            .withColumn("lang", F.col("_found.lang")).select(docs.columns))


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt without a held-out quarter."""
    docs = read(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = fit(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       detected(spark, model, "text").alias("d")).select(
        "doc_id", "held_out", F.col("d.lang").alias("lang_pred"), "d.score", "d.shares")
