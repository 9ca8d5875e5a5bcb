"""Document quality by co-training two views.

One classifier sees the words of a text, the other its page: source, language,
length and layout. Both start from labelled documents. In every round each
scores all unlabelled documents and names those it is surest about, and the other
learns from them. The scores of both are then calibrated on labelled documents kept aside
and combined for every document.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.tables import read, written

#: At most about so many labelled documents, and so many of the unlabelled ones that
#: a view is sure about, are read by one fit.
LABELLED, UNLABELLED = 10_000, 10_000
ROUNDS = 5
SURE = 0.02
SLOTS = 64


def text_view(text: str) -> np.ndarray:
    """What words and signs a text is made of."""
    data = np.frombuffer(text.encode(), np.uint8)
    words = text.split()
    counts = np.bincount(data, minlength=256) / max(len(data), 1)
    upper = counts[ord("A"):ord("Z") + 1].sum()
    letters = upper + counts[ord("a"):ord("z") + 1].sum() + counts[128:].sum()
    different = len(set(words)) / max(len(words), 1) ** 0.8
    stuck = sum(a == b for a, b in zip(words, words[1:])) / max(len(words), 1)
    return np.concatenate(([letters, upper, different, stuck, len(text) / max(len(words), 1)],
                           np.sqrt(counts[33:127])))


def page_view(text: str, lang: str | None, source: str | None) -> np.ndarray:
    """Where a text comes from and how its page is laid out."""
    lines = text.split("\n")
    lengths = np.array([len(line) for line in lines])
    slots = np.zeros(SLOTS)
    for value in (f"lang {lang}", f"source {source}"):
        slots[zlib.crc32(value.encode()) % SLOTS] = 1
    return np.concatenate((slots, np.log1p([len(text), len(lines), lengths.mean(), lengths.max()]),
                           [len(set(lines)) / len(lines), text.count("|") / len(lines)]))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: np.ndarray,
              start: np.ndarray) -> np.ndarray:
    """Coefficients of least penalised loss, drawn towards ``start``; Newton
    steps are halved until they lower the loss."""
    def loss(w: np.ndarray) -> float:
        return (weight * np.logaddexp(0, np.where(y == 1, -1, 1) * (x @ w))).sum() + (
            ridge * (w - start) ** 2).sum() / 2

    w = start
    for _ in range(20):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + ridge * (w - start)
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        size = next((s for s in 0.5 ** np.arange(12) if loss(w - s * step) < loss(w)), 0)
        if not size:
            break
        w = w - size * step
    return w


@dataclass
class Linear:
    """Logistic regression on standardised features, with calibration."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> Linear:
        """Penalised regression in which both classes weigh the same."""
        mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
        ones = np.hstack(((x - mean) / spread, np.ones((len(x), 1))))
        share = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
        w = _logistic(ones, y, share, np.full(ones.shape[1], penalty), np.zeros(ones.shape[1]))
        return cls(w[:-1] / spread, float(w[-1] - (w[:-1] * mean / spread).sum()))

    def logits(self, x: np.ndarray) -> np.ndarray:
        return self.slope * np.clip(x @ self.weights + self.bias, -30, 30) + self.shift

    def calibrated(self, x: np.ndarray, y: np.ndarray) -> Linear:
        """The same classifier with scores that match the labels' frequencies."""
        raw = self.logits(x)[:, None]
        w = _logistic(np.hstack((raw, np.ones_like(raw))), y, np.ones(len(y)), np.full(2, 0.1),
                      np.array([1.0, 0.0]))
        return Linear(self.weights, self.bias, float(w[0]), float(w[1]))


def sure_rows(rows: DataFrame, models: list[Linear], share: float, good: float,
              known: DataFrame | None = None) -> pd.DataFrame:
    """The rows that a view is surest about: ``share`` of all rows, of
    which ``good`` are of good quality, and those that tie with them. ``m0`` and
    ``m1`` hold the quality by each view, -1 where it isn't sure. Of more than
    ``UNLABELLED`` rows, those with the smallest ``draw`` are returned, and one of those
    that repeat a ``doc_id``. Rows that ``known`` names are left out; they are told apart by
    their scores alone, and features are fetched for the chosen rows only."""
    @F.pandas_udf("array<int>")
    def steps(words: pd.Series, page: pd.Series) -> pd.Series:
        both = [m.logits(np.stack(x)) for m, x in zip(models, (words, page))]
        return pd.Series(list(np.rint(100 * np.stack(both, axis=1)).astype(np.int32)), dtype=object)

    scored = rows.select("doc_id", "draw", steps("words", "page").alias("s"))
    scored = written(scored if known is None else scored.join(known, "doc_id", "left_anti"), "scored")
    # Logits are bounded, so there are few steps however many documents there are.
    counts = scored.select(F.posexplode("s").alias("view", "step")).groupBy("view", "step").count().toPandas()
    if counts.empty:
        return pd.DataFrame(columns=["doc_id", "words", "page", "m0", "m1"])
    marks = []
    for view in (0, 1):
        own = counts[counts["view"] == view].sort_values("step")
        step, upto = own["step"].to_numpy(), own["count"].cumsum().to_numpy()
        low = step[np.searchsorted(upto, share * (1 - good) * upto[-1])]
        high = step[np.searchsorted(upto, (1 - share * good) * upto[-1])]
        at = F.col("s")[view]
        marks.append(F.when(F.lit(bool(low >= high)), -1).when(at <= int(low), 0).when(at >= int(high), 1)
                     .otherwise(-1).alias(f"m{view}"))
    chosen = (scored.select("doc_id", "draw", *marks).where("m0 >= 0 or m1 >= 0")
              .orderBy("draw", "doc_id").limit(UNLABELLED).dropDuplicates(["doc_id"]))
    return (rows.select("doc_id", "words", "page").join(F.broadcast(chosen), "doc_id")
            .dropDuplicates(["doc_id"]).toPandas().sort_values(["draw", "doc_id"], ignore_index=True))


def co_train(views: list[np.ndarray], labels: np.ndarray, rows: DataFrame, known_ids: DataFrame,
             rounds: int = ROUNDS) -> list[Linear]:
    """A calibrated classifier for each of two views, from labelled documents and
    all ``rows`` that ``known_ids`` doesn't name. Every round lets the views name more of them."""
    aside = np.arange(len(labels)) % 5 == 0
    if len(set(labels[~aside].tolist())) < 2:
        aside[:] = False
    taught, known = [x[~aside] for x in views], labels[~aside]
    models = [Linear.fit(x, known) for x in taught]
    for n in range(1, rounds + 1):
        sure = sure_rows(rows, models, n * SURE, float(known.mean()), known_ids)
        for k, name in enumerate(("words", "page")):
            told = sure[sure[f"m{1 - k}"] >= 0]
            if len(told):
                models[k] = Linear.fit(np.vstack((taught[k], np.stack(told[name]))),
                                       np.concatenate((known, told[f"m{1 - k}"])))
    held = aside if aside.any() else ~aside
    return [m.calibrated(x[held], labels[held]) for m, x in zip(models, views)]


def _features(text: str, lang: str, source: str) -> tuple[Column, Column]:
    @F.pandas_udf("array<double>")
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([text_view(t or "") for t in texts], dtype=object)

    @F.pandas_udf("array<double>")
    def page(texts: pd.Series, langs: pd.Series, sources: pd.Series) -> pd.Series:
        return pd.Series([page_view(t or "", a, b) for t, a, b in zip(texts, langs, sources)],
                         dtype=object)

    return words(text), page(text, lang, source)


def quality_scores(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``doc_id``, ``score`` (chance of good quality), and the ``text_score`` and
    ``page_score`` of each view, for every row of ``docs``.

    ``docs`` has ``doc_id, text, lang, source`` and ``labels`` has ``doc_id,
    quality`` (0 or 1; other rows teach nothing). A null text counts as empty, a
    null language or source as a value of its own. Repeated rows get equal
    scores. Without labelled documents of both classes nothing can be
    learnt, and all scores are null. The labelled documents
    learnt from are drawn by a hash of their id, about ``LABELLED`` of them at most;
    every document without a label is scored in every round.
    """
    known = written(labels.where("quality in (0, 1)").groupBy("doc_id").agg(
        F.max("quality").alias("quality")), "labels")
    marked = known.count()
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("quality")), F.lit(1 << 30)) / (1 << 30)
    rows = docs.select("doc_id", "text", "lang", "source")
    words, page = _features("text", "lang", "source")
    # No join carries texts: the features of all documents are written first.
    features = written(rows.select(
        "doc_id", draw.alias("draw"), words.cast("array<float>").alias("words"),
        page.cast("array<float>").alias("page")), "features")
    drawn = F.col("draw") < LABELLED / max(marked, 1)
    sample = features.where(drawn).join(known, "doc_id").select("doc_id", "quality", "words", "page").toPandas()
    sample = sample.sort_values("doc_id", kind="stable")
    marks = sample["quality"].to_numpy()
    if not {0, 1} <= set(marks.tolist()):
        unknown = F.lit(None).cast("double")
        return rows.select("doc_id", *[unknown.alias(n) for n in ("score", "text_score", "page_score")])
    models = co_train([np.stack(sample["words"]), np.stack(sample["page"])], marks, features,
                      known.select("doc_id"), rounds)
    prior = float(np.log((marks == 1).sum() / (marks == 0).sum()))
    shared = docs.sparkSession.sparkContext.broadcast((models, prior))

    @F.pandas_udf("score double, text_score double, page_score double")
    def score(texts: pd.Series, langs: pd.Series, sources: pd.Series) -> pd.DataFrame:
        (by_text, by_page), base = shared.value
        texts = texts.fillna("")
        a = by_text.logits(np.stack([text_view(t) for t in texts]))
        b = by_page.logits(np.stack([page_view(*r) for r in zip(texts, langs, sources)]))
        return pd.DataFrame({name: 1 / (1 + np.exp(-np.clip(v, -30, 30))) for name, v in
                             (("score", a + b - base), ("text_score", a), ("page_score", b))})

    return rows.select("doc_id", score("text", "lang", "source").alias("s")).select("doc_id", "s.*")


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents."""
    return quality_scores(read(spark, folder, "documents"), read(spark, folder, "labels"))
