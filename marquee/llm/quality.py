"""A quality score for documents from their statistics.

Random Fourier features approximate a Gaussian kernel over a dozen statistics of
a text.  Ridge regression on them is fitted from normal equations that each
partition sums on its own, and an isotonic step turns scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import read_table, stored

FEATURES = 256
# Labelled documents a model learns from: at most this many, chosen by a hash of their identifier.
TRAIN_ROWS = 40_000
FIT_PARTS = 16

_LOWER, _UPPER, _DIGIT = bytes(range(97, 123)), bytes(range(65, 91)), bytes(range(48, 58))
_SIGNS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,'-")


def text_statistics(text: str | None) -> np.ndarray:
    """Statistics of a whole text that its language hardly changes; zeros for an empty or null one."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return np.zeros(12)
    n, count = len(raw), len(words)

    def share(chars: bytes) -> float:
        return (n - len(raw.translate(None, chars))) / n

    tops = Counter(words).most_common(1)[0][1]
    lines = raw.split(b"\n")
    return np.array([
        np.log1p(count), np.log1p(n / count), share(_UPPER), share(_LOWER), share(_DIGIT), share(_SIGNS), share(b".,"),
        len(set(words)) / count, tops / count, len(set(lines)) / len(lines), np.log1p(count / len(lines)),
        np.mean([a == b for a, b in zip(words, words[1:])]) if count > 1 else 0.0])


def _statistics(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        frame["stats"] = [text_statistics(text) for text in frame.pop("text")]
        yield frame


@dataclass(frozen=True)
class QualityModel:
    """A fitted score: standardised statistics, random features, ridge weights, isotonic steps."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    steps_at: np.ndarray
    steps: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = (stats - self.mean) / self.scale
        return np.c_[np.cos(scaled @ self.waves + self.shift) * np.sqrt(2 / len(self.shift)), np.ones(len(stats))]

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability of a good text, between 0 and 1."""
        return np.interp(self.features(stats) @ self.weights, self.steps_at, self.steps)


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing steps closest to ``y`` over ``x`` (pool adjacent violators)."""
    levels: list[list[float]] = []  # mean, weight, first x, last x
    for value, target in sorted(zip(x.tolist(), y.tolist())):
        levels.append([target, 1.0, value, value])
        while len(levels) > 1 and levels[-2][0] >= levels[-1][0]:
            mean, weight, _, last = levels.pop()
            before = levels[-1]
            before[0] = (before[0] * before[1] + mean * weight) / (before[1] + weight)
            before[1], before[3] = before[1] + weight, last
    return np.array([x for lv in levels for x in lv[2:]]), np.array([lv[0] for lv in levels for _ in (0, 1)])


def fit_quality(labelled: DataFrame, bandwidth: float = 3.0, ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Fit on ``labelled`` (doc_id, text, label): label 1 marks a good text, 0 a bad one.

    A fifth of the rows, by a hash of their identifier, calibrates; the others fit
    the weights.  Without any rows every text scores 0.5.
    """
    rows = stored(labelled.select("doc_id", "text", F.col("label").cast("double").alias("label"))
                  .mapInPandas(_statistics, "doc_id long, label double, stats array<double>"), "quality-rows")
    dims = len(text_statistics(None))
    summary = rows.select(*[f(F.col("stats")[i]) for i in range(dims) for f in (F.avg, F.stddev_pop)]).first()
    moments = np.array([x or 0.0 for x in summary]).reshape(dims, 2)
    random = np.random.default_rng(seed)
    model = QualityModel(moments[:, 0], np.maximum(moments[:, 1], 1e-6), random.normal(size=(dims, FEATURES)) / bandwidth,
                         random.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    width, calibrates = FEATURES + 1, F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0

    def equations(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width + 1))
        for frame in frames:
            if len(frame):
                x = model.features(np.stack(frame["stats"]))
                total += x.T @ np.c_[x, frame["label"]]
        yield pd.DataFrame({"total": [total.tobytes()]})

    sums = (rows.where(~calibrates).select("stats", "label").coalesce(FIT_PARTS)
            .mapInPandas(equations, "total binary").toPandas()["total"])
    total = sum((np.frombuffer(t).reshape(width, width + 1) for t in sums), np.zeros((width, width + 1)))
    weights = np.linalg.solve(total[:, :width] + ridge * np.eye(width), total[:, width])
    held = rows.where(calibrates).select("stats", "label").toPandas()
    if not len(held):
        return model
    at, steps = isotonic(model.features(np.stack(held["stats"])) @ weights, held["label"].to_numpy())
    return QualityModel(model.mean, model.scale, model.waves, model.shift, weights, at, steps)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every row of ``docs`` (doc_id, text); null and empty texts are scored as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _statistics(frames):
            if len(frame):
                yield pd.DataFrame({"doc_id": frame["doc_id"], "score": sent.value.score(np.stack(frame["stats"]))})

    # As text, identifiers keep their value beside missing ones.
    scored = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(score, "doc_id string, score double")
    return scored.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "score")


def labelled_documents(docs: DataFrame, labels: DataFrame, most: int = TRAIN_ROWS) -> DataFrame:
    """``docs`` with their labels: at most ``most`` of them, picked by a hash of doc_id.

    Of several labels for one document the highest counts.  The picked labels are bounded
    by ``most`` and so joined by broadcast.
    """
    picked = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64(F.lit("train"), "doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out fifth."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read_table(spark, root, "documents")
    labels = (read_table(spark, root, "labels").where(~held_out).where("quality is not null")
              .select("doc_id", F.col("quality").alias("label")))
    scored = score_quality(docs, fit_quality(labelled_documents(docs, labels)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
