"""Toxicity as a severity grade.

A cumulative-link (proportional odds) model: one set of weights over sparse text
features and one ordered threshold per grade, so that P(grade >= k) is a logistic
function of the weighted features minus threshold k.  Features are words and the
first letters of words, which also catch abusive words in unseen forms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import letter_words, read_table, stored
from marquee.llm.quality import labelled_documents

PREFIXES = (4, 5, 6)
# Texts count as toxic from this chance of a grade above 0.
TOXIC_AT = 0.5


def text_features(text: str | None) -> set[str]:
    """The distinct words of a whole text, and their first 4, 5 and 6 letters followed by ``*``."""
    words = {w.decode("utf-8", "replace") for w in letter_words(text)}
    return words.union(*({w[:n] + "*" for w in words if len(w) >= n} for n in PREFIXES))


def family(text: str | None) -> int:
    """A number that copies of a text share, mostly also if some words differ: the least hash of three words in a row."""
    words = letter_words(text)
    return min(crc32(b" ".join(words[i:i + 3])) for i in range(max(1, len(words) - 2)))


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[str, float]
    thresholds: np.ndarray

    def at_least(self, text: str | None) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ...; their sum is the expected grade."""
        found = [self.weights[f] for f in text_features(text) & self.weights.keys()]
        total = sum(found) / np.sqrt(max(1, len(found)))
        return 1 / (1 + np.exp(self.thresholds - total))


def fit_thresholds(present: np.ndarray, grades: np.ndarray, levels: int, penalty: float = 1e-6,
                   rounds: int = 1500, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that make ``grades`` likeliest (Adam on the log-likelihood).

    ``present`` holds (row, feature) pairs; a row's features share its score as one over
    the root of their number, so that a single bad word still counts in a short text.
    Thresholds are a first one and positive gaps.
    """
    rows, columns = present
    value = 1 / np.sqrt(np.bincount(rows, minlength=len(grades)))[rows]
    width = int(columns.max(initial=-1)) + 1
    place = np.r_[np.full(width, 0.0), 2.0, np.full(levels - 1, 0.5)]
    first, second = np.zeros_like(place), np.zeros_like(place)
    index = np.arange(len(grades))
    for step in range(1, rounds + 1):
        gaps = np.exp(place[width + 1:])
        thresholds = place[width] + np.r_[0.0, np.cumsum(gaps)]
        score = np.bincount(rows, value * place[columns], len(grades))
        upper = np.c_[np.ones(len(grades)), 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -40, 40))), np.zeros(len(grades))]
        chance = np.maximum(upper[index, grades] - upper[index, grades + 1], 1e-9)
        slope = upper * (1 - upper)
        by_score = (slope[index, grades] - slope[index, grades + 1]) / chance
        by_threshold = np.zeros((len(grades), levels + 2))
        by_threshold[index, grades] -= slope[index, grades] / chance
        by_threshold[index, grades + 1] += slope[index, grades + 1] / chance
        to_threshold = by_threshold[:, 1:-1].mean(axis=0)
        gradient = np.r_[np.bincount(columns, value * by_score[rows], width) / len(grades) - penalty * place[:width],
                         to_threshold.sum(), np.cumsum(to_threshold[::-1])[::-1][1:] * gaps]
        first = 0.9 * first + 0.1 * gradient
        second = 0.95 * second + 0.05 * gradient ** 2
        place = place + rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.95 ** step)) + 1e-8)
    return place[:width], place[width] + np.r_[0.0, np.cumsum(np.exp(place[width + 1:]))]


def fit_severity(graded: DataFrame, least_texts: int = 5, least_lift: float = 20.0) -> SeverityModel:
    """Fit on ``graded`` (doc_id, text, label): label 0 is harmless, higher grades are worse.

    Candidate features occur in ``least_texts`` texts above grade 0.  Those kept are ``least_lift`` times as frequent there as in
    harmless texts.  Copies of a text count once here (``family``), so that its rare words
    do not pass for signs of toxicity.
    With fewer than ``least_texts`` such texts nothing is found toxic.

    Labels that only tell harmless (0) from harmful (1) are graded further: a harmful
    text with more of the kept features than the median harmful text gets grade 2.
    """
    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"family": [family(text) for text in frame["text"]], "feature": [list(text_features(text)) for text in frame["text"]]})

    graded = stored(graded.where("label is not null").select("text", F.col("label").cast("int").alias("label")), "graded-texts")
    often = [r["feature"] for r in graded.where("label > 0").select("text").mapInPandas(features, "family long, feature array<string>")
             .select("family", F.explode("feature").alias("feature")).distinct().groupBy("feature").count().where(F.col("count") >= least_texts)
             .orderBy("feature").collect()]
    if not often:
        return SeverityModel({}, np.array([40.0]))
    sent = graded.sparkSession.sparkContext.broadcast({f: i for i, f in enumerate(often)})

    def lookup(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = sent.value
        for frame in frames:
            yield pd.DataFrame({"label": frame["label"], "family": [family(text) for text in frame["text"]], "found": [
                np.array([number[f] for f in text_features(text) & number.keys()], np.int32).tobytes() for text in frame["text"]]})

    rows = stored(graded.mapInPandas(lookup, "label int, family long, found binary"), "graded-features")
    harmful = F.col("label") > 0
    texts = rows.select("family", harmful.alias("bad")).distinct().groupBy().agg(F.count_if("bad"), F.count_if(~F.col("bad"))).first()
    width = len(often)

    def tally(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Families with each feature, harmless and harmful ones apart; a family's texts follow each other."""
        families, latest = np.zeros((2, width), np.int64), np.full((2, width), -1, np.int64)
        for frame in frames:
            for label, its_family, found in zip(frame["label"], frame["family"], frame["found"]):
                bad, features = int(label > 0), np.frombuffer(found, np.int32)
                new = features[latest[bad, features] != its_family]
                latest[bad, new] = its_family
                families[bad, new] += 1
        used = np.flatnonzero(families.any(axis=0))
        yield pd.DataFrame({"feature": used, "bad": families[1, used], "good": families[0, used]})

    counts = (rows.repartition("family").sortWithinPartitions("family").mapInPandas(tally, "feature long, bad long, good long")
              .groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas())
    lift = (counts["bad"] / max(1, texts[0])) / ((counts["good"] + 0.5) / max(1, texts[1]))
    kept = np.sort(counts["feature"][(lift >= least_lift) & (counts["bad"] >= least_texts)].to_numpy(np.int64))

    def narrow(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [np.flatnonzero(np.isin(kept, np.frombuffer(f, np.int32))).astype(np.int32).tobytes() for f in frame["found"]]
            yield pd.DataFrame({"label": frame["label"], "found": found})

    marked = rows.mapInPandas(narrow, "label int, found binary").toPandas()
    grades = marked["label"].to_numpy(np.int64).copy()
    found = [np.frombuffer(f, np.int32) for f in marked["found"]]
    row, column = np.repeat(np.arange(len(found)), [len(f) for f in found]), np.concatenate(found)
    if grades.max() == 1:
        marks = np.bincount(row, minlength=len(grades))
        grades[(grades == 1) & (marks > np.median(marks[grades == 1]))] = 2
    weights, thresholds = fit_thresholds((row, column), grades, int(grades.max()))
    return SeverityModel({often[k]: float(w) for k, w in zip(kept, weights)}, thresholds)


def grade_texts(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``__severity`` (expected grade) and ``__toxic`` (P(grade >= 1) of ``TOXIC_AT`` or more) to ``docs``.

    Null and empty texts have no features and are harmless.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    at = [name.lower() for name in docs.columns].index("text")

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = [sent.value.at_least(text.as_py()) for text in batch.column(at)]
            # All given columns pass as they are.
            yield pa.record_batch([*batch.columns, pa.array([float(c.sum()) for c in chances], pa.float64()),
                                   pa.array([bool(c[0] >= TOXIC_AT) for c in chances], pa.bool_())],
                                  [*batch.schema.names, "__severity", "__toxic"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(grade, f"{fields}, __severity double, __toxic boolean")


def toxic_labels(labels: DataFrame) -> DataFrame:
    return labels.where("toxic is not null").select("doc_id", F.col("toxic").alias("label"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that a model fitted on ``labels`` finds toxic."""
    model = fit_severity(labelled_documents(docs, toxic_labels(labels)))
    return grade_texts(docs, model).where("not __toxic").select(docs.columns)


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of every document, and whether it counts as toxic."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_severity(labelled_documents(docs, toxic_labels(read_table(spark, root, "labels"))))
    return grade_texts(docs, model).select("doc_id", F.col("__severity").alias("severity"), F.col("__toxic").alias("toxic"))
