"""From raw documents to a training mix.

Each stage takes what the one before kept and drops or repeats whole documents:
toxic texts, exact copies, near copies and texts that quote a benchmark go; then
sources are mixed to their target weights.  ``run`` writes every stage's result to
the cluster's shared folder and reads it back, so a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm.common import read_table, stored
from marquee.llm.decontamination import drop_contaminated
from marquee.llm.exact_copies import drop_exact_copies
from marquee.llm.mixing import mixed_documents
from marquee.llm.near_copies import drop_near_copies
from marquee.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from the ``labels`` table finds harmless."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per text."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per class of near copies."""
    return drop_near_copies(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no phrase with the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents once per epoch that takes them, with ``epoch`` and ``take_words``."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("benchmark passages", remove_benchmark_passages),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
