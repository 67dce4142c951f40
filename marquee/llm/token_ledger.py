"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes (documents added, removed, or counted anew) is reduced to one
signed row per group and committed under the batch's name.  Totals are the sum of
all committed batches, so no earlier batch is read again document by document.
A batch name is committed once: a retry after a failure, or a second delivery,
changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import read_table
from marquee.session import new_run_dir
from marquee.sources.files import child_names, is_complete, rename

GROUP = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"
# Tokenizer versions as patterns of one token: words between white space; and
# runs of letters, runs of digits and single signs.
TOKENIZERS = {"words-1": r"[^\x20\x09-\x0D]+", "pieces-1": r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]"}


def count_tokens(docs: DataFrame, tokenizers: Mapping[str, str] = TOKENIZERS) -> DataFrame:
    """(source, lang, tokenizer, tokens) of every row of ``docs`` under each version; a null text has 0."""
    text = F.coalesce(docs["text"], F.lit(""))
    counts = F.array(*[F.struct(F.lit(name).alias("tokenizer"), F.regexp_count(text, F.lit(pattern)).cast("long").alias("tokens"))
                       for name, pattern in tokenizers.items()])
    return docs.select("source", "lang", F.explode(counts).alias("c")).select("source", "lang", "c.tokenizer", "c.tokens")


def changes(counts: DataFrame, sign: int = 1, tokens: Column | None = None) -> DataFrame:
    """Signed changes of ``counts``: 1 adds documents, -1 removes them, 0 changes only
    their token count, by ``tokens`` (new minus old)."""
    by = F.col("tokens") * sign if tokens is None else tokens
    return counts.select(*GROUP, F.lit(sign).cast("long").alias("documents"), by.cast("long").alias("tokens"))


def commit(ledger: str, batch: str, signed: DataFrame) -> bool:
    """Add a batch of signed changes to the ledger folder; False if that batch is in it already.

    The sums are written aside and renamed into place in one step, so a reader sees
    all of a batch or none.  Of two writers of one batch, one wins.
    """
    spark, final = signed.sparkSession, f"{ledger}/batches/{batch}"
    if is_complete(spark, final):
        return False
    attempt = f"{ledger}/attempts/{batch}-{uuid.uuid4().hex}"
    (signed.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
     .coalesce(1).write.parquet(attempt))
    # A rename onto an existing folder moves the attempt inside it, where readers do not look.
    return rename(spark, attempt, final) and is_complete(spark, final)


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version over all committed batches.

    Null sources and languages are groups of their own; groups whose documents
    were all removed are left out.
    """
    paths = [f"{ledger}/batches/{name}/part-*" for name in child_names(spark, f"{ledger}/batches")]
    rows = spark.read.schema(TOTALS).parquet(*paths) if paths else spark.createDataFrame([], TOTALS)
    return (rows.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0 or tokens != 0"))


def run_token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Token totals of all documents.

    Provisional counts from the stored text length (four characters a token) are
    committed first, as a catalogue would show them at once; counting the texts
    then revises them.
    """
    docs, ledger = read_table(spark, root, "documents"), new_run_dir(spark, "token-ledger")
    guess = F.coalesce(F.floor(docs["n_chars"] / 4), F.lit(0)).cast("long")
    names = F.explode(F.array(*map(F.lit, TOKENIZERS)))
    provisional = docs.select("source", "lang", names.alias("tokenizer"), guess.alias("tokens"))
    commit(ledger, "provisional", changes(provisional))
    measured = changes(count_tokens(docs), 0, F.col("tokens"))
    commit(ledger, "measured", measured.unionByName(changes(provisional, 0, -F.col("tokens"))))
    return totals(spark, ledger)
