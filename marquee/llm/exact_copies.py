"""Exact duplicates found through recipes of content-defined chunks.

A text is cut where its own content says so (at the first line or sentence
end after 256 characters), so equal passages give equal chunks.  Each chunk
gets a 64-bit identifier; a pass over all distinct chunks verifies that no two
different chunks share one, and any that do are named by their full digest
instead.  Two texts are equal when their ordered lists of identifiers are.
After the first scan only identifiers move between machines, never texts.

Built from SQL functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import keep_rows, lower_ascii, read_table, row_key, stored

# A chunk: at least 256 characters up to a line or sentence end, at most 4,096;
# or what is left of the text.
CHUNK = r"(?s).{256,4096}?[\n.!?]|.{1,4096}"


def _recipes(docs: DataFrame) -> DataFrame:
    """(doc_id, __key, text_sha256, recipe): each text as its ordered verified chunk identifiers."""
    text = lower_ascii(F.col("text"))
    chunks = F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))
    cut = stored(docs.select(
        "doc_id", row_key(F.col("doc_id"), F.col("text")).alias("__key"), F.sha2(text, 256).alias("text_sha256"),
        F.transform(chunks, lambda c: F.struct(F.xxhash64(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest")))
        .alias("chunks")), "chunk-recipes")
    # Identifiers that two different chunks share: about n * n / 2**65 of n chunks, so none
    # is expected below some billion chunks and the list stays small far beyond that.
    shared = [r["id"] for r in cut.select(F.explode("chunks").alias("c")).groupBy(F.col("c.id").alias("id"))
              .agg(F.min("c.digest").alias("low"), F.max("c.digest").alias("high"))
              .where("low != high").select("id").collect()]
    recipe = F.transform("chunks", lambda c: c["id"])
    if shared:
        recipe = F.transform("chunks", lambda c: F.when(c["id"].isin(shared), F.hex(c["digest"]))
                             .otherwise(c["id"].cast("string")))
    return cut.select("doc_id", "__key", "text_sha256", recipe.alias("recipe"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the document that stands for its text.

    Texts are equal when they are identical after lower-casing A-Z; a null text
    counts as empty.  Of equal texts the row with the largest ``doc_id`` is kept;
    of wholly repeated rows, one.  A null ``doc_id`` is kept only when all of its
    group are null.  Returns doc_id, keep_id, group_size, kept, text_sha256 and
    __key (see ``row_key``); other columns of ``docs`` are ignored.
    """
    recipes = _recipes(docs)
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # Repeated rows are counted, not carried, and unfolded again at the end.
    rows = (recipes.groupBy("recipe", "doc_id", "text_sha256")
            .agg(F.count("*").alias("times"), F.max("__key").alias("__key")))
    return (rows.join(groups, "recipe")
            .select("doc_id", "keep_id", "group_size", "text_sha256", "__key",
                    F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("copy"))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                    "text_sha256", "__key"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per distinct text, all columns kept."""
    return keep_rows(docs, exact_copies(docs).where("kept"))


def run_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that is kept for its text."""
    return exact_copies(read_table(spark, root, "documents")).drop("__key")
