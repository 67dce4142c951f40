"""Mixing sources to target weights.

Every document gets a random key from a hash of its identifier and text, so a
source's documents have a fixed random order that any rerun repeats.  A source
is taken whole as often as its target allows, and the rest from the start of
that order up to the exact budget.  The cut is found with prefix sums: over
equal ranges of the key first, then inside the one range that holds it.  The
documents are never sorted or moved as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.common import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
KEY_RANGES = 65_536
# Up to this many sources, what concerns each of them is sent to all tasks.
FEW_SOURCES = 10_000


def _size(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def _key(docs: DataFrame) -> Column:
    """A random non-negative 63-bit key per row."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), docs["doc_id"], docs["text"]), 1)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, max_repeats: float) -> DataFrame:
    """Add ``target`` to (source, source_size): the words each source should give.

    Sources in code-point order, null last, take the ``weights`` in turn and share
    ``total_share`` times all words.  No target exceeds ``max_repeats`` times its
    source; what that cuts off goes to the others by weight.  With sources sorted
    by the level at which they reach their limit, the common level is a prefix sum.
    """
    everything = Window.partitionBy()
    by_limit = Window.orderBy("limit_level", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1))
                .withColumn("most", max_repeats * F.col("source_size"))
                .withColumn("limit_level", F.col("most") / F.col("weight")))
    left = total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighted.withColumn("level", left / open_weight)
    common = F.min(F.when(F.col("level") <= F.col("limit_level"), F.struct("limit_level", "level"))).over(everything)
    return levels.select("source", "source_size", F.least(
        "most", F.coalesce(common["level"] * F.col("weight"), F.col("most"))).alias("target"))


def _per_source(rows: DataFrame, sources: int) -> DataFrame:
    """``rows``, one per source, to be joined with documents: these stay in place unless there are very many sources."""
    return F.broadcast(rows) if sources <= FEW_SOURCES else rows


def _cuts(sized: DataFrame, weights, total_share: float, max_repeats: float) -> DataFrame:
    """Per source: target, whole passes, and the key, words and rows at which the last pass stops."""
    spark_range = F.floor(F.col("key") / F.lit(2.0 ** 63 / KEY_RANGES))
    ranges = stored(sized.groupBy("source", spark_range.alias("part")).agg(F.sum("size").alias("words")), "mix-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, total_share, max_repeats)
    plan = (targets.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
            .withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")))
    plan = stored(plan.withColumnRenamed("source", "of"), "mix-targets")
    sources = plan.count()
    same = F.col("source").eqNullSafe(F.col("of"))
    in_order = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    at = (ranges.withColumn("upto", F.sum("words").over(in_order)).join(plan.select("of", "rest"), same)
          .where("upto - words < rest and rest <= upto")
          .select("of", "part", (F.col("rest") - F.col("upto") + F.col("words")).alias("wanted")))
    keys = (sized.withColumn("part_of", spark_range).join(_per_source(at, sources), same & (F.col("part_of") == F.col("part")))
            .groupBy("of", "key", "wanted").agg(F.sum("size").alias("words"), F.count("*").alias("rows")))
    by_key = Window.partitionBy("of").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    cut = (keys.withColumn("upto", F.sum("words").over(by_key)).where("upto - words < wanted and wanted <= upto")
           .select(F.col("of").alias("cut_of"), F.col("key").alias("cut_key"),
                   F.floor((F.col("wanted") - F.col("upto") + F.col("words")) / F.col("rows")).alias("cut_words")))
    return _per_source(stored(plan.join(cut, F.col("of").eqNullSafe(F.col("cut_of")), "left").drop("cut_of"), "mix-cuts"), sources)


def _taken() -> Column:
    last = (F.when(F.col("key") < F.col("cut_key"), F.col("size"))
            .when(F.col("key") == F.col("cut_key"), F.least("cut_words", "size")).otherwise(0))
    return (F.col("passes") * F.col("size") + last).cast("long")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), total_share: float = 1.5,
                max_repeats: float = 2.0) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    A document's size is its number of words between white space (null text: 0).
    One row per row of ``docs`` (doc_id, text, source): doc_id, size, source_size,
    target (see ``source_targets``) and taken.  A source's taken words equal its
    rounded target; the document at the cut gives only its first words.  Rows that
    repeat one identifier and text share the cut evenly.
    """
    sized = stored(docs.select("doc_id", "source", _key(docs).alias("key"), _size(docs["text"]).alias("size")), "mix-sizes")
    cuts = _cuts(sized, weights, total_share, max_repeats)
    return (sized.join(cuts, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target", _taken().alias("taken")))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), total_share: float = 1.5,
                    max_repeats: float = 2.0) -> DataFrame:
    """The mix itself: each document once per pass that takes it, whole.

    Adds ``epoch`` (1 for the first pass) and ``take_words``, the words of that
    copy inside the budget: all of them but for the document at the cut.  If the
    documents have a column of that name, it stays and the new one's name ends in
    ``_``.  A document without words is passed through once.
    """
    names = docs.columns
    epoch, take_words = (name + "_" * next(i for i in range(len(names) + 1) if name + "_" * i not in names) for name in ("epoch", "take_words"))
    keyed = docs.select(F.struct(*[docs[c] for c in names]).alias("doc"), docs["source"].alias("source"),
                        _key(docs).alias("key"), _size(docs["text"]).alias("size"))
    cuts = _cuts(stored(keyed.select("source", "key", "size"), "mix-sizes"), weights, total_share, max_repeats)
    epochs = F.greatest(F.ceil(F.col("taken") / F.greatest("size", F.lit(1))), (F.col("size") == 0).cast("long"))
    return (keyed.join(cuts, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("taken", _taken()).where("taken > 0 or size = 0")
            .withColumn("pass", F.explode(F.sequence(F.lit(1), epochs.cast("int"))))
            .select("doc.*", F.col("pass").alias(epoch),
                    F.least("size", F.col("taken") - (F.col("pass") - 1) * F.col("size")).alias(take_words)))


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document when sources weigh 5, 2, 1 in turn."""
    return mix_sources(read_table(spark, root, "documents"))
