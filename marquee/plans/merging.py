"""Merging titles that were entered under several keys.

Titles with the same normalised name, type and start year are one work (see
``duplicate_title_candidates``).  The smallest key survives, and whatever refers to
the others refers to it from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import normalized_name
from marquee.operators.joins import split_hot_key_join
from marquee.sources.catalogue import table_path
from marquee.sources.releases import new_release

MERGED = ("title_basics", "title_akas", "title_principals", "title_episode", "title_ratings")


def merged_keys(basics: DataFrame) -> DataFrame:
    """Each key that gives way to another: tconst, survivor.

    Only names borne by several keys are joined with the titles again.
    """
    named = basics.where("title_type != 'tvEpisode' and start_year is not null and tconst is not null").select(
        "tconst", normalized_name("primary_title").alias("name"), "title_type", "start_year")
    work = ["name", "title_type", "start_year"]
    first = (named.groupBy(*work).agg(F.min("tconst").alias("survivor"), F.max("tconst").alias("last"))
             .where("survivor != last").drop("last"))
    return named.join(first, work).where("tconst != survivor").select("tconst", "survivor").distinct()


def _replaced(table: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``table`` with every merged value of ``key`` replaced; other rows, and the order of columns, stay."""
    joined = split_hot_key_join(table, keys.withColumnRenamed("tconst", key), key, how="left")
    return joined.withColumn(key, F.coalesce("survivor", key)).select(table.columns)


def _joint_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per key from distinct rows: votes added up, ratings weighted by them (null without votes)."""
    votes, low, high = F.sum("num_votes"), F.min("average_rating"), F.max("average_rating")
    mean = F.try_divide(F.sum(F.col("average_rating") * F.col("num_votes")), votes)
    return ratings.groupBy("tconst").agg(
        # Equal ratings stay exactly as they are.
        F.when(votes != 0, F.when(low == high, low).otherwise(mean)).alias("average_rating"), votes.alias("num_votes"))


def merge_titles(basics: DataFrame, akas: DataFrame, principals: DataFrame, episodes: DataFrame, ratings: DataFrame,
                 keys: DataFrame) -> dict[str, DataFrame]:
    """The five tables with the keys in ``keys`` (tconst, survivor) merged.

    A work keeps the title row of its surviving key and gets one joint rating.  Names,
    credits and episodes move to the surviving key and stay as they are otherwise, as do
    all rows that refer to absent titles.
    """
    joint = _joint_ratings(_replaced(ratings.distinct(), "tconst", keys))
    return {
        "title_basics": basics.join(keys, "tconst", "left_anti"),
        "title_akas": _replaced(akas, "title_id", keys),
        "title_principals": _replaced(principals, "tconst", keys),
        "title_episode": _replaced(_replaced(episodes, "tconst", keys), "parent_tconst", keys),
        "title_ratings": joint.withColumn("num_votes", F.col("num_votes").cast("int")),
    }


def _per_title(rows: DataFrame, key: str, name: str) -> DataFrame:
    """How many distinct ``rows`` each value of ``key`` has."""
    return rows.distinct().groupBy(F.col(key).alias("tconst")).agg(F.count("*").alias(name))


def merge_duplicate_titles(spark: SparkSession, tables: dict[str, DataFrame], home: str) -> DataFrame:
    """Write the ``MERGED`` tables with duplicate titles merged, and what became of each title.

    The tables and ``merged_keys`` become the current release of ``home`` together.
    Returns one row per surviving title: merged_keys (how many keys it had), people
    credited, different names, episodes, and its joint average_rating and num_votes.
    """
    with new_release(spark, home) as folder:
        path = table_path(folder, "merged_keys")
        merged_keys(tables["title_basics"]).write.parquet(path)
        keys = spark.read.parquet(path)
        for name, table in merge_titles(*[tables[t] for t in MERGED], keys).items():
            table.write.parquet(table_path(folder, name))
    basics, akas, principals, episodes = [spark.read.parquet(table_path(folder, t)) for t in MERGED[:4]]
    # From the rows before the merge: their votes may add up to more than the table's type holds.
    joint = _joint_ratings(_replaced(tables["title_ratings"].distinct(), "tconst", keys))
    counts = [
        keys.groupBy(F.col("survivor").alias("tconst")).agg((F.count("*") + 1).alias("merged_keys")),
        _per_title(principals.select("tconst", "nconst").where("nconst is not null"), "tconst", "people"),
        _per_title(akas.select("title_id", "title").where("title is not null"), "title_id", "names"),
        _per_title(episodes, "parent_tconst", "episodes"), joint]
    report = basics.select("tconst").distinct()
    for count in counts:
        report = report.join(count, "tconst", "left")
    return report.select("tconst", F.coalesce("merged_keys", F.lit(1)).cast("long").alias("merged_keys"),
                         *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("people", "names", "episodes")],
                         "average_rating", F.col("num_votes").cast("long").alias("num_votes"))
