"""One nested document per title, for search indexes and title pages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import distinct_list_items, null_if_marker
from marquee.operators.joins import hot_list, split_hot_key_join

NAMES = "array<struct<region:string,title:string>>"
CREDITS = "array<struct<ordering:int,nconst:string,primary_name:string,category:string,characters:string>>"

DOCUMENT_TABLES = ("title_basics", "title_ratings", "title_episode", "title_akas", "title_principals", "name_basics")


def _cleaned(df: DataFrame, *columns: str) -> DataFrame:
    """``columns`` with the null marker read as null."""
    return df.select(*[null_if_marker(c).alias(c) if isinstance(df.schema[c].dataType, T.StringType) else F.col(c) for c in columns])


def _single(df: DataFrame, *columns: str) -> DataFrame:
    """One row per title: repeated rows count once, of different ones the smallest."""
    one = _cleaned(df, "tconst", *columns).groupBy("tconst").agg(F.min(F.struct(*columns)).alias("one"))
    return one.select("tconst", "one.*")


def title_documents(basics: DataFrame, ratings: DataFrame, episodes: DataFrame, akas: DataFrame, principals: DataFrame,
                    names: DataFrame, busy: Sequence[str] | None = None) -> DataFrame:
    """One row per title with its rating, place in a series, localised names and credits.

    ``genres`` holds each single genre once, in stored order; ``names`` the distinct
    (region, title) pairs and ``credits`` the distinct credits with the person's name, if
    known, both sorted with null first.  What is missing is null, or an empty list.  The
    null marker is read as null everywhere; nothing else about a text changes.  Repeated
    rows change nothing.

    A list is gathered per title and no longer than the document that needs it; the few
    people with a large share of all credits get their names by broadcast.  ``busy`` may
    hold their keys; by default they are looked for in ``principals``.  Named credits travel
    to their title as plain rows, as lists of one or two of them would be larger.
    """
    titles = (basics.select("tconst", "title_type", "primary_title", "start_year", "genres").distinct()
              .select(*[null_if_marker(c).alias(c) for c in ("tconst", "title_type", "primary_title")], "start_year",
                      distinct_list_items("genres").alias("genres")))
    localised = (_cleaned(akas, "title_id", "region", "title").groupBy(F.col("title_id").alias("tconst"))
                 .agg(F.sort_array(F.collect_set(F.struct("region", "title"))).alias("names")))
    credits = _cleaned(principals, "tconst", "ordering", "nconst", "category", "characters")
    people = _cleaned(names, "nconst", "primary_name").groupBy("nconst").agg(F.min("primary_name").alias("primary_name"))
    credited = (split_hot_key_join(credits, people, "nconst", how="left", hot=busy).repartition("tconst").groupBy("tconst")
                .agg(F.sort_array(F.collect_set(F.struct("ordering", "nconst", "primary_name", "category", "characters"))).alias("credits")))
    joined = titles
    for part in (_single(ratings, "average_rating", "num_votes"),
                 _single(episodes, "parent_tconst", "season_number", "episode_number"), localised, credited):
        joined = joined.join(part, "tconst", "left")
    return joined.select(
        "tconst", "title_type", "primary_title", "start_year", "genres", "average_rating", "num_votes", "parent_tconst",
        "season_number", "episode_number", F.coalesce("names", F.array().cast(NAMES)).alias("names"),
        F.coalesce("credits", F.array().cast(CREDITS)).alias("credits"))


def sync_title_documents(spark: SparkSession, old: Mapping[str, DataFrame], new: Mapping[str, DataFrame], out: str) -> DataFrame:
    """(tconst, change) of every title whose document differs between two deliveries of the tables.

    ``out``, a new folder, gets what a search index needs to follow: the new documents in
    ``change=added`` and ``change=changed``, and in ``change=removed`` rows with the key
    alone.  Documents are compared whole, lists included; null equals null.
    """
    busy = hot_list(new["title_principals"], "nconst")

    def whole(tables: Mapping[str, DataFrame], side: str) -> DataFrame:
        documents = title_documents(*[tables[name] for name in DOCUMENT_TABLES], busy=busy).where(F.col("tconst").isNotNull())
        return documents.select("tconst", F.struct(*[c for c in documents.columns if c != "tconst"]).alias(side))

    differ = whole(old, "old").join(whole(new, "new"), "tconst", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differ.select("tconst", change.alias("change"), "new.*").write.partitionBy("change").parquet(out)
    return spark.read.schema("tconst string, change string").parquet(out)


def _text(column: str) -> str:
    return f"nullif({column}, '\\N')"


TITLE_DOCUMENTS_SQL = f"""
WITH n AS (SELECT DISTINCT title_id AS tconst, {_text('region')} AS region, {_text('title')} AS title FROM title_akas),
c AS (SELECT DISTINCT p.tconst, p.ordering, {_text('p.nconst')} AS nconst, {_text('n.primary_name')} AS primary_name,
        {_text('p.category')} AS category, {_text('p.characters')} AS characters
      FROM title_principals p LEFT JOIN (SELECT DISTINCT nconst, primary_name FROM name_basics) n ON p.nconst = n.nconst),
names AS (SELECT tconst, list({{'region': region, 'title': title}} ORDER BY region NULLS FIRST, title NULLS FIRST) AS names
          FROM n GROUP BY tconst),
credits AS (SELECT tconst, list({{'ordering': ordering, 'nconst': nconst, 'primary_name': primary_name, 'category': category,
              'characters': characters}} ORDER BY ordering NULLS FIRST, nconst NULLS FIRST, primary_name NULLS FIRST,
              category NULLS FIRST, characters NULLS FIRST) AS credits FROM c GROUP BY tconst)
SELECT b.tconst, {_text('title_type')} AS title_type, {_text('primary_title')} AS primary_title, start_year,
  CASE WHEN genres IS NULL OR genres IN ('\\N', 'null') THEN []
       ELSE list_filter(string_split(genres, ','), lambda g, i: list_position(string_split(genres, ','), g) = i) END AS genres,
  average_rating, num_votes, {_text('parent_tconst')} AS parent_tconst, season_number, episode_number,
  coalesce(names, []) AS names, coalesce(credits, []) AS credits
FROM (SELECT DISTINCT * FROM title_basics) b LEFT JOIN (SELECT DISTINCT * FROM title_ratings) r ON b.tconst = r.tconst
LEFT JOIN (SELECT DISTINCT * FROM title_episode) e ON b.tconst = e.tconst
LEFT JOIN names ON b.tconst = names.tconst LEFT JOIN credits ON b.tconst = credits.tconst
"""
