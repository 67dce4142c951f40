"""Filling gaps in the catalogue from what is known about the people involved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import distinct_list_items
from marquee.operators.best import best_per_key
from marquee.operators.joins import hot_list, split_hot_key_join


def main_genres(credits: DataFrame, titles: DataFrame) -> DataFrame:
    """(nconst, genre): the genre of most of a person's titles, the smallest name among equals.

    ``credits`` holds distinct (tconst, nconst), ``titles`` one row per title with its list of ``genres``.
    """
    made = credits.join(titles.where(F.size("genres") > 0), "tconst").select("nconst", F.explode("genres").alias("genre"))
    counted = made.groupBy("nconst", "genre").agg(F.count("*").alias("titles"))
    return best_per_key(counted, ["nconst"], [("titles", "desc"), ("genre", "asc")], ["genre"])


def suggest_missing_genres(basics: DataFrame, principals: DataFrame) -> DataFrame:
    """For every title without known genres, the main genre of most people credited on it.

    ``people`` share the suggested genre, out of ``voters`` who have a main genre.  Each
    person counts once per title.  Without voters the genre is null and both are 0.
    """
    titles = basics.groupBy("tconst").agg(F.array_distinct(F.flatten(F.collect_set(distinct_list_items("genres")))).alias("genres"))
    credits = principals.where(F.col("nconst").isNotNull()).select("tconst", "nconst").distinct()
    unknown = titles.where(F.size("genres") == 0).select("tconst")
    votes = split_hot_key_join(credits.join(unknown, "tconst"), main_genres(credits, titles), "nconst", hot=hot_list(principals, "nconst"))
    counted = votes.groupBy("tconst", "genre").agg(F.count("*").alias("people"))
    chosen = counted.groupBy("tconst").agg(F.min(F.struct(-F.col("people"), "genre")).alias("best"), F.max("people").alias("people"),
                                           F.sum("people").alias("voters"))
    return unknown.join(chosen, "tconst", "left").select(
        "tconst", "best.genre", F.coalesce("people", F.lit(0)).alias("people"), F.coalesce("voters", F.lit(0)).alias("voters"))


SUGGEST_MISSING_GENRES_SQL = """
WITH t AS (SELECT DISTINCT tconst, CASE WHEN genres NOT IN ('\\N', 'null') THEN genres END AS genres FROM title_basics),
c AS (SELECT DISTINCT tconst, nconst FROM title_principals WHERE nconst IS NOT NULL),
g AS (SELECT DISTINCT tconst, unnest(string_split(genres, ',')) AS genre FROM t WHERE genres IS NOT NULL),
m AS (SELECT nconst, genre FROM c JOIN g USING (tconst) GROUP BY nconst, genre
      QUALIFY row_number() OVER (PARTITION BY nconst ORDER BY count(*) DESC, genre) = 1),
v AS (SELECT tconst, genre, count(*) AS people, sum(count(*)) OVER (PARTITION BY tconst) AS voters FROM c JOIN m USING (nconst)
      GROUP BY tconst, genre QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY count(*) DESC, genre) = 1)
SELECT u.tconst, genre, coalesce(people, 0) AS people, CAST(coalesce(voters, 0) AS BIGINT) AS voters
FROM (SELECT DISTINCT tconst FROM t WHERE tconst NOT IN (SELECT tconst FROM g)) u LEFT JOIN v ON u.tconst = v.tconst
"""
