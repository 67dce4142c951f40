"""The menu reports as their menu text describes them.

Where ``menu_reports`` keeps the historical computations, these answer the
questions the menu asks: titles in a language, every credit with a
character, adult titles per region, episodes per series, and the best
titles per calendar decade and per single genre.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import distinct_list_items, null_if_marker
from marquee.functions.years import calendar_decade
from marquee.operators.ranking import top_k, top_n_per_group
from marquee.plans.menu_reports import credits_with_names
from marquee.sources.schemas import NULL_MARKER


def titles_in_language(akas: DataFrame, language: str = "uk") -> DataFrame:
    """Localised titles whose language equals ``language`` exactly, whatever the region."""
    return (akas.where(F.col("language") == F.lit(language))
            .select("title", null_if_marker("region").alias("region"), "language"))


def character_roles(principals: DataFrame, names: DataFrame, basics: DataFrame) -> DataFrame:
    """Every credit that names a character, in any category, with name and title."""
    chars = F.col("characters")
    credits = principals.where(chars.isNotNull() & (chars != NULL_MARKER))
    return (credits_with_names(credits, names, basics)
            .select("primary_name", "category", "characters", "primary_title"))


def known_regions(akas: DataFrame) -> DataFrame:
    """Localised names with a region other than null or the null marker."""
    region = F.col("region")
    return akas.where(region.isNotNull() & (region != NULL_MARKER))


def adult_titles_by_region(akas: DataFrame, basics: DataFrame, n: int = 100) -> DataFrame:
    """Distinct adult titles per region, the ``n`` regions with most first.

    The adult keys are a semi-join filter; the distinct (region, title)
    pairs are reduced before the count, so repeated names cost nothing.
    """
    adult = basics.where(F.col("is_adult") == 1).select(F.col("tconst").alias("title_id"))
    pairs = (known_regions(akas).select("region", "title_id")
             .join(adult, "title_id", "left_semi").distinct())
    counts = pairs.groupBy("region").agg(F.count("*").alias("adult_titles"))
    return top_k(counts, [F.col("adult_titles").desc(), F.col("region").asc()], n)


def series_episode_counts(episodes: DataFrame, basics: DataFrame, n: int = 50,
                          title_type: str = "tvSeries") -> DataFrame:
    """Episodes per series of type ``title_type``, the ``n`` series with most first.

    Episodes are counted before the join (one row per series leaves each
    task), so a series holding a large share of all episodes is no hot spot.
    """
    counts = (episodes.groupBy(F.col("parent_tconst").alias("tconst"))
              .agg(F.count("*").alias("episodes")))
    series = basics.where(F.col("title_type") == F.lit(title_type)).select("tconst", "primary_title")
    joined = counts.join(series, "tconst").select("tconst", "primary_title", "episodes")
    return top_k(joined, [F.col("episodes").desc(), F.col("tconst").asc()], n)


def popular_by_decade(basics: DataFrame, ratings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-rated titles of every calendar decade of release.

    Ties in rating go to more votes, then to the smaller key.
    """
    titles = (basics.where(F.col("start_year") > 0)
              .select("tconst", "primary_title", calendar_decade("start_year").alias("decade")))
    rated = titles.join(ratings, "tconst")
    ranked = top_n_per_group(
        rated, ["decade"],
        [F.col("average_rating").desc(), F.col("num_votes").desc(), "tconst"], n)
    return ranked.select("primary_title", "decade", "average_rating", "num_votes", "top")


def title_genres(basics: DataFrame, *extra: str) -> DataFrame:
    """One row per (title, single genre), each genre once per title."""
    return basics.select("tconst", *extra,
                         F.explode(distinct_list_items("genres")).alias("genre"))


def popular_by_genre(basics: DataFrame, ratings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-rated titles of every single genre; a title competes in
    each of its genres, which are unfolded after the ratings are found."""
    rated = title_genres(basics.select("tconst", "primary_title", "genres").join(ratings, "tconst"),
                         "primary_title", "average_rating", "num_votes")
    ranked = top_n_per_group(
        rated, ["genre"],
        [F.col("average_rating").desc(), F.col("num_votes").desc(), "tconst"], n)
    return ranked.select("primary_title", "genre", "average_rating", "num_votes", "top")


# Each report's result in SQL over tables named as in the catalogue, for
# cross-checking the DataFrame plans on another engine.

TITLES_IN_LANGUAGE_SQL = """
SELECT title, CASE WHEN region = '\\N' THEN NULL ELSE region END AS region, language
FROM title_akas WHERE language = 'uk'
"""

CHARACTER_ROLES_SQL = """
SELECT n.primary_name, p.category, p.characters, b.primary_title
FROM title_principals p JOIN name_basics n ON p.nconst = n.nconst
JOIN title_basics b ON p.tconst = b.tconst
WHERE p.characters IS NOT NULL AND p.characters <> '\\N'
"""

ADULT_TITLES_BY_REGION_SQL = """
SELECT region, count(DISTINCT title_id) AS adult_titles FROM title_akas
WHERE region IS NOT NULL AND region <> '\\N'
  AND title_id IN (SELECT tconst FROM title_basics WHERE is_adult = 1)
GROUP BY region ORDER BY adult_titles DESC, region LIMIT 100
"""

SERIES_EPISODE_COUNTS_SQL = """
SELECT b.tconst, b.primary_title, count(*) AS episodes
FROM title_episode e JOIN title_basics b ON e.parent_tconst = b.tconst
WHERE b.title_type = 'tvSeries'
GROUP BY b.tconst, b.primary_title ORDER BY episodes DESC, b.tconst LIMIT 50
"""

POPULAR_BY_DECADE_SQL = """
SELECT primary_title, decade, average_rating, num_votes, top FROM (
  SELECT b.primary_title, b.decade, r.average_rating, r.num_votes,
         CAST(row_number() OVER (PARTITION BY b.decade
              ORDER BY r.average_rating DESC, r.num_votes DESC, b.tconst) AS INT) AS top
  FROM (SELECT *, CAST(start_year - start_year % 10 AS INT) AS decade FROM title_basics
        WHERE start_year > 0) b
  JOIN title_ratings r ON b.tconst = r.tconst)
WHERE top <= 10
"""

POPULAR_BY_GENRE_SQL = """
SELECT primary_title, genre, average_rating, num_votes, top FROM (
  SELECT g.primary_title, g.genre, r.average_rating, r.num_votes,
         CAST(row_number() OVER (PARTITION BY g.genre
              ORDER BY r.average_rating DESC, r.num_votes DESC, g.tconst) AS INT) AS top
  FROM (SELECT tconst, primary_title, unnest(list_distinct(string_split(genres, ','))) AS genre
        FROM title_basics WHERE genres NOT IN ('null', '\\N')) g
  JOIN title_ratings r ON g.tconst = r.tconst)
WHERE top <= 10
"""
