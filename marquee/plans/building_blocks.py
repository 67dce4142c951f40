"""Each building block of the menu reports run on its own over the catalogue.

The menu reports compose projections, filters, joins, a group count, row
numbering and top-k cuts.  These queries run each block alone, with the
parameters the reports use, so a change in one block shows up on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.years import decade_index
from marquee.operators import relational as rel
from marquee.operators.joins import split_hot_key_join
from marquee.operators.ranking import number_within, top_k, top_n_per_group
from marquee.plans.menu_reports import rated_genre_strings


def titles_projected(basics: DataFrame) -> DataFrame:
    """Title keys and primary titles."""
    return rel.project_columns(basics, "tconst", "primary_title")


def credits_without_order_and_job(principals: DataFrame) -> DataFrame:
    """Credits with the ordering and job columns dropped."""
    return rel.drop_columns(principals, "ordering", "job")


def actor_credits(principals: DataFrame) -> DataFrame:
    """Credits whose category is exactly 'actor'."""
    return rel.filter_equals(principals, "category", "actor")


def births_in_range(names: DataFrame, start: int = 1800, end: int = 1900) -> DataFrame:
    """Person keys and birth years in ``[start, end)``."""
    return rel.filter_range(names, "birth_year", start, end).select("nconst", "birth_year")


def long_movie_keys(basics: DataFrame, minutes: int = 120) -> DataFrame:
    """Keys of films running strictly over ``minutes``."""
    return rel.filter_threshold_and(basics, "runtime_minutes", minutes,
                                    F.col("title_type") == "movie").select("tconst")


def titles_with_known_years(basics: DataFrame) -> DataFrame:
    """Titles whose start and end years are both known and non-zero."""
    return rel.filter_known_years(basics, "start_year", "end_year").select(
        "tconst", "start_year", "end_year")


def titles_with_genre_text(basics: DataFrame) -> DataFrame:
    """Titles whose genres text is not the text 'null' (null drops too)."""
    return rel.filter_not_equals(basics, "genres", "null").select("tconst", "genres")


def titles_zero_filled(basics: DataFrame) -> DataFrame:
    """The title table with unknown numbers as 0."""
    return rel.fill_numeric_nulls(basics)


def people_with_credits(names: DataFrame, principals: DataFrame) -> DataFrame:
    """People joined to their credits."""
    return (split_hot_key_join(principals, names.select("nconst", "primary_name"), "nconst")
            .select("nconst", "primary_name", "tconst", "category"))


def credits_with_titles(names: DataFrame, principals: DataFrame, basics: DataFrame) -> DataFrame:
    """People, their credits and the credited titles' primary titles."""
    return (people_with_credits(names, principals)
            .join(basics.select("tconst", "primary_title"), "tconst")
            .select("nconst", "primary_name", "tconst", "category", "primary_title"))


def titles_with_episodes(basics: DataFrame, episodes: DataFrame) -> DataFrame:
    """Episodes with their own primary title."""
    return (basics.select("tconst", "primary_title")
            .join(episodes.select("tconst", "episode_number"), "tconst"))


def titles_with_ratings(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rated titles with their primary title and rating."""
    return (basics.select("tconst", "primary_title")
            .join(ratings.select("tconst", "average_rating"), "tconst"))


def rows_per_region(akas: DataFrame) -> DataFrame:
    """Localised-name rows per region, null included."""
    return rel.count_by_group(akas, "region")


def genre_string_ranks(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every rated title numbered within its genres text."""
    ranked = number_within(rated_genre_strings(basics, ratings), ["genres"],
                           [F.col("average_rating").desc(), "tconst"])
    return ranked.select("tconst", "genres", "top")


def genre_string_top_ten(basics: DataFrame, ratings: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` of each genres text."""
    first = top_n_per_group(rated_genre_strings(basics, ratings), ["genres"],
                            [F.col("average_rating").desc(), "tconst"], n)
    return first.select("tconst", "genres", "top")


def _smallest_first():
    return [F.col("count").asc(), F.col("region").asc_nulls_first()]


def _largest_first():
    return [F.col("count").desc(), F.col("region").asc_nulls_first()]


def smallest_region_counts(akas: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` smallest region counts, smallest first."""
    return rel.bottom_k(rows_per_region(akas), _smallest_first(), k)


def highest_episode_keys(episodes: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` episodes with the highest numbers (unknown last, ties by key)."""
    return top_k(episodes.select("tconst", "episode_number"),
                 [F.col("episode_number").desc_nulls_last(), F.col("tconst").asc()], k)


def largest_of_smallest_regions(akas: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest among the 100 smallest region counts, largest first."""
    return rel.reorder_limited(smallest_region_counts(akas), _largest_first(), k)


def end_year_decade_index(basics: DataFrame) -> DataFrame:
    """Decade-of-century index of every known end year."""
    return (basics.where(F.col("end_year").isNotNull())
            .select("tconst", "end_year", decade_index("end_year").alias("decade")))


PROJECT_COLUMNS_SQL = "SELECT tconst, primary_title FROM title_basics"

DROP_COLUMNS_SQL = "SELECT tconst, nconst, category, characters FROM title_principals"

FILTER_EQUALS_SQL = "SELECT * FROM title_principals WHERE category = 'actor'"

FILTER_RANGE_SQL = "SELECT nconst, birth_year FROM name_basics WHERE birth_year >= 1800 AND birth_year < 1900"

FILTER_THRESHOLD_AND_SQL = "SELECT tconst FROM title_basics WHERE runtime_minutes > 120 AND title_type = 'movie'"

FILTER_KNOWN_YEARS_SQL = """
SELECT tconst, start_year, end_year FROM title_basics WHERE start_year <> 0 AND end_year <> 0
"""

FILTER_NOT_EQUALS_SQL = "SELECT tconst, genres FROM title_basics WHERE genres <> 'null'"

FILL_NUMERIC_NULLS_SQL = """
SELECT tconst, title_type, primary_title, original_title, coalesce(is_adult, 0) AS is_adult,
       coalesce(start_year, 0) AS start_year, coalesce(end_year, 0) AS end_year,
       coalesce(runtime_minutes, 0) AS runtime_minutes, genres
FROM title_basics
"""

JOIN_PEOPLE_CREDITS_SQL = """
SELECT n.nconst, n.primary_name, p.tconst, p.category
FROM name_basics n JOIN title_principals p ON n.nconst = p.nconst
"""

JOIN_CREDITS_TITLES_SQL = """
SELECT n.nconst, n.primary_name, p.tconst, p.category, b.primary_title
FROM name_basics n JOIN title_principals p ON n.nconst = p.nconst JOIN title_basics b ON p.tconst = b.tconst
"""

JOIN_TITLES_EPISODES_SQL = """
SELECT b.tconst, b.primary_title, e.episode_number FROM title_basics b JOIN title_episode e ON b.tconst = e.tconst
"""

JOIN_TITLES_RATINGS_SQL = """
SELECT b.tconst, b.primary_title, r.average_rating FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst
"""

COUNT_BY_GROUP_SQL = 'SELECT region, count(*) AS "count" FROM title_akas GROUP BY region'

RANK_IN_GROUP_SQL = """
SELECT b.tconst, b.genres,
       CAST(row_number() OVER (PARTITION BY b.genres ORDER BY r.average_rating DESC, b.tconst) AS INT) AS top
FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst WHERE b.genres <> 'null'
"""

TOP_N_PER_GROUP_SQL = f"SELECT * FROM ({RANK_IN_GROUP_SQL}) WHERE top <= 10"

BOTTOM_K_SQL = """
SELECT region, count(*) AS "count" FROM title_akas GROUP BY region ORDER BY 2, 1 NULLS FIRST LIMIT 100
"""

TOP_K_SQL = """
SELECT tconst, episode_number FROM title_episode ORDER BY episode_number DESC NULLS LAST, tconst LIMIT 50
"""

REORDER_LIMITED_SQL = f"SELECT * FROM ({BOTTOM_K_SQL}) ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 10"

DECADE_INDEX_SQL = """
SELECT tconst, end_year, CAST(trunc((end_year % 100) / 10 + 1) AS INT) AS decade
FROM title_basics WHERE end_year IS NOT NULL
"""
