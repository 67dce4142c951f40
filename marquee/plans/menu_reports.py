"""The eight catalogue menu reports, computed as the menu has always computed them.

Several of these answer a narrower or different question than their menu
text suggests (region instead of language, the smallest regions instead of
the biggest, a decade index that ignores the century).  They are kept as
they are so that existing consumers of the report files see the same
results; ``described_reports`` holds the versions that answer the menu text.

Every function takes DataFrames with the declared catalogue columns and
returns a lazy DataFrame; constants of the menu are parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.years import decade_index
from marquee.operators.joins import split_hot_key_join
from marquee.operators.ranking import top_k, top_n_per_group

# The category whose credits report 4 lists.
ROLE_CATEGORY = "actor"


def titles_in_region(akas: DataFrame, region: str = "UA") -> DataFrame:
    """Report 1: localised titles whose region equals ``region`` exactly.

    The comparison is case-sensitive and null never matches; repeated rows
    stay repeated.
    """
    return akas.where(F.col("region") == F.lit(region)).select("title", "region")


def people_born_between(names: DataFrame, start: int = 1800, end: int = 1900) -> DataFrame:
    """Report 2: people born in the half-open range ``[start, end)``.

    Unknown birth years never match; namesakes stay separate rows.
    """
    year = F.col("birth_year")
    return names.where((year >= start) & (year < end)).select("primary_name", "birth_year")


def long_movies(basics: DataFrame, minutes: int = 120, title_type: str = "movie") -> DataFrame:
    """Report 3: titles of type ``title_type`` running strictly over ``minutes``."""
    return (basics
            .where((F.col("runtime_minutes") > minutes) & (F.col("title_type") == F.lit(title_type)))
            .select("primary_title", "title_type", "runtime_minutes"))


def credits_with_names(principals: DataFrame, names: DataFrame, basics: DataFrame) -> DataFrame:
    """Credits whose person and title both exist, with the person's name and
    the title's primary title.

    Person and title keys are unique in their tables, so the joins never
    multiply credits.  The credits are narrowed before either join.  One
    person may hold a large share of all credits, so hot people's credits get
    their name by broadcast; each title holds only a few.
    """
    people = names.select("nconst", "primary_name")
    titles = basics.select("tconst", "primary_title")
    return split_hot_key_join(principals, people, "nconst").join(titles, "tconst")


def actor_roles(principals: DataFrame, names: DataFrame, basics: DataFrame,
                category: str = ROLE_CATEGORY) -> DataFrame:
    """Report 4: every credit of one exact category with name, characters and title."""
    credits = principals.where(F.col("category") == F.lit(category))
    return (credits_with_names(credits, names, basics)
            .select("primary_name", "category", "characters", "primary_title"))


def smallest_regions(akas: DataFrame, n: int = 100) -> DataFrame:
    """Report 5: localised-title rows per region, the ``n`` smallest counts,
    listed from largest to smallest.

    Null is one region.  Ties are broken by region, null first, both when
    cutting and when listing.  The aggregate is computed partially in every
    task, so a region with most of the rows costs one row per task.
    """
    counts = akas.groupBy("region").count()
    smallest = top_k(counts, [F.col("count").asc(), F.col("region").asc_nulls_first()], n)
    return smallest.orderBy(F.col("count").desc(), F.col("region").asc_nulls_first())


def highest_episode_numbers(basics: DataFrame, episodes: DataFrame, n: int = 50) -> DataFrame:
    """Report 6: the ``n`` episodes with the highest episode numbers, under
    their own titles; unknown numbers sort last, ties by episode key."""
    joined = episodes.select("tconst", "episode_number").join(
        basics.select("tconst", "primary_title"), "tconst")
    return (top_k(joined, [F.col("episode_number").desc_nulls_last(), F.col("tconst").asc()], n)
            .select("primary_title", "episode_number"))


def top_rated_by_decade_index(basics: DataFrame, ratings: DataFrame, n: int = 10) -> DataFrame:
    """Report 7: the ``n`` best-rated titles per decade-of-century index of the end year.

    Only titles with both years known and non-zero take part.  There are at
    most ten groups; the per-group limit runs before the shuffle, so each
    task sends at most ``10 * n`` rows.
    """
    known = basics.where(
        F.col("start_year").isNotNull() & (F.col("start_year") != 0)
        & F.col("end_year").isNotNull() & (F.col("end_year") != 0))
    rated = (known.select("tconst", "primary_title", decade_index("end_year").alias("decade"))
             .join(ratings.select("tconst", "average_rating"), "tconst"))
    ranked = top_n_per_group(rated, ["decade"], [F.col("average_rating").desc(), "tconst"], n)
    return ranked.select("primary_title", "decade", "average_rating", "top")


def rated_genre_strings(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rated titles with a genres text other than null or the text ``null``."""
    genres = F.col("genres")
    return (basics.where(genres.isNotNull() & (genres != "null"))
            .select("tconst", "primary_title", "genres")
            .join(ratings.select("tconst", "average_rating"), "tconst"))


def top_rated_by_genre_string(basics: DataFrame, ratings: DataFrame, n: int = 10) -> DataFrame:
    """Report 8: the ``n`` best-rated titles per whole genres text.

    ``Comedy,Drama`` and ``Drama,Comedy`` are different groups, as is ``\\N``.
    """
    ranked = top_n_per_group(rated_genre_strings(basics, ratings), ["genres"],
                             [F.col("average_rating").desc(), "tconst"], n)
    return ranked.select("primary_title", "genres", "average_rating", "top")


def rank_all_by_genre_string(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Report 8's numbering without the cut: every rated title's place in its genres text."""
    from marquee.operators.ranking import number_within

    ranked = number_within(rated_genre_strings(basics, ratings), ["genres"],
                           [F.col("average_rating").desc(), "tconst"])
    return ranked.select("tconst", "genres", "top")


def decade_index_of_titles(basics: DataFrame) -> DataFrame:
    """Report 7's decade index for every title whose end year is known."""
    return (basics.where(F.col("end_year").isNotNull())
            .select("tconst", "end_year", decade_index("end_year").alias("decade")))


def titles_in_region_preview(akas: DataFrame, region: str = "UA", n: int = 20) -> DataFrame:
    """The first ``n`` rows of report 1 ordered by title: what the console shows."""
    return top_k(titles_in_region(akas, region), [F.col("title").asc()], n)


# Report number -> (report name, function of a Catalogue), in menu order.
MENU = {
    1: ("titles_in_region", lambda c: titles_in_region(c.title_akas)),
    2: ("people_born_between", lambda c: people_born_between(c.name_basics)),
    3: ("long_movies", lambda c: long_movies(c.title_basics)),
    4: ("actor_roles", lambda c: actor_roles(c.title_principals, c.name_basics, c.title_basics)),
    5: ("smallest_regions", lambda c: smallest_regions(c.title_akas)),
    6: ("highest_episode_numbers", lambda c: highest_episode_numbers(c.title_basics, c.title_episode)),
    7: ("top_rated_by_decade_index", lambda c: top_rated_by_decade_index(c.title_basics, c.title_ratings)),
    8: ("top_rated_by_genre_string", lambda c: top_rated_by_genre_string(c.title_basics, c.title_ratings)),
}

# Table -> the part of it that all reports together need, for the tables they read several times.
MENU_PARTS = {
    "title_basics": lambda basics: basics.select("tconst", "title_type", "primary_title", "start_year", "end_year",
                                                 "runtime_minutes", "genres"),
    "name_basics": lambda names: names.select("nconst", "primary_name", "birth_year"),
    "title_principals": lambda principals: (principals.where(F.col("category") == F.lit(ROLE_CATEGORY))
                                            .select("tconst", "nconst", "category", "characters")),
}


# Each report's result in SQL over tables named as in the catalogue, for
# cross-checking the DataFrame plans on another engine.

TITLES_IN_REGION_SQL = "SELECT title, region FROM title_akas WHERE region = 'UA'"

PEOPLE_BORN_BETWEEN_SQL = """
SELECT primary_name, birth_year FROM name_basics WHERE birth_year >= 1800 AND birth_year < 1900
"""

LONG_MOVIES_SQL = """
SELECT primary_title, title_type, runtime_minutes FROM title_basics
WHERE runtime_minutes > 120 AND title_type = 'movie'
"""

ACTOR_ROLES_SQL = """
SELECT n.primary_name, p.category, p.characters, b.primary_title
FROM title_principals p JOIN name_basics n ON p.nconst = n.nconst
JOIN title_basics b ON p.tconst = b.tconst
WHERE p.category = 'actor'
"""

SMALLEST_REGIONS_SQL = """
SELECT * FROM (SELECT region, count(*) AS "count" FROM title_akas GROUP BY region
               ORDER BY 2, 1 NULLS FIRST LIMIT 100) ORDER BY 2 DESC, 1 NULLS FIRST
"""

HIGHEST_EPISODE_NUMBERS_SQL = """
SELECT b.primary_title, e.episode_number FROM title_episode e JOIN title_basics b ON e.tconst = b.tconst
ORDER BY e.episode_number DESC NULLS LAST, e.tconst LIMIT 50
"""

TOP_RATED_BY_DECADE_INDEX_SQL = """
SELECT primary_title, decade, average_rating, top FROM (
  SELECT b.primary_title, b.decade, r.average_rating,
         CAST(row_number() OVER (PARTITION BY b.decade ORDER BY r.average_rating DESC, b.tconst) AS INT) AS top
  FROM (SELECT *, CAST(trunc((end_year % 100) / 10 + 1) AS INT) AS decade FROM title_basics
        WHERE start_year <> 0 AND end_year <> 0) b
  JOIN title_ratings r ON b.tconst = r.tconst)
WHERE top <= 10
"""

TOP_RATED_BY_GENRE_STRING_SQL = """
SELECT primary_title, genres, average_rating, top FROM (
  SELECT b.primary_title, b.genres, r.average_rating,
         CAST(row_number() OVER (PARTITION BY b.genres ORDER BY r.average_rating DESC, b.tconst) AS INT) AS top
  FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst WHERE b.genres <> 'null')
WHERE top <= 10
"""

RANK_ALL_BY_GENRE_STRING_SQL = """
SELECT b.tconst, b.genres,
       CAST(row_number() OVER (PARTITION BY b.genres ORDER BY r.average_rating DESC, b.tconst) AS INT) AS top
FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst WHERE b.genres <> 'null'
"""

DECADE_INDEX_OF_TITLES_SQL = """
SELECT tconst, end_year, CAST(trunc((end_year % 100) / 10 + 1) AS INT) AS decade
FROM title_basics WHERE end_year IS NOT NULL
"""

TITLES_IN_REGION_PREVIEW_SQL = """
SELECT title, region FROM title_akas WHERE region = 'UA' ORDER BY title LIMIT 20
"""
