"""Title and genre statistics.

Genres are comma-separated text; a title's genre set is its distinct
names, with null, ``\\N`` and ``null`` meaning no genre.  Every report here
aggregates before it joins where it can, so no key is shuffled twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import distinct_list_items
from marquee.functions.years import calendar_decade
from marquee.operators.ranking import top_k_ranked
from marquee.plans.described_reports import title_genres


def rated_titles(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Titles present in both the title table and the ratings, one wide row each."""
    return (basics.select("tconst", "primary_title", "title_type", "start_year", "genres")
            .join(ratings, "tconst"))


def titles_per_type_and_year(basics: DataFrame) -> DataFrame:
    """Titles per (type as stored, start year); an unknown year is its own group."""
    return basics.groupBy("title_type", "start_year").agg(F.count("*").alias("titles"))


def genre_statistics(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per single genre: titles, rated titles, mean and vote-weighted mean rating, votes.

    Title keys are unique, so a genre's titles are its rows once each genre
    is kept once per title.
    """
    rated = basics.select("tconst", "genres").join(ratings, "tconst", "left")
    rows = (title_genres(rated, "average_rating", "num_votes")
            .withColumn("weighted", F.col("average_rating") * F.col("num_votes")))
    return rows.groupBy("genre").agg(
        F.count("*").alias("titles"),
        F.count("average_rating").alias("rated_titles"),
        F.avg("average_rating").alias("mean_rating"),
        F.try_divide(F.sum("weighted"), F.sum("num_votes")).alias("weighted_rating"),
        F.sum(F.col("num_votes").cast("long")).alias("votes"))


def genre_pair_counts(basics: DataFrame) -> DataFrame:
    """Titles per unordered pair of different genres (first < second by code point).

    Pairs are formed inside each title's own genre array, so nothing is
    joined or grouped to find them.
    """
    genres = distinct_list_items("genres")
    pairs = F.flatten(F.transform(
        genres, lambda a: F.transform(F.filter(genres, lambda b: b > a),
                                      lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))
    exploded = basics.select(F.explode(pairs).alias("p")).select("p.genre_a", "p.genre_b")
    return exploded.groupBy("genre_a", "genre_b").agg(F.count("*").alias("titles"))


def runtime_stats_by_type(basics: DataFrame) -> DataFrame:
    """Running-time summary per title type over positive known runtimes.

    The median is the lower median: the value at position ceil(n / 2).  It
    is an exact discrete percentile whose partial state is a count per
    distinct runtime, so it merges across tasks like any other aggregate.
    """
    return (basics.where(F.col("runtime_minutes") > 0).groupBy("title_type").agg(
        F.count("*").alias("titles"),
        F.min("runtime_minutes").alias("min_minutes"),
        F.max("runtime_minutes").alias("max_minutes"),
        F.avg("runtime_minutes").alias("mean_minutes"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY runtime_minutes)")
        .cast("int").alias("median_minutes")))


def adult_share_by_genre(basics: DataFrame) -> DataFrame:
    """Per single genre: titles, adult titles and the adult share."""
    flagged = title_genres(basics, "is_adult")
    return (flagged.groupBy("genre").agg(
        F.count("*").alias("titles"),
        F.count(F.when(F.col("is_adult") == 1, True)).alias("adult_titles"))
        .withColumn("adult_share", F.col("adult_titles") / F.col("titles")))


def decade_genre_share(basics: DataFrame) -> DataFrame:
    """Per calendar decade and genre: titles and their share of the decade's titles.

    A decade's titles are those released in it with at least one genre; a
    title with several genres counts in each, so shares sum to at least 1.
    """
    released = basics.where(F.col("start_year") > 0).select(
        "tconst", calendar_decade("start_year").alias("decade"), "genres")
    per_genre = (title_genres(released, "decade")
                 .groupBy("decade", "genre").agg(F.count("*").alias("titles")))
    per_decade = (released.where(F.size(distinct_list_items("genres")) > 0)
                  .groupBy("decade").agg(F.count("*").alias("decade_titles")))
    return (per_genre.join(per_decade, "decade")
            .select("decade", "genre", "titles",
                    (F.col("titles") / F.col("decade_titles")).alias("share")))


def weighted_top_titles(basics: DataFrame, ratings: DataFrame, n: int = 250, m: int = 1000,
                        title_type: str = "movie") -> DataFrame:
    """Films ranked by a vote-weighted rating that pulls thin votes toward the mean.

    ``weighted = v/(v+m)*R + m/(v+m)*C`` with C the mean rating of all rated
    catalogue titles.  C is a scalar subquery: Spark computes it once and
    substitutes it, with no join.
    """
    catalogued = ratings.join(basics.select("tconst"), "tconst", "left_semi")
    mean_rating = catalogued.select(F.avg("average_rating")).scalar()
    v, r = F.col("num_votes"), F.col("average_rating")
    films = (basics.where(F.col("title_type") == F.lit(title_type))
             .select("tconst", "primary_title").join(ratings, "tconst")
             .withColumn("weighted_rating", v / (v + m) * r + F.lit(m) / (v + m) * mean_rating))
    ranked = top_k_ranked(films, [F.col("weighted_rating").desc(), F.col("num_votes").desc(),
                                  F.col("tconst").asc()], n)
    return ranked.select("rank", "tconst", "primary_title", "average_rating", "num_votes",
                         "weighted_rating")


def vote_count_histogram(ratings: DataFrame) -> DataFrame:
    """Rated titles per order of magnitude of their votes (5-9 -> 0, 10-99 -> 1, ...)."""
    bucket = (F.length(F.col("num_votes").cast("string")) - 1).cast("int")
    return ratings.groupBy(bucket.alias("bucket")).agg(
        F.count("*").alias("titles"),
        F.avg("average_rating").alias("mean_rating"),
        F.min("num_votes").alias("min_votes"),
        F.max("num_votes").alias("max_votes"))


RATED_TITLES_SQL = """
SELECT b.tconst, b.primary_title, b.title_type, b.start_year, b.genres, r.average_rating, r.num_votes
FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst
"""

TITLES_PER_TYPE_AND_YEAR_SQL = """
SELECT title_type, start_year, count(*) AS titles FROM title_basics GROUP BY title_type, start_year
"""

# Genre sets per title: null, '\N' and 'null' give none; each name once.
_GENRE_ROWS = """
(SELECT DISTINCT tconst, unnest(string_split(genres, ',')) AS genre
 FROM title_basics WHERE genres NOT IN ('\\N', 'null'))
"""

GENRE_STATISTICS_SQL = f"""
SELECT g.genre, count(DISTINCT g.tconst) AS titles, count(r.tconst) AS rated_titles,
       avg(r.average_rating) AS mean_rating,
       sum(r.average_rating * r.num_votes) / sum(r.num_votes) AS weighted_rating,
       sum(r.num_votes) AS votes
FROM {_GENRE_ROWS} g LEFT JOIN title_ratings r ON g.tconst = r.tconst
GROUP BY g.genre
"""

GENRE_PAIR_COUNTS_SQL = f"""
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS titles
FROM {_GENRE_ROWS} a JOIN {_GENRE_ROWS} b ON a.tconst = b.tconst AND a.genre < b.genre
GROUP BY 1, 2
"""

RUNTIME_STATS_BY_TYPE_SQL = """
SELECT title_type, count(*) AS titles, min(runtime_minutes) AS min_minutes,
       max(runtime_minutes) AS max_minutes, avg(runtime_minutes) AS mean_minutes,
       CAST(quantile_disc(runtime_minutes, 0.5) AS INT) AS median_minutes
FROM title_basics WHERE runtime_minutes > 0 GROUP BY title_type
"""

ADULT_SHARE_BY_GENRE_SQL = f"""
SELECT g.genre, count(*) AS titles, count(*) FILTER (WHERE b.is_adult = 1) AS adult_titles,
       (count(*) FILTER (WHERE b.is_adult = 1)) / count(*) AS adult_share
FROM {_GENRE_ROWS} g JOIN title_basics b ON g.tconst = b.tconst GROUP BY g.genre
"""

DECADE_GENRE_SHARE_SQL = f"""
WITH d AS (SELECT g.tconst, g.genre, CAST(b.start_year - b.start_year % 10 AS INT) AS decade
           FROM {_GENRE_ROWS} g JOIN title_basics b ON g.tconst = b.tconst WHERE b.start_year > 0)
SELECT decade, genre, count(*) AS titles,
       count(*) / (SELECT count(DISTINCT tconst) FROM d d2 WHERE d2.decade = d.decade) AS share
FROM d GROUP BY decade, genre
"""

WEIGHTED_TOP_TITLES_SQL = """
WITH c AS (SELECT avg(average_rating) AS c FROM title_ratings
           WHERE tconst IN (SELECT tconst FROM title_basics)),
w AS (SELECT b.tconst, b.primary_title, r.average_rating, r.num_votes,
             r.num_votes / (r.num_votes + 1000) * r.average_rating
             + 1000 / (r.num_votes + 1000) * (SELECT c FROM c) AS weighted_rating
      FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst WHERE b.title_type = 'movie')
SELECT CAST(row_number() OVER (ORDER BY weighted_rating DESC, num_votes DESC, tconst) AS INT) AS rank,
       tconst, primary_title, average_rating, num_votes, weighted_rating
FROM w ORDER BY rank LIMIT 250
"""

VOTE_COUNT_HISTOGRAM_SQL = """
SELECT CAST(length(CAST(num_votes AS VARCHAR)) - 1 AS INT) AS bucket, count(*) AS titles,
       avg(average_rating) AS mean_rating, min(num_votes) AS min_votes, max(num_votes) AS max_votes
FROM title_ratings GROUP BY 1
"""
