"""Series and episode reports.

One series may hold a large share of all episodes, so nothing here sorts
or collects a whole series inside one task: counts and arg-max choices are
aggregates computed partially in every task, and broadcast-order numbering
spreads a large series over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.best import best_per_key
from marquee.operators.ranking import number_within


def season_episode_counts(episodes: DataFrame) -> DataFrame:
    """Episodes and distinct known episode numbers per (series, season)."""
    return episodes.groupBy("parent_tconst", "season_number").agg(
        F.count("*").alias("episodes"),
        F.count_distinct("episode_number").alias("numbered_episodes"))


def series_summary(episodes: DataFrame, basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per series that has episodes: its title and years, episode and
    season counts, highest episode number and mean rating of rated episodes.

    The episodes are reduced to one row per series before the series' own
    title row is looked up.
    """
    rated = episodes.join(ratings.select("tconst", "average_rating"), "tconst", "left")
    per_series = rated.groupBy("parent_tconst").agg(
        F.count("*").alias("episodes"),
        F.count_distinct("season_number").alias("seasons"),
        F.max("episode_number").alias("max_episode"),
        F.count("average_rating").alias("rated_episodes"),
        F.avg("average_rating").alias("mean_episode_rating"))
    titles = basics.select(F.col("tconst").alias("parent_tconst"), "primary_title",
                           "start_year", "end_year")
    return per_series.join(titles, "parent_tconst", "left").select(
        "parent_tconst", "primary_title", "start_year", "end_year", "episodes", "seasons",
        "max_episode", "rated_episodes", "mean_episode_rating")


def episode_number_gaps(episodes: DataFrame) -> DataFrame:
    """Seasons whose episode numbers skip or repeat.

    ``missing`` counts the integers 1..max_episode that no episode uses;
    ``repeated`` counts rows beyond the distinct numbers.
    """
    numbered = episodes.where(F.col("season_number").isNotNull() & F.col("episode_number").isNotNull())
    ep = F.col("episode_number")
    per_season = numbered.groupBy("parent_tconst", "season_number").agg(
        F.max(ep).alias("max_episode"),
        F.count_distinct(ep).alias("distinct_numbers"),
        F.count_distinct(F.when(ep >= 1, ep)).alias("in_range"),
        F.count("*").alias("rows"))
    return (per_season
            .withColumn("missing", F.greatest(F.col("max_episode") - F.col("in_range"), F.lit(0))
                        .cast("long"))
            .withColumn("repeated", F.col("rows") - F.col("distinct_numbers"))
            .where((F.col("missing") > 0) | (F.col("repeated") > 0))
            .select("parent_tconst", "season_number", "max_episode", "distinct_numbers",
                    "missing", "repeated"))


def best_episode_per_series(episodes: DataFrame, ratings: DataFrame, basics: DataFrame) -> DataFrame:
    """The best-rated episode of every series with a rated episode.

    Ties go to more votes, then to the smaller key.  The choice is an
    arg-max aggregate, so the largest series costs one row per task.
    """
    rated = episodes.join(ratings, "tconst")
    best = best_per_key(
        rated, ["parent_tconst"],
        [("average_rating", "desc"), ("num_votes", "desc"), ("tconst", "asc")],
        ["tconst", "season_number", "episode_number", "average_rating", "num_votes"])
    titles = basics.select("tconst", F.col("primary_title").alias("episode_title"))
    return best.join(titles, "tconst", "left").select(
        "parent_tconst", "tconst", "episode_title", "season_number", "episode_number",
        "average_rating", "num_votes")


def season_rating_trend(episodes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean episode rating per season and its change from the series' previous rated season.

    The change is a window over seasons, which runs on the per-season
    aggregate: one row per season, however many episodes a series has.
    """
    per_season = (episodes.where(F.col("season_number").isNotNull())
                  .join(ratings.select("tconst", "average_rating"), "tconst")
                  .groupBy("parent_tconst", "season_number").agg(
                      F.count("*").alias("rated_episodes"),
                      F.avg("average_rating").alias("mean_rating")))
    w = Window.partitionBy("parent_tconst").orderBy("season_number")
    return per_season.withColumn("change", F.col("mean_rating") - F.lag("mean_rating").over(w))


def series_episode_guide(episodes: DataFrame, basics: DataFrame) -> DataFrame:
    """Each series' numbered episodes in broadcast order with their 1-based position.

    Numbering is the balanced ``number_within``: a series holding a large
    share of all episodes is spread over many tasks rather than sorted in one.
    """
    numbered = episodes.where(F.col("season_number").isNotNull() & F.col("episode_number").isNotNull())
    positioned = number_within(numbered.select("parent_tconst", "tconst", "season_number",
                                               "episode_number"),
                               ["parent_tconst"], ["season_number", "episode_number", "tconst"],
                               name="position")
    titles = basics.select("tconst", F.col("primary_title").alias("episode_title"))
    return (positioned.join(titles, "tconst", "left")
            .select("parent_tconst", "position", "tconst", "season_number", "episode_number",
                    "episode_title"))


def season_finale_ratings(episodes: DataFrame, ratings: DataFrame, min_rated: int = 2) -> DataFrame:
    """Each season's finale rating against the season's mean rating.

    Over rated episodes with season and episode numbers known, per
    (series, season) with at least ``min_rated`` rated episodes: the mean
    rating, and the finale, the rated episode with the highest episode number
    (ties: the smaller key), with its rating and its gap to the mean.  The
    finale is an arg-max aggregate, so a large series costs one row per task.
    """
    rated = (episodes.where(F.col("season_number").isNotNull() & F.col("episode_number").isNotNull())
             .join(ratings.select("tconst", "average_rating"), "tconst"))
    finale = best_per_key(rated, ["parent_tconst", "season_number"],
                          [("episode_number", "desc"), ("tconst", "asc")],
                          ["tconst", "episode_number", "average_rating"])
    stats = rated.groupBy("parent_tconst", "season_number").agg(
        F.count("*").alias("rated_episodes"), F.avg("average_rating").alias("season_mean"))
    return (stats.where(F.col("rated_episodes") >= min_rated)
            .join(finale, ["parent_tconst", "season_number"])
            .select("parent_tconst", "season_number", "rated_episodes", "season_mean",
                    F.col("tconst").alias("finale_tconst"),
                    F.col("episode_number").alias("finale_episode"),
                    F.col("average_rating").alias("finale_rating"),
                    (F.col("average_rating") - F.col("season_mean")).alias("finale_gap")))


SEASON_FINALE_RATINGS_SQL = """
WITH r AS (SELECT e.parent_tconst, e.season_number, e.tconst, e.episode_number, t.average_rating
           FROM title_episode e JOIN title_ratings t ON e.tconst = t.tconst
           WHERE e.season_number IS NOT NULL AND e.episode_number IS NOT NULL),
s AS (SELECT parent_tconst, season_number, count(*) AS rated_episodes, avg(average_rating) AS season_mean
      FROM r GROUP BY 1, 2 HAVING count(*) >= 2),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY parent_tconst, season_number
                                                  ORDER BY episode_number DESC, tconst) AS rn FROM r)
      WHERE rn = 1)
SELECT s.parent_tconst, s.season_number, s.rated_episodes, s.season_mean, f.tconst AS finale_tconst,
       f.episode_number AS finale_episode, f.average_rating AS finale_rating,
       f.average_rating - s.season_mean AS finale_gap
FROM s JOIN f ON s.parent_tconst = f.parent_tconst AND s.season_number = f.season_number
"""

SEASON_EPISODE_COUNTS_SQL = """
SELECT parent_tconst, season_number, count(*) AS episodes,
       count(DISTINCT episode_number) AS numbered_episodes
FROM title_episode GROUP BY parent_tconst, season_number
"""

SERIES_SUMMARY_SQL = """
SELECT e.parent_tconst, b.primary_title, b.start_year, b.end_year, count(*) AS episodes,
       count(DISTINCT e.season_number) AS seasons, max(e.episode_number) AS max_episode,
       count(r.tconst) AS rated_episodes, avg(r.average_rating) AS mean_episode_rating
FROM title_episode e LEFT JOIN title_ratings r ON e.tconst = r.tconst
LEFT JOIN title_basics b ON e.parent_tconst = b.tconst
GROUP BY e.parent_tconst, b.primary_title, b.start_year, b.end_year
"""

EPISODE_NUMBER_GAPS_SQL = """
SELECT * FROM (
  SELECT parent_tconst, season_number, max(episode_number) AS max_episode,
         count(DISTINCT episode_number) AS distinct_numbers,
         greatest(max(episode_number) - count(DISTINCT episode_number)
                  FILTER (WHERE episode_number >= 1), 0) AS missing,
         count(*) - count(DISTINCT episode_number) AS repeated
  FROM title_episode WHERE season_number IS NOT NULL AND episode_number IS NOT NULL
  GROUP BY parent_tconst, season_number)
WHERE missing > 0 OR repeated > 0
"""

BEST_EPISODE_PER_SERIES_SQL = """
SELECT parent_tconst, tconst, episode_title, season_number, episode_number, average_rating, num_votes
FROM (SELECT e.parent_tconst, e.tconst, b.primary_title AS episode_title, e.season_number,
             e.episode_number, r.average_rating, r.num_votes,
             row_number() OVER (PARTITION BY e.parent_tconst
                                ORDER BY r.average_rating DESC, r.num_votes DESC, e.tconst) AS rn
      FROM title_episode e JOIN title_ratings r ON e.tconst = r.tconst
      LEFT JOIN title_basics b ON e.tconst = b.tconst)
WHERE rn = 1
"""

SEASON_RATING_TREND_SQL = """
SELECT parent_tconst, season_number, rated_episodes, mean_rating,
       mean_rating - lag(mean_rating) OVER (PARTITION BY parent_tconst ORDER BY season_number) AS change
FROM (SELECT e.parent_tconst, e.season_number, count(*) AS rated_episodes,
             avg(r.average_rating) AS mean_rating
      FROM title_episode e JOIN title_ratings r ON e.tconst = r.tconst
      WHERE e.season_number IS NOT NULL GROUP BY 1, 2)
"""

SERIES_EPISODE_GUIDE_SQL = """
SELECT e.parent_tconst,
       CAST(row_number() OVER (PARTITION BY e.parent_tconst
                               ORDER BY e.season_number, e.episode_number, e.tconst) AS INT) AS position,
       e.tconst, e.season_number, e.episode_number, b.primary_title AS episode_title
FROM title_episode e LEFT JOIN title_basics b ON e.tconst = b.tconst
WHERE e.season_number IS NOT NULL AND e.episode_number IS NOT NULL
"""
