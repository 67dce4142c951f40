"""Batch reports over the daily ratings feed.

A feed row holds a title's rating and votes as of one day; rows arrive in
delivery order, sometimes days late, sometimes twice.  A row is valid when
both values are present.  The latest row of a title is the one with the
latest ``as_of``, then latest ``loaded_at``, then most votes, then highest
rating; choosing it is an arg-max aggregate, so a title with a large share
of the feed costs one row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.best import best_per_key

FEED_COLUMNS = ("tconst", "average_rating", "num_votes", "as_of", "loaded_at")

# Order that makes a feed row the newest value of its title.
LATEST_FIRST = [("as_of", "desc"), ("loaded_at", "desc"), ("num_votes", "desc"),
                ("average_rating", "desc")]


def is_valid(feed_row_rating: str = "average_rating", votes: str = "num_votes"):
    """Feed rows that carry both a rating and a vote count."""
    return F.col(feed_row_rating).isNotNull() & F.col(votes).isNotNull()


def valid_updates(feed: DataFrame) -> DataFrame:
    return feed.where(is_valid())


def latest_valid_per_title(feed: DataFrame) -> DataFrame:
    """The newest valid row of every title in the feed."""
    return best_per_key(valid_updates(feed), ["tconst"], LATEST_FIRST,
                        ["average_rating", "num_votes", "as_of", "loaded_at"])


def upsert_ratings(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Ratings with every title's newest valid feed row merged in.

    Titles with a feed update take its values and ``as_of``; feed titles
    missing from the ratings are added; other ratings keep their values with
    ``as_of`` null.  Applying the same feed again gives the same table.
    """
    latest = latest_valid_per_title(feed).select(
        "tconst", F.col("average_rating").alias("new_rating"),
        F.col("num_votes").alias("new_votes"), "as_of")
    merged = ratings.select("tconst", "average_rating", "num_votes").join(latest, "tconst", "full")
    updated = F.col("as_of").isNotNull()
    return merged.select(
        "tconst",
        F.when(updated, F.col("new_rating")).otherwise(F.col("average_rating")).alias("average_rating"),
        F.when(updated, F.col("new_votes")).otherwise(F.col("num_votes")).alias("num_votes"),
        "as_of")


# The merged ratings table: the snapshot's columns, the day its values hold for and their delivery,
# which decides between updates of one day that arrive in different merges.
MERGED_RATINGS_SCHEMA = T.StructType([
    T.StructField("tconst", T.StringType()), T.StructField("average_rating", T.DoubleType()),
    T.StructField("num_votes", T.IntegerType()), T.StructField("as_of", T.DateType()),
    T.StructField("loaded_at", T.TimestampType())])


def merge_feed_into_ratings_table(spark, table_dir: str, feed: DataFrame,
                                  initial_ratings: DataFrame | None = None) -> tuple[DataFrame, int]:
    """Merge ``feed`` into the ratings table kept under ``table_dir`` and
    publish the result as the table's next version.

    The table starts from ``initial_ratings`` (the snapshot) when it has no
    version yet.  Feed rows missing a rating or a vote count are ignored and
    counted.  Merging the same feed again publishes an identical table, so a
    rerun after a failure is harmless.  Returns the new version as read back
    and the number of ignored feed rows.
    """
    from marquee.sources import versioned

    current_version = versioned.latest_version(spark, table_dir)
    if current_version is None:
        if initial_ratings is None:
            raise ValueError(f"no ratings table under {table_dir} and no initial ratings given")
        base = initial_ratings.select("tconst", "average_rating", "num_votes",
                                      F.lit(None).cast("date").alias("as_of"),
                                      F.lit(None).cast("timestamp").alias("loaded_at"))
    else:
        base = versioned.read_version(spark, table_dir, MERGED_RATINGS_SCHEMA, current_version)
    ignored = feed.where(~is_valid()).count()
    # The order that picks a title's newest row within one feed also decides between merges.
    order = [name for name, _ in LATEST_FIRST]
    new, old = (F.struct(*[F.col(f"{side}.{name}") for name in order]) for side in ("new", "old"))
    values = F.struct("average_rating", "num_votes", "as_of", "loaded_at")
    merged = (base.select("tconst", values.alias("old"))
              .join(latest_valid_per_title(feed).select("tconst", values.alias("new")), "tconst", "full")
              .withColumn("kept", F.when(F.col("new").isNotNull() & (F.col("old.as_of").isNull() | (new > old)), F.col("new"))
                          .otherwise(F.col("old"))))
    versioned.publish(spark, merged.select("tconst", "kept.*"), table_dir)
    return versioned.read_current(spark, table_dir, MERGED_RATINGS_SCHEMA).drop("loaded_at"), ignored


def feed_known_at_end_of(feed: DataFrame, day: dt.date) -> DataFrame:
    """Feed rows valid on or before ``day`` and delivered before the midnight UTC ending it."""
    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(0), tzinfo=dt.timezone.utc)
    return feed.where((F.col("as_of") <= F.lit(day)) & (F.col("loaded_at") < F.lit(end)))


def feed_daily_snapshot(ratings: DataFrame, feed: DataFrame,
                        day: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """The ratings table as it stood at the end of ``day``: snapshot plus the feed known then."""
    return upsert_ratings(ratings, feed_known_at_end_of(feed, day))


def rating_trend_per_title(feed: DataFrame) -> DataFrame:
    """First and last valid update of each title, with rating and vote change."""
    rows = valid_updates(feed).select(*FEED_COLUMNS).distinct()
    order = ["as_of", "loaded_at", "num_votes", "average_rating"]
    first = F.min(F.struct(*order)).alias("first")
    last = F.max(F.struct(*order)).alias("last")
    per_title = rows.groupBy("tconst").agg(F.count("*").alias("updates"), first, last)
    return per_title.select(
        "tconst", "updates",
        F.col("first.as_of").alias("first_as_of"), F.col("last.as_of").alias("last_as_of"),
        (F.col("last.average_rating") - F.col("first.average_rating")).alias("rating_change"),
        (F.col("last.num_votes").cast("long") - F.col("first.num_votes")).alias("vote_change"))


def _with_previous_in_day(rows: DataFrame) -> DataFrame:
    """``rows`` with ``prev_in_day``: the vote count of the update before it on
    the same title and day, ordered by delivery, then votes descending (then
    rating, so the order is total over distinct rows).

    The rows are numbered with the balanced ``number_within`` and each finds
    its predecessor by an equi-join on (title, day, position - 1), so no task
    has to sort a title's whole day.
    """
    from marquee.operators.ranking import number_within

    order = [F.col("loaded_at").asc(), F.col("num_votes").desc(), F.col("average_rating").asc()]
    numbered = number_within(rows, ["tconst", "as_of"], order, name="_pos")
    before = numbered.select("tconst", "as_of", (F.col("_pos") + 1).alias("_pos"),
                             F.col("num_votes").alias("prev_in_day"))
    return numbered.join(before, ["tconst", "as_of", "_pos"], "left").drop("_pos")


def vote_corrections(feed: DataFrame) -> DataFrame:
    """Updates whose vote count is lower than the title's previous update.

    Updates are ordered per title by ``as_of``, ``loaded_at`` and votes
    descending.  Ordering a title's whole history in one window would put a
    title with a large share of the feed into one task, so the order is
    taken day by day: within a day by window, and across days from the last
    update of the title's previous day, a per-(title, day) aggregate.
    """
    rows = (feed.where(F.col("num_votes").isNotNull())
            .select(*FEED_COLUMNS).distinct())
    within_day = _with_previous_in_day(rows)
    last_of_day = best_per_key(rows, ["tconst", "as_of"],
                               [("loaded_at", "desc"), ("num_votes", "asc")], ["num_votes"])
    by_day = Window.partitionBy("tconst").orderBy("as_of")
    prev_day_last = last_of_day.select(
        "tconst", "as_of", F.lag("num_votes").over(by_day).alias("prev_day_last"))
    previous = F.coalesce(F.col("prev_in_day"), F.col("prev_day_last"))
    return (within_day.join(prev_day_last, ["tconst", "as_of"])
            .where(F.col("num_votes") < previous)
            .select("tconst", "as_of", "loaded_at", previous.alias("previous_votes"), "num_votes"))


def feed_rating_volatility(feed: DataFrame) -> DataFrame:
    """How much each title's rating moves from day to day over the feed.

    A title's value on a day is its newest valid update for that day (latest
    delivery, then most votes, then highest rating).  Per title: the number
    of days with a value, their mean, sample standard deviation (null with a
    single day) and range.
    """
    daily = best_per_key(valid_updates(feed), ["tconst", "as_of"],
                         [("loaded_at", "desc"), ("num_votes", "desc"), ("average_rating", "desc")],
                         ["average_rating"])
    return daily.groupBy("tconst").agg(
        F.count("*").alias("days"),
        F.avg("average_rating").alias("mean_rating"),
        F.stddev_samp("average_rating").alias("rating_stddev"),
        (F.max("average_rating") - F.min("average_rating")).alias("rating_range"))


def rating_history(ratings: DataFrame, updates: DataFrame) -> DataFrame:
    """Each title's ratings as periods of unchanged values.

    The snapshot's value comes before all days of the feed (``valid_from`` null); a day's
    value is its latest delivery with both rating and votes.  ``valid_to`` is exclusive
    and null for the current period.
    """
    days = (updates.where("average_rating is not null and num_votes is not null and as_of is not null")
            .select("tconst", "as_of", "loaded_at", "average_rating", "num_votes")
            .unionByName(ratings, allowMissingColumns=True)
            .groupBy("tconst", "as_of").agg(F.max(F.struct("loaded_at", "num_votes", "average_rating")).alias("day"))
            .select("tconst", "as_of", F.struct("day.average_rating", "day.num_votes").alias("value")))
    in_order = Window.partitionBy("tconst").orderBy(F.col("as_of").asc_nulls_first())
    changes = days.withColumn("same", F.col("value").eqNullSafe(F.lag("value").over(in_order))).where("not same")
    return changes.select("tconst", F.col("as_of").alias("valid_from"), F.lead("as_of").over(in_order).alias("valid_to"), "value.*")


def rating_at_release(releases: DataFrame, ratings: DataFrame, updates: DataFrame) -> DataFrame:
    """The rating and votes each title had on the days its localised names were released.

    One row per distinct (title_id, ordering, released_on) with a known day.  Before the
    first day of the feed the snapshot's values hold; both are null for titles without
    any.  Each title's releases and periods of unchanged ratings are read once in order
    of time, and every release takes the value last seen, so none of them are paired.
    """
    periods = rating_history(ratings, updates).select(
        F.col("tconst").alias("title_id"), F.lit(None).cast("int").alias("ordering"), F.col("valid_from").alias("day"),
        F.lit(False).alias("released"), F.struct("average_rating", "num_votes").alias("value"))
    days = (releases.where("released_on is not null").select("title_id", "ordering", F.col("released_on").alias("day")).distinct()
            .withColumn("released", F.lit(True)))
    in_time = Window.partitionBy("title_id").orderBy(F.col("day").asc_nulls_first(), "released").rowsBetween(Window.unboundedPreceding, 0)
    return (periods.unionByName(days, allowMissingColumns=True)
            .withColumn("value", F.last("value", ignorenulls=True).over(in_time)).where("released")
            .select("title_id", "ordering", F.col("day").alias("released_on"), "value.average_rating", "value.num_votes"))


FEED_RATING_VOLATILITY_SQL = """
WITH d AS (SELECT * FROM (SELECT tconst, as_of, average_rating,
                                 row_number() OVER (PARTITION BY tconst, as_of
                                   ORDER BY loaded_at DESC, num_votes DESC, average_rating DESC) AS rn
                          FROM rating_feed WHERE average_rating IS NOT NULL AND num_votes IS NOT NULL)
           WHERE rn = 1)
SELECT tconst, count(*) AS days, avg(average_rating) AS mean_rating,
       stddev_samp(average_rating) AS rating_stddev, max(average_rating) - min(average_rating) AS rating_range
FROM d GROUP BY tconst
"""

UPSERT_RATINGS_FROM_FEED_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tconst
      ORDER BY as_of DESC, loaded_at DESC, num_votes DESC, average_rating DESC) AS rn
    FROM rating_feed WHERE average_rating IS NOT NULL AND num_votes IS NOT NULL) WHERE rn = 1)
SELECT coalesce(r.tconst, l.tconst) AS tconst,
       CASE WHEN l.tconst IS NOT NULL THEN l.average_rating ELSE r.average_rating END AS average_rating,
       CASE WHEN l.tconst IS NOT NULL THEN l.num_votes ELSE r.num_votes END AS num_votes,
       l.as_of
FROM title_ratings r FULL JOIN latest l ON r.tconst = l.tconst
"""

FEED_DAILY_SNAPSHOT_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tconst
      ORDER BY as_of DESC, loaded_at DESC, num_votes DESC, average_rating DESC) AS rn
    FROM rating_feed WHERE average_rating IS NOT NULL AND num_votes IS NOT NULL
      AND as_of <= DATE '2026-03-31' AND loaded_at < TIMESTAMPTZ '2026-04-01 00:00:00+00')
  WHERE rn = 1)
SELECT coalesce(r.tconst, l.tconst) AS tconst,
       CASE WHEN l.tconst IS NOT NULL THEN l.average_rating ELSE r.average_rating END AS average_rating,
       CASE WHEN l.tconst IS NOT NULL THEN l.num_votes ELSE r.num_votes END AS num_votes,
       l.as_of
FROM title_ratings r FULL JOIN latest l ON r.tconst = l.tconst
"""

RATING_TREND_PER_TITLE_SQL = """
WITH v AS (SELECT DISTINCT * FROM rating_feed WHERE average_rating IS NOT NULL AND num_votes IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY as_of, loaded_at, num_votes, average_rating) AS a,
             row_number() OVER (PARTITION BY tconst ORDER BY as_of DESC, loaded_at DESC, num_votes DESC,
                                average_rating DESC) AS z,
             count(*) OVER (PARTITION BY tconst) AS updates FROM v)
SELECT f.tconst, f.updates, f.as_of AS first_as_of, l.as_of AS last_as_of,
       l.average_rating - f.average_rating AS rating_change,
       CAST(l.num_votes AS BIGINT) - f.num_votes AS vote_change
FROM o f JOIN o l ON f.tconst = l.tconst AND f.a = 1 AND l.z = 1
"""

VOTE_CORRECTIONS_SQL = """
WITH v AS (SELECT DISTINCT * FROM rating_feed WHERE num_votes IS NOT NULL),
o AS (SELECT tconst, as_of, loaded_at, num_votes,
             lag(num_votes) OVER (PARTITION BY tconst ORDER BY as_of, loaded_at, num_votes DESC)
               AS previous_votes FROM v)
SELECT tconst, as_of, loaded_at, previous_votes, num_votes FROM o WHERE num_votes < previous_votes
"""

RATING_HISTORY_SQL = """
WITH v AS (
  SELECT tconst, NULL::DATE AS as_of, NULL::TIMESTAMP AS loaded_at, average_rating, num_votes FROM title_ratings
  UNION ALL
  SELECT tconst, as_of, loaded_at, average_rating, num_votes FROM rating_feed
  WHERE average_rating IS NOT NULL AND num_votes IS NOT NULL AND as_of IS NOT NULL),
d AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY tconst, as_of
  ORDER BY loaded_at DESC NULLS LAST, num_votes DESC NULLS LAST, average_rating DESC NULLS LAST) = 1),
c AS (SELECT *, lag(average_rating) OVER w AS r, lag(num_votes) OVER w AS n, row_number() OVER w AS i FROM d
  WINDOW w AS (PARTITION BY tconst ORDER BY as_of NULLS FIRST))
SELECT tconst, as_of AS valid_from, lead(as_of) OVER (PARTITION BY tconst ORDER BY as_of NULLS FIRST) AS valid_to,
  average_rating, num_votes
FROM c WHERE i = 1 OR average_rating IS DISTINCT FROM r OR num_votes IS DISTINCT FROM n
"""

RATING_AT_RELEASE_SQL = """
WITH r AS (SELECT DISTINCT title_id, ordering, released_on FROM aka_releases WHERE released_on IS NOT NULL),
f AS (SELECT r.*, u.average_rating, u.num_votes, u.tconst IS NOT NULL AS updated FROM r
      LEFT JOIN (SELECT * FROM rating_feed WHERE average_rating IS NOT NULL AND num_votes IS NOT NULL) u
        ON r.title_id = u.tconst AND u.as_of <= r.released_on
      QUALIFY row_number() OVER (PARTITION BY r.title_id, r.ordering, r.released_on
        ORDER BY u.as_of DESC NULLS LAST, u.loaded_at DESC, u.num_votes DESC, u.average_rating DESC) = 1)
SELECT title_id, ordering, released_on, CASE WHEN updated THEN f.average_rating ELSE s.average_rating END AS average_rating,
       CASE WHEN updated THEN f.num_votes ELSE s.num_votes END AS num_votes
FROM f LEFT JOIN (SELECT DISTINCT * FROM title_ratings) s ON title_id = s.tconst
"""
