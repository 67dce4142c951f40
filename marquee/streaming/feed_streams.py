"""Structured Streaming jobs over the daily ratings feed.

The feed arrives as Parquet files in a folder, in delivery order.  Every job
here reads it as a stream with the declared schema, keeps its progress in a
checkpoint folder (so a restart resumes where it stopped, neither losing
nor repeating rows) and writes each micro-batch idempotently: a replayed
batch rewrites exactly what its first attempt wrote.

Redelivered rows are identical copies, including their delivery time.  Jobs
that must count each row once deduplicate batch by batch: ``distinct`` inside
the batch (combined in every map task, so even a row whose copies make up a
large share of the batch costs one row per task), then an anti-join against
the rows recorded by earlier batches for the same months of validity.  The
recorded rows are the job's own output, partitioned by batch and by month of
validity, so the check reads only the months the batch touches and needs no
streaming state.

Each ``start_*`` function starts the query and returns it; each
``read_*`` function reads the job's output table as it stands.
``run_*`` does both for a feed already in place, processing everything
available and stopping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.best import best_per_key
from marquee.operators.ranking import top_k_ranked
from marquee.plans.feed import FEED_COLUMNS, LATEST_FIRST, is_valid
from marquee.sources import versioned
from marquee.sources.files import child_names
from marquee.sources.schemas import RATING_FEED

MICROS_PER_DAY = 86_400 * 1_000_000
MICROS_PER_HOUR = 3_600 * 1_000_000

# A row is late when delivered this many days after midnight UTC of its day.
LATE_AFTER_DAYS = 2


def read_feed_stream(spark: SparkSession, folder: str, file_glob: str = "rating_feed*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed files in ``folder`` whose names match ``file_glob``, as a stream."""
    reader = spark.readStream.schema(RATING_FEED).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def _month(c: str = "as_of") -> Column:
    return F.date_format(c, "yyyy-MM")


def _recorded(spark: SparkSession, folders: list[str], before_batch: int, months: list) -> DataFrame:
    """Feed rows recorded under ``folders`` by batches before ``before_batch``
    for the given months of validity."""
    parts = []
    for folder in folders:
        if any(n.startswith("batch_id=") for n in child_names(spark, folder)):
            recorded = spark.read.schema(RECORDED_SCHEMA).parquet(folder)
            parts.append(recorded.where((F.col("batch_id") < before_batch)
                                        & F.col("as_of_month").isin(months))
                         .select(*FEED_COLUMNS))
    if not parts:
        return spark.createDataFrame([], RATING_FEED)
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    return out


def new_rows(batch: DataFrame, batch_id: int, recorded_in: list[str]) -> DataFrame:
    """The batch's distinct rows that no earlier batch recorded under ``recorded_in``.

    The months the batch touches are read on the Spark driver to prune the
    recorded rows; they are bounded by the feed's span of days.
    """
    spark = batch.sparkSession
    rows = batch.select(*FEED_COLUMNS).distinct()
    months = [r[0] for r in rows.select(_month().alias("m")).distinct().collect() if r[0] is not None]
    seen = _recorded(spark, recorded_in, batch_id, months)
    same = [rows[c].eqNullSafe(seen[c]) for c in FEED_COLUMNS]
    return rows.join(seen, same, "left_anti")


def _record(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write a batch's rows under ``folder``, partitioned by batch and month of
    validity; a replay of the batch replaces exactly its own earlier attempt."""
    (df.withColumn("as_of_month", _month()).write.mode("overwrite").partitionBy("as_of_month")
     .parquet(f"{folder}/batch_id={batch_id}"))


def midnight_after(days: int) -> Column:
    """Microseconds since the epoch of midnight UTC ``days`` after ``as_of``."""
    return (F.unix_date("as_of").cast("long") + days) * MICROS_PER_DAY


def is_late(days: int = LATE_AFTER_DAYS) -> Column:
    """Delivered at or after midnight UTC ``days`` days after the day of validity."""
    return F.unix_micros("loaded_at") >= midnight_after(days)


def _start(df: DataFrame, checkpoint: str, handler, trigger_once: bool) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


RECORDED_SCHEMA = T.StructType(RATING_FEED.fields + [T.StructField("batch_id", T.LongType()),
                                                     T.StructField("as_of_month", T.StringType())])


def _partitioned(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All batch partitions written under ``folder`` (empty when none yet)."""
    if not any(n.startswith("batch_id=") for n in child_names(spark, folder)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


# Clean ingest of the feed.

def start_ingest_rating_feed(stream: DataFrame, out_dir: str, checkpoint: str,
                             trigger_once: bool = False) -> StreamingQuery:
    """Append each distinct valid row to ``out_dir/clean`` once; rows missing a
    rating or a vote count go to ``out_dir/quarantine`` with a reason."""
    clean_dir, quarantine_dir = f"{out_dir}/clean", f"{out_dir}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_rows(batch, batch_id, [clean_dir, quarantine_dir]).persist()
        _record(fresh.where(is_valid()), clean_dir, batch_id)
        _record(fresh.where(~is_valid()).withColumn("reason", F.lit("missing rating or votes")),
                quarantine_dir, batch_id)
        fresh.unpersist()

    return _start(stream, checkpoint, handle, trigger_once)


def read_ingested_feed(spark: SparkSession, out_dir: str) -> DataFrame:
    return _partitioned(spark, f"{out_dir}/clean", RECORDED_SCHEMA).select(*FEED_COLUMNS)


def read_feed_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType(RECORDED_SCHEMA.fields + [T.StructField("reason", T.StringType())])
    return _partitioned(spark, f"{out_dir}/quarantine", schema).select(*FEED_COLUMNS, "reason")


# Latest valid rating per title, upserted batch by batch.

LATEST_SCHEMA = T.StructType([RATING_FEED[c] for c in
                              ("tconst", "average_rating", "num_votes", "as_of", "loaded_at")])


def start_stream_latest_ratings(stream: DataFrame, table_dir: str, checkpoint: str,
                                trigger_once: bool = False) -> StreamingQuery:
    """Keep a current-ratings table: per title, its newest valid row.

    Batch ``n`` merges its rows into version ``n - 1`` and writes version
    ``n``; a replay of batch ``n`` merges into the same version again.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = versioned.read_version(
            spark, table_dir, LATEST_SCHEMA, versioned.latest_version(spark, table_dir, below=batch_id))
        candidates = batch.where(is_valid()).select(*LATEST_SCHEMA.fieldNames()).unionByName(previous)
        merged = best_per_key(candidates, ["tconst"], LATEST_FIRST,
                              ["average_rating", "num_votes", "as_of", "loaded_at"])
        versioned.write_version(merged, table_dir, batch_id)

    return _start(stream, checkpoint, handle, trigger_once)


def read_latest_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    return versioned.read_current(spark, table_dir, LATEST_SCHEMA)


# Daily feed volume.

DAY_TITLE_SCHEMA = T.StructType([
    T.StructField("as_of", T.DateType()), T.StructField("tconst", T.StringType()),
    T.StructField("updates", T.LongType()), T.StructField("invalid", T.LongType()),
    T.StructField("late", T.LongType())])


def start_stream_daily_feed_volume(stream: DataFrame, out_dir: str, checkpoint: str,
                                   trigger_once: bool = False) -> StreamingQuery:
    """Record each batch's new distinct rows under ``out_dir/rows`` and their
    counts per (day, title) under ``out_dir/counts``: all, invalid and late.
    Summing the counts per day gives the daily volume."""
    rows_dir, counts_dir = f"{out_dir}/rows", f"{out_dir}/counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_rows(batch, batch_id, [rows_dir]).persist()
        _record(fresh, rows_dir, batch_id)
        counts = fresh.groupBy("as_of", "tconst").agg(
            F.count("*").alias("updates"),
            F.count(F.when(~is_valid(), True)).alias("invalid"),
            F.count(F.when(is_late(), True)).alias("late"))
        counts.write.mode("overwrite").parquet(f"{counts_dir}/batch_id={batch_id}")
        fresh.unpersist()

    return _start(stream, checkpoint, handle, trigger_once)


def read_daily_feed_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = _partitioned(spark, f"{out_dir}/counts", DAY_TITLE_SCHEMA)
    return parts.groupBy("as_of").agg(
        F.sum("updates").alias("updates"),
        F.count_distinct("tconst").alias("titles"),
        F.sum("invalid").alias("invalid"),
        F.sum("late").alias("late"))


# Vote gain per title.

GAIN_SCHEMA = T.StructType([
    T.StructField("tconst", T.StringType()), T.StructField("max_votes", T.IntegerType()),
    T.StructField("min_votes", T.IntegerType()), T.StructField("updates", T.LongType())])


def start_stream_vote_gain(stream: DataFrame, table_dir: str, checkpoint: str,
                           trigger_once: bool = False) -> StreamingQuery:
    """Keep per title the largest and smallest vote count seen and the number
    of rows with a vote count; merged batch by batch into numbered versions."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = versioned.read_version(
            spark, table_dir, GAIN_SCHEMA, versioned.latest_version(spark, table_dir, below=batch_id))
        partial = (batch.where(F.col("num_votes").isNotNull()).groupBy("tconst").agg(
            F.max("num_votes").alias("max_votes"), F.min("num_votes").alias("min_votes"),
            F.count("*").alias("updates")))
        merged = partial.unionByName(previous).groupBy("tconst").agg(
            F.max("max_votes").alias("max_votes"), F.min("min_votes").alias("min_votes"),
            F.sum("updates").alias("updates"))
        versioned.write_version(merged, table_dir, batch_id)

    return _start(stream, checkpoint, handle, trigger_once)


def read_vote_gain_leaders(spark: SparkSession, table_dir: str, n: int = 100) -> DataFrame:
    gains = versioned.read_current(spark, table_dir, GAIN_SCHEMA).select(
        "tconst", (F.col("max_votes").cast("long") - F.col("min_votes")).alias("gain"),
        F.col("updates").cast("long").alias("updates"))
    ranked = top_k_ranked(gains, [F.col("gain").desc(), F.col("tconst").asc()], n)
    return ranked.select("rank", "tconst", "gain", "updates")


# Late deliveries.

def late_rows(stream: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Rows delivered ``days`` or more days after midnight UTC of their day,
    with the whole hours of delay."""
    hours = F.floor((F.unix_micros("loaded_at") - midnight_after(0)) / MICROS_PER_HOUR).cast("long")
    return (stream.where(is_late(days))
            .select("tconst", "as_of", "loaded_at", "average_rating", "num_votes",
                    hours.alias("lateness_hours")))


def start_stream_late_updates(stream: DataFrame, out_dir: str, checkpoint: str,
                              trigger_once: bool = False) -> StreamingQuery:
    """Route each distinct late row to its own table under ``out_dir``.

    A copy of a late row is late too, so the late table itself is the record
    new late rows are checked against.
    """
    rows_dir = f"{out_dir}/rows"

    def handle(batch: DataFrame, batch_id: int) -> None:
        late = batch.where(is_late())
        _record(late_rows(new_rows(late, batch_id, [rows_dir])), rows_dir, batch_id)

    return _start(stream, checkpoint, handle, trigger_once)


LATE_SCHEMA = T.StructType([
    RATING_FEED["tconst"], RATING_FEED["as_of"], RATING_FEED["loaded_at"],
    RATING_FEED["average_rating"], RATING_FEED["num_votes"],
    T.StructField("lateness_hours", T.LongType()), T.StructField("batch_id", T.LongType()),
    T.StructField("as_of_month", T.StringType())])


def read_late_updates(spark: SparkSession, out_dir: str) -> DataFrame:
    return _partitioned(spark, f"{out_dir}/rows", LATE_SCHEMA).select(
        "tconst", "as_of", "loaded_at", "average_rating", "num_votes", "lateness_hours")


# Runs of quick updates.

BURST_SCHEMA = T.StructType([
    T.StructField("tconst", T.StringType()), T.StructField("first_loaded_at", T.TimestampType()),
    T.StructField("last_loaded_at", T.TimestampType()), T.StructField("updates", T.LongType()),
    T.StructField("lowest_rating", T.DoubleType()), T.StructField("highest_rating", T.DoubleType())])


def joined_bursts(bursts: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Runs of updates, joined where less than ``gap_minutes`` lie between them.

    Runs join to the same result in any order, so a late update may close the gap
    between two runs that were apart.
    """
    in_order = Window.partitionBy("tconst").orderBy("first_loaded_at", "last_loaded_at")
    before = F.max("last_loaded_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("first_loaded_at") - F.unix_micros(before) >= gap_minutes * 60_000_000
    numbered = bursts.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("run", F.sum("starts").over(in_order))
    return numbered.groupBy("tconst", "run").agg(
        F.min("first_loaded_at").alias("first_loaded_at"), F.max("last_loaded_at").alias("last_loaded_at"),
        F.sum("updates").alias("updates"), F.min("lowest_rating").alias("lowest_rating"),
        F.max("highest_rating").alias("highest_rating")).drop("run")


def start_stream_rating_bursts(stream: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = False,
                               gap_minutes: int = 60) -> StreamingQuery:
    """Keep all runs of updates per title current under ``out_dir/bursts``.

    Two updates belong to one run if less than ``gap_minutes`` lie between their
    deliveries.  Runs are kept as a table rather than as streaming state, which a
    watermark would have to cut: an update may come any time later and still count.
    Only titles with new updates are worked on; the runs of others are copied.
    """
    spark = stream.sparkSession
    rows_dir, bursts_dir = f"{out_dir}/rows", f"{out_dir}/bursts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_rows(batch.where(is_valid()), batch_id, [rows_dir]).persist()
        _record(fresh, rows_dir, batch_id)
        known = versioned.read_version(
            spark, bursts_dir, BURST_SCHEMA, versioned.latest_version(spark, bursts_dir, below=batch_id))
        single = fresh.select("tconst", F.col("loaded_at").alias("first_loaded_at"), F.col("loaded_at").alias("last_loaded_at"),
                              F.lit(1).cast("long").alias("updates"), F.col("average_rating").alias("lowest_rating"),
                              F.col("average_rating").alias("highest_rating"))
        updated = fresh.select("tconst").distinct()
        changed = joined_bursts(single.unionByName(known.join(updated, "tconst", "left_semi")), gap_minutes)
        versioned.write_version(changed.unionByName(known.join(updated, "tconst", "left_anti")), bursts_dir, batch_id)
        fresh.unpersist()

    return _start(stream, checkpoint, handle, trigger_once)


def read_rating_bursts(spark: SparkSession, out_dir: str, min_updates: int = 3) -> DataFrame:
    """Runs of at least ``min_updates`` updates, as they stand."""
    return versioned.read_current(spark, f"{out_dir}/bursts", BURST_SCHEMA).where(F.col("updates") >= min_updates)


# Run a job over a feed already in place.

def run_to_completion(start, spark: SparkSession, folder: str, work_dir: str,
                      file_glob: str = "rating_feed*.parquet",
                      max_files_per_trigger: int | None = None, **kwargs) -> None:
    """Start a job with ``work_dir/out`` and ``work_dir/checkpoint``, process
    every file available now, and wait for it to stop."""
    stream = read_feed_stream(spark, folder, file_glob, max_files_per_trigger)
    query = start(stream, f"{work_dir}/out", f"{work_dir}/checkpoint", trigger_once=True, **kwargs)
    _run(query)


# Each job's final result in SQL over the feed table, for cross-checking.

_LATE_SQL = ("epoch_us(loaded_at) >= (datediff('day', DATE '1970-01-01', as_of) + 2) "
             "* CAST(86400000000 AS BIGINT)")

INGEST_RATING_FEED_SQL = """
SELECT DISTINCT tconst, average_rating, num_votes, as_of, loaded_at FROM rating_feed
WHERE average_rating IS NOT NULL AND num_votes IS NOT NULL
"""

STREAM_LATEST_RATINGS_SQL = """
SELECT tconst, average_rating, num_votes, as_of, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tconst
      ORDER BY as_of DESC, loaded_at DESC, num_votes DESC, average_rating DESC) AS rn
  FROM rating_feed WHERE average_rating IS NOT NULL AND num_votes IS NOT NULL)
WHERE rn = 1
"""

STREAM_DAILY_FEED_VOLUME_SQL = f"""
SELECT as_of, count(*) AS updates, count(DISTINCT tconst) AS titles,
       count(*) FILTER (WHERE average_rating IS NULL OR num_votes IS NULL) AS invalid,
       count(*) FILTER (WHERE {_LATE_SQL}) AS late
FROM (SELECT DISTINCT * FROM rating_feed) GROUP BY as_of
"""

STREAM_VOTE_GAIN_LEADERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY gain DESC, tconst) AS INT) AS rank, tconst, gain, updates
FROM (SELECT tconst, CAST(max(num_votes) AS BIGINT) - min(num_votes) AS gain, count(*) AS updates
      FROM rating_feed WHERE num_votes IS NOT NULL GROUP BY tconst)
ORDER BY rank LIMIT 100
"""

STREAM_LATE_UPDATES_SQL = f"""
SELECT DISTINCT tconst, as_of, loaded_at, average_rating, num_votes,
       CAST(floor((epoch_us(loaded_at) - datediff('day', DATE '1970-01-01', as_of)
                   * CAST(86400000000 AS BIGINT)) / 3600000000) AS BIGINT) AS lateness_hours
FROM rating_feed WHERE {_LATE_SQL}
"""

STREAM_RATING_BURSTS_SQL = """
WITH v AS (SELECT DISTINCT * FROM rating_feed WHERE average_rating IS NOT NULL AND num_votes IS NOT NULL),
g AS (SELECT *, coalesce(epoch_us(loaded_at) - epoch_us(lag(loaded_at) OVER w) >= 3600000000, true) AS starts FROM v
      WINDOW w AS (PARTITION BY tconst ORDER BY loaded_at)),
b AS (SELECT *, sum(starts::INT) OVER (PARTITION BY tconst ORDER BY loaded_at RANGE UNBOUNDED PRECEDING) AS burst FROM g)
SELECT tconst, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at, count(*) AS updates,
       min(average_rating) AS lowest_rating, max(average_rating) AS highest_rating
FROM b GROUP BY tconst, burst HAVING count(*) >= 3
"""
