"""Feed streaming jobs across several batches and a restart.

The feed is cut, in delivery order, into five files.  Each job first sees
two files, stops, and is started again on the same checkpoint after the
other three arrive.  Its final output must equal the whole-feed SQL: no
row lost or counted twice, and redelivered copies that fall into different
batches kept once.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, duck, rows_of, sql_rows
from marquee.streaming import feed_streams as fs

JOBS = {
    "ingest_rating_feed": (fs.start_ingest_rating_feed, fs.read_ingested_feed, fs.INGEST_RATING_FEED_SQL),
    "stream_latest_ratings": (fs.start_stream_latest_ratings, fs.read_latest_ratings,
                              fs.STREAM_LATEST_RATINGS_SQL),
    "stream_daily_feed_volume": (fs.start_stream_daily_feed_volume, fs.read_daily_feed_volume,
                                 fs.STREAM_DAILY_FEED_VOLUME_SQL),
    "stream_vote_gain_leaders": (fs.start_stream_vote_gain, fs.read_vote_gain_leaders,
                                 fs.STREAM_VOTE_GAIN_LEADERS_SQL),
    "stream_rating_bursts": (fs.start_stream_rating_bursts, fs.read_rating_bursts, fs.STREAM_RATING_BURSTS_SQL),
    "stream_late_updates": (fs.start_stream_late_updates, fs.read_late_updates,
                            fs.STREAM_LATE_UPDATES_SQL),
}


@pytest.fixture(scope="module")
def feed_parts(sf001, work_dir):
    feed = pq.read_table(f"{sf001}/rating_feed.parquet")
    folder = tempfile.mkdtemp(prefix="feed-parts-", dir=work_dir)
    n, parts = feed.num_rows, 5
    bounds = [n * i // parts for i in range(parts + 1)]
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(feed.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        files.append(path)
    return files


@pytest.mark.parametrize("name", sorted(JOBS))
def test_resumes_after_stop(spark, sf001, work_dir, feed_parts, name):
    start, read, sql = JOBS[name]
    job_dir = tempfile.mkdtemp(prefix=f"{name}-", dir=work_dir)
    incoming = os.path.join(job_dir, "incoming")
    os.makedirs(incoming)
    out, checkpoint = os.path.join(job_dir, "out"), os.path.join(job_dir, "checkpoint")

    def deliver(paths):
        for p in paths:
            os.link(p, os.path.join(incoming, "rating_feed-" + os.path.basename(p)))

    def run_available():
        stream = fs.read_feed_stream(spark, incoming, max_files_per_trigger=1)
        start(stream, out, checkpoint, trigger_once=True).awaitTermination()

    deliver(feed_parts[:2])
    run_available()
    deliver(feed_parts[2:])
    run_available()

    got = rows_of(read(spark, out))
    want = sql_rows(duck(sf001), sql)
    assert_same_rows(got, want, ordered=name == "stream_vote_gain_leaders")


def test_replayed_batch_is_idempotent(spark, sf001, work_dir, feed_parts):
    """Running a batch's handler twice, as a restart does, changes nothing."""
    from marquee.sources import versioned
    from marquee.sources.schemas import RATING_FEED

    table_dir = tempfile.mkdtemp(prefix="latest-replay-", dir=work_dir)
    batch = spark.read.schema(RATING_FEED).parquet(feed_parts[0])
    captured = {}

    class Capture:
        def foreachBatch(self, handler):
            captured["handler"] = handler
            return self

        def option(self, *args):
            return self

        def trigger(self, **kwargs):
            return self

        def start(self):
            return None

    class FakeStream:
        sparkSession = spark

        @property
        def writeStream(self):
            return Capture()

    fs.start_stream_latest_ratings(FakeStream(), table_dir, "unused")
    handler = captured["handler"]
    handler(batch, 0)
    first = rows_of(fs.read_latest_ratings(spark, table_dir))
    handler(batch, 0)
    assert versioned.complete_versions(spark, table_dir) == [0]
    assert_same_rows(rows_of(fs.read_latest_ratings(spark, table_dir)), first)


def test_copies_across_batches_are_kept_once(spark, work_dir):
    import datetime as dt

    import pyarrow as pa

    # Made-up feed rows: one row delivered 300 times over three files, the
    # last copies months after the original, next to two ordinary rows.
    utc = dt.timezone.utc
    hot = ("tt0000001", 7.5, 100, dt.date(2026, 1, 5), dt.datetime(2026, 1, 6, 3, 0, tzinfo=utc))
    other = ("tt0000002", None, 12, dt.date(2026, 1, 5), dt.datetime(2026, 1, 9, 1, 0, tzinfo=utc))
    later = ("tt0000003", 6.0, 40, dt.date(2026, 5, 1), dt.datetime(2026, 5, 2, 8, 0, tzinfo=utc))
    files = [[hot] * 100 + [other], [hot] * 100, [hot] * 100 + [later, other]]
    job_dir = tempfile.mkdtemp(prefix="copies-", dir=work_dir)
    incoming = os.path.join(job_dir, "incoming")
    os.makedirs(incoming)
    schema = pa.schema([("tconst", pa.string()), ("average_rating", pa.float64()),
                        ("num_votes", pa.int32()), ("as_of", pa.date32()),
                        ("loaded_at", pa.timestamp("us", tz="UTC"))])
    for i, rows in enumerate(files):
        table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
        pq.write_table(table, os.path.join(incoming, f"rating_feed-{i}.parquet"))
    out, checkpoint = os.path.join(job_dir, "out"), os.path.join(job_dir, "checkpoint")
    stream = fs.read_feed_stream(spark, incoming, max_files_per_trigger=1)
    fs.start_ingest_rating_feed(stream, out, checkpoint, trigger_once=True).awaitTermination()
    clean = sorted(r.tconst for r in fs.read_ingested_feed(spark, out).collect())
    quarantined = [(r.tconst, r.reason) for r in fs.read_feed_quarantine(spark, out).collect()]
    assert clean == ["tt0000001", "tt0000003"]
    assert quarantined == [("tt0000002", "missing rating or votes")]


def test_a_late_update_joins_two_bursts(spark):
    """Updates 50 minutes apart are one run, 60 minutes are two; the last row closes the gap between them."""
    import datetime as dt

    def rows(*minutes):
        at = [dt.datetime(2026, 1, 1) + dt.timedelta(minutes=m) for m in minutes]
        return spark.createDataFrame([("t", a, a, 1, 5.0 + i, 5.0 + i) for i, a in enumerate(at)], fs.BURST_SCHEMA)

    apart = fs.joined_bursts(rows(0, 50, 110, 160))
    assert sorted(r.updates for r in apart.collect()) == [2, 2]
    joined = fs.joined_bursts(apart.unionByName(rows(80))).collect()
    assert [(r.updates, r.lowest_rating, r.highest_rating) for r in joined] == [(5, 5.0, 8.0)]
