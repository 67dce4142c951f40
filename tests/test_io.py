"""Readers, writers, numbered versions, ingest quarantine and the report runner."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from marquee import jobs
from marquee.plans import ingest, menu_reports
from marquee.plans.report_files import run_menu_reports
from marquee.sources import versioned
from marquee.sources.catalogue import Catalogue, read_tsv_dump
from marquee.sources.csv_sink import read_csv, write_csv


def _write(path: str, lines: list[str]) -> str:
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


@pytest.fixture
def tmp(work_dir):
    return tempfile.mkdtemp(prefix="io-", dir=work_dir)


HEADER = "tconst\tordering\tnconst\tcategory\tjob\tcharacters"


def test_tsv_dialects(spark, tmp):
    path = _write(os.path.join(tmp, "title.principals.tsv"), [
        HEADER,
        "a\t1\t\\N\tactor\t\\N\tend",
        "b\t\t\tactor\t\tend",
        'c\t3\tn3\t"open quote\tx\tend',
        "d\t4\tn4\tself\tx\t[\"A\",\"B\"]",
        "e\t5\tn5\tactor",
        "f\tsix\tn6\tactor\tx\tend",
    ])
    raw = {r.tconst: r for r in read_tsv_dump(spark, path, "title_principals", dialect="raw").collect()}
    clean = {r.tconst: r for r in read_tsv_dump(spark, path, "title_principals").collect()}
    assert raw["a"].nconst == "\\N" and clean["a"].nconst is None
    assert raw["b"].ordering is None and raw["b"].nconst is None
    assert clean["c"].category == '"open quote' and clean["c"].characters == "end"
    assert raw["c"].category.startswith("open quote")
    assert clean["d"].characters == '["A","B"]'
    assert clean["e"].job is None and clean["e"].characters is None
    assert clean["f"].ordering is None and clean["f"].category == "actor"


def test_raw_dumps_keep_the_null_marker_as_a_group(spark, tmp):
    _write(os.path.join(tmp, "title.akas.tsv"), [
        "titleId\tordering\ttitle\tregion\tlanguage\ttypes\tattributes\tisOriginalTitle",
        "t1\t1\tA\t\\N\t\\N\t\\N\t\\N\t1", "t1\t2\tB\tUA\tuk\t\\N\t\\N\t0", "t2\t1\tC\t\\N\t\\N\t\\N\t\\N\t1"])
    _write(os.path.join(tmp, "title.basics.tsv"), [
        "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres",
        "t1\tmovie\tA\tA\t0\t1999\t\\N\t90\t\\N", "t2\tmovie\tC\tC\t0\t1999\t\\N\t90\tDrama"])
    _write(os.path.join(tmp, "title.ratings.tsv"), ["tconst\taverageRating\tnumVotes", "t1\t7.5\t10", "t2\t8.0\t20"])

    def reports(**how):
        c = Catalogue(spark, tmp, "tsv", **how)
        regions = {r.region: r["count"] for r in menu_reports.smallest_regions(c.title_akas).collect()}
        return regions, {r.genres for r in menu_reports.top_rated_by_genre_string(c.title_basics, c.title_ratings).collect()}

    assert reports(dialect="raw") == ({"\\N": 2, "UA": 1}, {"\\N", "Drama"})
    assert reports() == ({None: 2, "UA": 1}, {"Drama"})


def test_a_report_is_written_where_the_caller_says_and_never_over_a_folder(spark, sf0001, tmp):
    out = os.path.join(tmp, "regions")
    rows = jobs.run_smallest_regions(spark, sf0001, out).collect()
    assert rows and os.path.exists(os.path.join(out, "_SUCCESS"))
    with pytest.raises(AnalysisException):
        jobs.run_smallest_regions(spark, sf0001, out)


def test_csv_round_trip_keeps_every_value(spark, tmp):
    schema = T.StructType([T.StructField("s", T.StringType()), T.StructField("n", T.IntegerType()),
                           T.StructField("x", T.DoubleType())])
    # Made-up strings chosen to break naive CSV: padding, quotes, separators, line breaks.
    rows = [(" pad, ", 1, 1.5), ('say "hi"', 2, -0.1), ("", 3, None), (None, None, 7.25),
            ("line\nbreak", 5, 1e-9), ("back\\slash", 6, 2.0), ("Ünïcödé 日本", 7, 0.0)]
    df = spark.createDataFrame(rows, schema)
    out = os.path.join(tmp, "round_trip")
    write_csv(df, out)
    back = read_csv(spark, out, schema)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
    with pytest.raises(Exception):
        write_csv(df, out)


def test_versioned_publish_switches_whole_tables(spark, tmp):
    schema = T.StructType([T.StructField("k", T.IntegerType())])
    table_dir = os.path.join(tmp, "versions")
    assert versioned.read_current(spark, table_dir, schema).count() == 0
    versioned.publish(spark, spark.createDataFrame([(1,), (2,)], schema), table_dir)
    versioned.publish(spark, spark.createDataFrame([(3,)], schema), table_dir)
    assert versioned.complete_versions(spark, table_dir) == [0, 1]
    assert [r.k for r in versioned.read_current(spark, table_dir, schema).collect()] == [3]


def test_ingest_quarantines_unreadable_and_keyless_rows(spark, tmp):
    # Made-up ratings dump: one unparsable rating, one row without a key, one repeat.
    path = _write(os.path.join(tmp, "title.ratings.tsv"), [
        "tconst\taverageRating\tnumVotes",
        "tt0000001\t7.5\t10",
        "tt0000001\t7.5\t10",
        "tt0000002\tabc\t12",
        "\\N\t6.0\t30",
        "tt0000003\t\\N\t40",
    ])
    raw = ingest.read_raw_dump(spark, path, "title_ratings")
    clean, quarantine = ingest.ingest_table(spark, raw, "title_ratings", os.path.join(tmp, "ratings"))
    assert sorted(tuple(r) for r in clean.collect()) == [("tt0000001", 7.5, 10), ("tt0000003", None, 40)]
    reasons = sorted(r.reason for r in quarantine.collect())
    assert reasons == ["does not fit the declared types", "missing key"]


def test_ingest_normalises_markers_only(spark):
    raw = spark.createDataFrame(
        [("tt1", "movie", " Padded ", "\\N", 0, 2000, None, 90, "null"),
         ("tt2", "movie", "X", "X", 0, 2001, None, 90, "\\N"),
         ("tt2", "movie", "X", "X", 0, 2001, None, 90, "\\N")],
        "tconst string, title_type string, primary_title string, original_title string, "
        "is_adult int, start_year int, end_year int, runtime_minutes int, genres string")
    clean, quarantine = ingest.split_clean(raw, "title_basics")
    got = sorted(tuple(r) for r in clean.collect())
    assert got == [("tt1", "movie", " Padded ", None, 0, 2000, None, 90, None),
                   ("tt2", "movie", "X", "X", 0, 2001, None, 90, None)]
    assert quarantine.count() == 0


def test_menu_reports_resume_after_a_stop(spark, sf0001, tmp, monkeypatch):
    catalogue = Catalogue(spark, sf0001)
    clean_counts = {r.report: r.row_count for r in
                 run_menu_reports(spark, catalogue, os.path.join(tmp, "clean_run")).collect()}
    assert sorted(clean_counts) == list(range(1, 9))

    out = os.path.join(tmp, "stopped_run")
    broken = dict(menu_reports.MENU)

    def stop(_):
        raise RuntimeError("stopped")

    broken[5] = (broken[5][0], stop)
    monkeypatch.setattr(menu_reports, "MENU", broken)
    with pytest.raises(RuntimeError):
        run_menu_reports(spark, catalogue, out)
    monkeypatch.undo()
    written_before = {n: os.path.getmtime(os.path.join(out, f"task{n}")) for n in range(1, 5)}
    assert not os.path.exists(os.path.join(out, "task5"))

    resumed = {r.report: r.row_count for r in run_menu_reports(spark, catalogue, out).collect()}
    assert resumed == clean_counts
    for n, mtime in written_before.items():
        assert os.path.getmtime(os.path.join(out, f"task{n}")) == mtime
    again = {r.report: r.row_count for r in run_menu_reports(spark, catalogue, out).collect()}
    assert again == clean_counts


def test_feed_merge_replaces_the_table_and_is_idempotent(spark, sf001, tmp):
    from conftest import assert_same_rows, duck, rows_of, sql_rows
    from marquee.plans import feed

    c = Catalogue(spark, sf001)
    table_dir = os.path.join(tmp, "ratings")
    first, ignored = feed.merge_feed_into_ratings_table(spark, table_dir, c.rating_feed, c.title_ratings)
    assert ignored == c.rating_feed.where("average_rating IS NULL OR num_votes IS NULL").count()
    assert_same_rows(rows_of(first), sql_rows(duck(sf001), feed.UPSERT_RATINGS_FROM_FEED_SQL))
    again, _ = feed.merge_feed_into_ratings_table(spark, table_dir, c.rating_feed)
    assert versioned.complete_versions(spark, table_dir) == [0, 1]
    assert_same_rows(rows_of(again), rows_of(first))


def test_feed_daily_snapshot_at_another_day(spark, sf001):
    import datetime as dt

    from conftest import assert_same_rows, duck, rows_of, sql_rows
    from marquee.plans import feed

    c = Catalogue(spark, sf001)
    got = rows_of(feed.feed_daily_snapshot(c.title_ratings, c.rating_feed, dt.date(2026, 2, 14)))
    sql = feed.FEED_DAILY_SNAPSHOT_SQL.replace("2026-03-31", "2026-02-14").replace(
        "2026-04-01 00:00:00+00", "2026-02-15 00:00:00+00")
    assert "2026-02-14" in sql and "2026-02-15" in sql
    assert_same_rows(got, sql_rows(duck(sf001), sql))


def test_merging_the_feed_in_parts_gives_the_table_of_one_merge(spark, tmp_path):
    import datetime as dt

    from marquee.plans import feed

    def row(title, rating, votes, hour):
        return title, rating, votes, dt.date(2026, 1, 5), dt.datetime(2026, 1, 6, hour)

    rows = [row("tt1", 8.0, 200, 12), row("tt1", 7.0, 100, 3), row("tt2", 5.0, 9, 4), row("tt2", 5.0, 11, 4), row("tt1", None, 1, 20)]
    names = "tconst string, average_rating double, num_votes int, as_of date, loaded_at timestamp"
    start = spark.createDataFrame([("tt1", 1.0, 5), ("tt3", 2.0, 6)], "tconst string, average_rating double, num_votes int")
    want = None
    for i, parts in enumerate([[rows], [rows[:1], rows[1:]], [rows[3:], rows[2:3], rows[1:2], rows[:1]]]):
        for part in parts:
            table, _ = feed.merge_feed_into_ratings_table(spark, f"{tmp_path}/table{i}", spark.createDataFrame(part, names), start)
        got = sorted(map(tuple, table.collect()))
        want = want or got
        assert got == want and table.columns == ["tconst", "average_rating", "num_votes", "as_of"]
    assert want[0][1:3] == (8.0, 200)


def test_a_failed_report_leaves_no_folder(spark, sf0001, tmp_path, monkeypatch):
    from marquee.plans import menu_reports
    from marquee.sources.catalogue import Catalogue

    name, build = menu_reports.MENU[5]
    broken = dict(menu_reports.MENU)
    broken[5] = (name, lambda c: build(c).selectExpr("*", "CAST(raise_error('stopped while writing') AS STRING) AS x"))
    monkeypatch.setattr(menu_reports, "MENU", broken)
    with pytest.raises(Exception, match="stopped while writing"):
        run_menu_reports(spark, Catalogue(spark, sf0001), str(tmp_path))
    assert sorted(os.listdir(tmp_path)) == ["task1", "task2", "task3", "task4"]
    # Finished reports are not built again, so they need no function.
    finished = {n: (label, build if n == 5 else make if n > 5 else None) for n, (label, make) in broken.items()}
    monkeypatch.setattr(menu_reports, "MENU", finished)
    run_menu_reports(spark, Catalogue(spark, sf0001), str(tmp_path))
    assert sorted(os.listdir(tmp_path)) == [f"task{i}" for i in range(1, 9)]
