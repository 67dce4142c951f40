"""Refreshing, merging, linking and comparing catalogue tables."""

from __future__ import annotations

import os
import re
import tempfile
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.plans import linking, merging, refresh, relational, report_files
from marquee.plans.changes import table_changes
from marquee.plans.documents import DOCUMENT_TABLES, sync_title_documents, title_documents
from marquee.plans.region_catalogues import write_region_catalogues
from marquee.plans.report_files import reports_from_dumps
from marquee.sources.catalogue import Catalogue
from marquee.sources.csv_sink import write_csv
from marquee.sources.releases import current_release


@pytest.fixture
def home(work_dir):
    return tempfile.mkdtemp(prefix="upkeep-", dir=work_dir)


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def norm(text):
    return re.sub("[ \t\n\r\x0b\x0c]+", " ", unicodedata.normalize("NFKC", text).lower()).strip(" ")


def rows(spark, root, table):
    return [r for r in set(Catalogue(spark, root).table(table).collect())]


def test_readers_see_one_refresh_as_a_whole(spark, data_root, home):
    with pytest.raises(FileNotFoundError):
        current_release(spark, home)
    odd, small = (os.path.join(data_root, name) for name in ("odd", "sf0.001"))
    first = jobs.run_refresh_catalogue(spark, odd, home).collect()
    at_first = current_release(spark, home)
    assert all(r.rows_read == r.rows_clean + r.rows_repeated + r.rows_quarantined for r in first)

    tables = {n: Catalogue(spark, small).table(n) for n in refresh.REFRESHED}
    tables["title_ratings"] = tables["title_ratings"].withColumn("tconst", F.concat("tconst", F.raise_error(F.lit("unreadable"))))
    with pytest.raises(Exception, match="unreadable"):
        refresh.refresh_catalogue(spark, tables, home)
    assert current_release(spark, home) == at_first
    assert len([f for f in os.listdir(home) if f.startswith("release-")]) == 1, "the failed load leaves nothing behind"

    jobs.run_refresh_catalogue(spark, small, home)
    after = current_release(spark, home)
    assert after != at_first
    assert jobs.run_rated_titles(spark, after).count() == jobs.run_rated_titles(spark, small).count()
    again = jobs.run_refresh_catalogue(spark, odd, home).collect()
    assert sorted(again) == sorted(first)


def works(spark, root):
    """Surviving key of every title."""
    groups, survivor = defaultdict(set), {}
    for t in rows(spark, root, "title_basics"):
        survivor[t.tconst] = t.tconst
        if t.title_type != "tvEpisode" and t.start_year is not None:
            groups[norm(t.primary_title), t.title_type, t.start_year].add(t.tconst)
    for keys in groups.values():
        survivor |= {k: min(keys) for k in keys}
    return survivor


def test_merged_titles(spark, root, home):
    survivor = works(spark, root)
    assert len(set(survivor.values())) < len(survivor)
    keys, people, names, episodes, votes = (defaultdict(set) for _ in range(5))
    for key, work in survivor.items():
        keys[work].add(key)
    for r in rows(spark, root, "title_principals"):
        people[survivor.get(r.tconst)].add(r.nconst)
    for r in rows(spark, root, "title_akas"):
        names[survivor.get(r.title_id)].add(r.title)
    for r in rows(spark, root, "title_episode"):
        episodes[survivor.get(r.parent_tconst)].add(r)
    for r in rows(spark, root, "title_ratings"):
        votes[survivor.get(r.tconst)].add(r)
    want = {}
    for work in keys:
        total = sum(r.num_votes for r in votes[work]) if votes[work] else None
        mean = sum(r.num_votes * r.average_rating for r in votes[work]) / total if total else None
        want[work] = (len(keys[work]), len(people[work]), len(names[work]), len(episodes[work]), mean and pytest.approx(mean), total)
    got = {r.tconst: tuple(r)[1:] for r in jobs.run_merge_duplicate_titles(spark, root, home).collect()}
    assert got == want

    merged, raw = Catalogue(spark, current_release(spark, home)), Catalogue(spark, root)
    for table, key in [("title_akas", "title_id"), ("title_principals", "tconst"), ("title_episode", "parent_tconst")]:
        moved = sorted(str(r.asDict() | {key: survivor.get(r[key], r[key])}) for r in raw.table(table).collect())
        assert sorted(str(r.asDict()) for r in merged.table(table).collect()) == moved
    assert {r.tconst for r in merged.title_basics.collect()} == set(keys)


def test_linked_titles(spark, root):
    basics = rows(spark, root, "title_basics")
    votes = {r.tconst: r.num_votes for r in rows(spark, root, "title_ratings")}
    years, named = {t.tconst: t.start_year for t in basics}, defaultdict(set)
    for key, name in [(t.tconst, n) for t in basics for n in (t.primary_title, t.original_title)] + [
            (a.title_id, a.title) for a in rows(spark, root, "title_akas")]:
        if name is not None and years.get(key) is not None:
            named[norm(name)].add(key)
    entries = [(i, f"\t{t.original_title or t.primary_title}  ".upper() if i % 2 else t.primary_title, 1990 + i % 40 if i % 5 else t.start_year)
               for i, t in enumerate(basics)] + [(-1, None, 2000), (-2, "Episode #1.1", None), (-3, "no such title", 2000)]
    want = {}
    for entry, name, year in entries:
        found = [k for k in named[norm(name)] if abs(years[k] - year) <= 1] if name and year else []
        want[entry] = (len(found), min(found, key=lambda k: (abs(years[k] - year), -(votes.get(k) or 0), k), default=None))
    c = Catalogue(spark, root)
    got = linking.link_titles(spark.createDataFrame(entries, "entry_id int, name string, year int"), c.title_basics, c.title_akas, c.title_ratings)
    assert {r.entry_id: (r.candidates, r.tconst) for r in got.collect()} == want


def test_a_common_name_is_not_matched_row_by_row(spark):
    """5,000 titles and 5,000 entries share name and year: 25 million pairs if they met."""
    ids = spark.range(5000).select(F.col("id").cast("string").alias("tconst"), F.lit("Pilot").alias("primary_title"),
                                   F.lit(None).cast("string").alias("original_title"), F.lit(2000).alias("start_year"))
    nothing = spark.createDataFrame([], "title_id string, title string, tconst string, num_votes int")
    entries = ids.select(F.col("tconst").alias("entry_id"), F.lit("PILOT").alias("name"), F.lit(2001).alias("year"))
    got = linking.link_titles(entries, ids, nothing, nothing).groupBy("candidates", "tconst").count().collect()
    assert list(map(tuple, got)) == [(5000, "0", 5000)]


def test_table_changes(spark):
    schema = "a int, tconst string, b string"
    old = [(1, "same", None), (1, "gone", "x"), (1, "edited", "x"), (None, "both", "x"), (2, "twice", "x"), (2, "twice", "x"), (3, None, "x")]
    new = [(1, "same", None), (1, "new", "x"), (1, "edited", "X"), (0, "both", None), (2, "twice", "x"), (4, None, "x")]
    got = table_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect()
    assert {r.tconst: (r.change, r.changed_columns) for r in got} == {
        "gone": ("removed", []), "new": ("added", []), "edited": ("changed", ["b"]), "both": ("changed", ["a", "b"])}


def test_merging_nothing(spark):
    basics = spark.createDataFrame([], "tconst string, title_type string, primary_title string, start_year int")
    assert merging.merged_keys(basics).collect() == []


def test_reports_from_dumps_never_touch_a_written_folder(spark, home):
    os.makedirs(f"{home}/task8")
    with pytest.raises(FileExistsError, match="task8"):
        reports_from_dumps(spark, f"{home}/none", home)
    assert os.listdir(home) == ["task8"]


# Made-up dumps: unknown values, a repeated credit and title key, a credit without its person.
DUMPS = {
    "title.basics.tsv": ["tt1\tmovie\tOne\tOne\t0\t1990\t1995\t130\tDrama", "tt2\tmovie\t\\N\tTwo\t0\t1990\t\\N\t\\N\t\\N",
                         "tt3\tmovie\tThree\tThree\t0\t1990\t1995\t10\tDrama", "tt3\tmovie\tThree\tThree\t0\t1990\t1995\t10\tDrama"],
    "title.akas.tsv": ["tt1\t1\t\\N\tUA\t\\N\t\\N\t\\N\t0", "tt1\t2\tOne\t\\N\t\\N\t\\N\t\\N\t0"],
    "name.basics.tsv": ["nm1\tAnn\t1850\t\\N\t\\N\t\\N", "nm2\t\\N\t1899\t\\N\t\\N\t\\N", "nm3\tBob\t\\N\t\\N\t\\N\t\\N"],
    "title.principals.tsv": ["tt1\t1\tnm1\tactor\t\\N\t[\"A\"]", "tt1\t1\tnm1\tactor\t\\N\t[\"A\"]", "tt2\t1\tnm3\tactor\t\\N\t[\"B\"]",
                             "tt3\t1\tnm3\tactor\t\\N\t[\"B\"]", "tt1\t2\tnm9\tactor\t\\N\t\\N", "tt1\t3\tnm2\tdirector\t\\N\t\\N"],
    "title.episode.tsv": ["tt2\ttt1\t1\t\\N"],
    "title.ratings.tsv": ["tt1\t7.5\t10", "tt2\t8.5\t10"]}


def test_reports_parse_a_dump_once_and_count_rows_as_they_write(spark, home, monkeypatch):
    plans = []

    def write_only(spark, df, path):
        plans.append(df._jdf.queryExecution().withCachedData().toString())
        write_csv(df, path)

    monkeypatch.setattr(report_files, "write_report", write_only)
    for folder, filled, want in (("some", True, [(1, 1), (2, 1), (1, 0), (5, 1), (2, 1), (1, 1), (1, 0), (2, 1)]), ("none", False, [(0, 0)] * 8)):
        os.makedirs(f"{home}/{folder}")
        for name, lines in DUMPS.items():
            with open(f"{home}/{folder}/{name}", "w") as f:
                f.write("\n".join(["header", *(lines if filled else [])]) + "\n")
        got = reports_from_dumps(spark, f"{home}/{folder}", f"{home}/{folder}-reports").collect()
        assert [(r.row_count, r.marker_rows) for r in got] == want
        assert not spark.sparkContext._jsc.getPersistentRDDs(), "nothing stays on the executors"
    assert all("InMemoryRelation" in plans[n - 1] for n in (2, 3, 4, 6, 7, 8))
    assert not re.search(r"(?m)^\W*Relation .*csv", plans[3]), "people, titles and credits are joined from what was parsed"


def test_jobs_go_on_in_the_same_folder(spark, sf0001, home):
    reports = jobs.run_run_all_reports(spark, sf0001, f"{home}/reports").collect()
    written = {n: os.stat(f"{home}/reports/{n}/_SUCCESS").st_mtime_ns for n in os.listdir(f"{home}/reports")}
    assert jobs.run_run_all_reports(spark, sf0001, f"{home}/reports").collect() == reports
    assert written == {n: os.stat(f"{home}/reports/{n}/_SUCCESS").st_mtime_ns for n in os.listdir(f"{home}/reports")}
    for run in (jobs.run_ingest_rating_feed, jobs.run_ingest_title_ratings, jobs.run_upsert_ratings_from_feed):
        first = run(spark, sf0001, f"{home}/{run.__name__}").count()
        assert run(spark, sf0001, f"{home}/{run.__name__}").count() == first
    assert sorted(n for n in os.listdir(f"{home}/run_ingest_title_ratings/clean")) == ["v=0", "v=1"]


def test_character_lists_are_read_as_a_whole(spark):
    from marquee.functions.text import character_list

    texts = {'["A"]': ["A"], ' [ "A" , "B\\"]" ] ': ["A", 'B"]'], "[]": [], "['A']": None, '["A",1]': None, '[{"a":1}]': None,
             '["A"] and ["B"]': None, "A": None, "\\N": None, '["' + "x" * 50_000 + '"]': ["x" * 50_000]}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", character_list("t").alias("names"))
    assert {r.t: r.names for r in rows.collect()} == texts


def test_an_index_follows_the_written_document_changes(spark, root, home):
    """Old documents with the changes applied are the new documents."""
    c = Catalogue(spark, root)
    old = {name: c.table(name) for name in DOCUMENT_TABLES}
    new = {**old, "title_basics": old["title_basics"].where("right(tconst, 1) <> '2'"),
           "title_akas": old["title_akas"].where("ordering <> 1"), "name_basics": old["name_basics"].where("right(nconst, 1) <> '3'")}
    old["title_basics"] = old["title_basics"].where("right(tconst, 1) <> '4'")
    found = sync_title_documents(spark, old, new, f"{home}/changes").collect()
    assert {r.change for r in found} == {"added", "removed", "changed"} and len({r.tconst for r in found}) == len(found)

    before, after = ({r.tconst: r for r in title_documents(*[t[name] for name in DOCUMENT_TABLES]).collect()} for t in (old, new))
    written = spark.read.parquet(f"{home}/changes")
    for row in written.select(*next(iter(after.values())).__fields__, "change").collect():
        if row.change == "removed":
            del before[row.tconst]
        else:
            assert (row.tconst in before) == (row.change == "changed") and before.get(row.tconst) != row[:-1]
            before[row.tconst] = row[:-1]
    assert before == after
    assert sync_title_documents(spark, new, new, f"{home}/none").count() == 0


def test_every_reference_finds_its_row(spark, root, home):
    report = {r.table_name: r for r in jobs.run_relational_catalogue(spark, root, home).collect()}
    tables = {name: spark.read.parquet(f"{current_release(spark, home)}/{name}.parquet") for name in report}
    assert len(tables) == 10 and all(t.count() == t.distinct().count() == report[name].row_count for name, t in tables.items())
    for target, key, references in (("titles", "tconst", [*relational.TITLE_KEYS, ("title_genres", "tconst"), ("credit_characters", "tconst")]),
                                    ("people", "nconst", [*relational.PERSON_KEYS, ("known_for", "nconst"), ("person_professions", "nconst")])):
        there = {r[0] for r in tables[target].select(key).collect()}
        for table, column in references:
            assert {r[0] for r in tables[table].select(column).collect()} - {None} <= there, (table, column)


def test_regions_of_any_text_have_a_folder(spark, home):
    # Made-up regions that folder names or type guessing could change.
    regions = ["", "007", "ua", "UA", "a/b=c %", "null", "__HIVE_DEFAULT_PARTITION__"]
    titles = spark.createDataFrame([(r, "tt1", " Name ", 7.5, None) for r in regions],
                                   "region string, tconst string, name string, average_rating double, num_votes int")
    back = write_region_catalogues(spark, titles, f"{home}/regions")
    assert sorted(back.collect()) == sorted(titles.collect())
    assert len([f for f in os.listdir(f"{home}/regions") if f.startswith("catalogue=region-")]) == len(regions)
