"""Credit jobs keep their work in step with the credits."""

from __future__ import annotations

import re

import pytest

from marquee.operators import joins
from marquee.plans import documents, people
from marquee.sources.catalogue import Catalogue


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_busy_people_are_looked_for_once_in_two_deliveries(spark, sf0001, tmp_path, monkeypatch):
    looked = []
    monkeypatch.setattr(documents, "hot_list", lambda *args: looked.append(args) or ["nm0"])
    monkeypatch.setattr(joins, "hot_list", lambda *args: looked.append(args) or [])
    tables = {name: Catalogue(spark, sf0001).table(name) for name in documents.DOCUMENT_TABLES}
    assert documents.sync_title_documents(spark, tables, tables, f"{tmp_path}/changes").count() == 0
    assert len(looked) == 1


def test_documents_of_odd_rows(spark):
    """Equal title rows give one document, different ones a document each, also without a key."""
    basics = [("tt1", "movie", "\\N", 2000, "A,A"), ("tt1", "movie", "\\N", 2000, "A,A"), ("tt1", "movie", None, 2000, "A,A"),
              ("\\N", "movie", "X", None, None), (None, "movie", "X", None, None)]
    credits = [("tt1", 1, "nm1", "actor", None), ("tt1", 1, "nm1", "actor", "\\N"), ("tt1", 2, None, "self", None), (None, 1, "nm1", "actor", None)]
    tables = [(basics, "tconst string, title_type string, primary_title string, start_year int, genres string"),
              ([("tt1", None, 5)], "tconst string, average_rating double, num_votes int"),
              ([], "tconst string, parent_tconst string, season_number int, episode_number int"),
              ([("tt1", None, "One"), ("tt1", "\\N", "One")], "title_id string, region string, title string"),
              (credits, "tconst string, ordering int, nconst string, category string, characters string"),
              ([("nm1", "Ann"), ("nm1", "Ann")], "nconst string, primary_name string")]
    one = ("tt1", "movie", None, 2000, ["A"], None, 5, None, None, None, [(None, "One")], [(1, "nm1", "Ann", "actor", None), (2, None, None, "self", None)])
    none = (None, "movie", "X", None, [], None, None, None, None, None, [], [])
    got = [tuple(r) for r in documents.title_documents(*[spark.createDataFrame(*t) for t in tables]).collect()]
    assert sorted(got, key=lambda r: r[0] or "") == [none, none, one, one]
