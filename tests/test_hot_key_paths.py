"""Reports whose joins split hot keys off give the rows of plain SQL, the host person included."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, duck, rows_of, sql_rows
from marquee import jobs
from marquee.plans import described_reports, menu_reports, people


@pytest.mark.parametrize("run, sql", [
    (jobs.run_actor_roles, menu_reports.ACTOR_ROLES_SQL),
    (jobs.run_character_roles, described_reports.CHARACTER_ROLES_SQL),
    (jobs.run_person_filmography, people.PERSON_FILMOGRAPHY_SQL),
    (jobs.run_people_age_at_release, people.PEOPLE_AGE_AT_RELEASE_SQL),
])
def test_person_joins_with_split(spark, sf001, run, sql):
    assert_same_rows(rows_of(run(spark, sf001)), sql_rows(duck(sf001), sql))


def test_vote_corrections_with_balanced_ordering(spark, sf001):
    from marquee.plans import feed

    run = jobs.run_vote_corrections
    assert_same_rows(rows_of(run(spark, sf001)), sql_rows(duck(sf001), feed.VOTE_CORRECTIONS_SQL))
