"""Physical-plan properties the reports are designed around.

Filters and column pruning must reach the Parquet scan, per-group top-n
must be limited before the shuffle, global top-k must not sort the whole
input, and the reports must stay in the JVM (no Python evaluation) except
where Unicode normalisation needs it.
"""

from __future__ import annotations

import pytest

from marquee.plans import described_reports as d
from marquee.plans import feed, menu_reports as m, series
from marquee.sources.catalogue import Catalogue


def plan_of(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def cat(spark, sf001):
    return Catalogue(spark, sf001)


def test_filters_and_columns_reach_the_scan(cat, capsys):
    plan = plan_of(m.titles_in_region(cat.title_akas), capsys)
    assert "PushedFilters: [IsNotNull(region), EqualTo(region,UA)]" in plan
    assert "ReadSchema: struct<title:string,region:string>" in plan


def test_range_filter_is_pushed(cat, capsys):
    plan = plan_of(m.people_born_between(cat.name_basics), capsys)
    assert "GreaterThanOrEqual(birth_year,1800)" in plan and "LessThan(birth_year,1900)" in plan


def test_top_n_per_group_limits_before_the_shuffle(cat, capsys):
    plan = plan_of(m.top_rated_by_genre_string(cat.title_basics, cat.title_ratings), capsys)
    assert plan.count("WindowGroupLimit") >= 2
    plan = plan_of(d.popular_by_genre(cat.title_basics, cat.title_ratings), capsys)
    assert plan.count("WindowGroupLimit") >= 2


def test_global_top_k_takes_ordered(cat, capsys):
    plan = plan_of(m.highest_episode_numbers(cat.title_basics, cat.title_episode), capsys)
    assert "TakeOrderedAndProject" in plan


def test_aggregates_are_partial_before_the_shuffle(cat, capsys):
    plan = plan_of(d.series_episode_counts(cat.title_episode, cat.title_basics), capsys)
    assert "partial_count" in plan


def test_arg_max_is_an_aggregate_not_a_window(cat, capsys):
    plan = plan_of(feed.latest_valid_per_title(cat.rating_feed), capsys)
    assert "partial_min" in plan and "Window" not in plan
    plan = plan_of(series.best_episode_per_series(cat.title_episode, cat.title_ratings,
                                                  cat.title_basics), capsys)
    assert "Window" not in plan


@pytest.mark.parametrize("build", [
    lambda c: m.actor_roles(c.title_principals, c.name_basics, c.title_basics),
    lambda c: m.top_rated_by_decade_index(c.title_basics, c.title_ratings),
    lambda c: d.popular_by_genre(c.title_basics, c.title_ratings),
    lambda c: d.adult_titles_by_region(c.title_akas, c.title_basics),
])
def test_reports_stay_in_the_jvm(cat, capsys, build):
    plan = plan_of(build(cat), capsys)
    assert "EvalPython" not in plan


def test_hot_people_are_joined_where_their_credits_are(cat, capsys):
    """The hot keys are filters of the scan, and only the other credits pass a shuffle."""
    from marquee.operators.joins import split_hot_key_join

    credits = cat.title_principals.select("nconst", "tconst")
    joined = split_hot_key_join(credits, cat.name_basics.select("nconst", "primary_name"), "nconst", hot=["nm1"])
    plan = plan_of(joined, capsys)
    assert "PushedFilters: [IsNotNull(nconst), EqualTo(nconst,nm1)]" in plan
    assert "Not(EqualTo(nconst,nm1))" in plan and "BroadcastHashJoin" in plan and "Union" in plan
