"""The menu reports on a catalogue small enough to work out by hand.

The rows cover the boundaries (1799/1800/1899/1900, runtimes 120/121),
null and ``null`` genres, ties at a cut, repeated rows, credits and
episodes whose title or person is missing, a lower-case region, and the
places where the coded and the described reports differ.
"""

from __future__ import annotations

import pytest

from marquee.plans import described_reports as d
from marquee.plans import menu_reports as m
from marquee.sources.schemas import (NAME_BASICS, TITLE_AKAS, TITLE_BASICS, TITLE_EPISODE,
                                     TITLE_PRINCIPALS, TITLE_RATINGS)

N = None


def _frame(spark, schema, cols, rows):
    full = [tuple(dict(zip(cols, r)).get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def cat(spark):
    # A made-up miniature catalogue; titles and names are invented for the test.
    basics = _frame(spark, TITLE_BASICS,
                    ["tconst", "title_type", "primary_title", "is_adult", "start_year", "end_year",
                     "runtime_minutes", "genres"],
                    [("t1", "movie", "Exact", 0, 1999, N, 120, "Drama"),
                     ("t2", "movie", "Long", 1, 2000, N, 121, "Comedy,Drama"),
                     ("t3", "tvMovie", "Telefilm", 0, 2005, N, 200, "null"),
                     ("t4", "tvSeries", "Old", 0, 1910, 1915, N, "Drama"),
                     ("t5", "tvSeries", "New", 0, 2008, 2019, 45, "Drama"),
                     ("t6", "tvEpisode", "Pilot", 0, 2008, N, 45, N),
                     ("t7", "tvEpisode", "Finale", 0, N, 2019, 45, "Drama,Comedy"),
                     ("t8", "tvEpisode", "Lost", 0, 1910, N, N, N)])
    ratings = _frame(spark, TITLE_RATINGS, ["tconst", "average_rating", "num_votes"],
                     [("t1", 8.0, 10), ("t2", 7.0, 50), ("t3", 9.9, 5), ("t4", 8.0, 100),
                      ("t5", 9.0, 900), ("t6", 6.0, 7), ("t7", 9.5, 20)])
    episodes = _frame(spark, TITLE_EPISODE, ["tconst", "parent_tconst", "episode_number"],
                      [("t6", "t5", 1), ("t7", "t5", 99), ("t8", "t4", N), ("t9", "t5", 500)])
    akas = _frame(spark, TITLE_AKAS, ["title_id", "title", "region", "language"],
                  [("t1", "Точно", "UA", N), ("t2", "Довгий", "UA", "uk"), ("t2", "Довгий", "UA", "uk"),
                   ("t2", "Dovhyi", "CA", "uk"), ("t2", "Long", N, N), ("t4", "Old", "ua", "en")])
    names = _frame(spark, NAME_BASICS, ["nconst", "primary_name", "birth_year"],
                   [("n1", "A", 1799), ("n2", "B", 1800), ("n3", "C", 1899), ("n4", "D", 1900),
                    ("n5", "E", N)])
    principals = _frame(spark, TITLE_PRINCIPALS, ["tconst", "nconst", "category", "characters"],
                        [("t1", "n1", "actor", "Hero"), ("t1", "n2", "actress", "Lead"),
                         ("t1", "n9", "actor", "Extra"), ("t2", "n3", "actor", N),
                         ("t2", "n4", "director", N), ("t9", "n1", "actor", "Ghost")])
    return dict(basics=basics, ratings=ratings, episodes=episodes, akas=akas, names=names,
                principals=principals)


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def seq(df):
    return [tuple(r) for r in df.collect()]


def test_titles_in_region(cat):
    assert bag(m.titles_in_region(cat["akas"])) == sorted(
        [("Точно", "UA"), ("Довгий", "UA"), ("Довгий", "UA")], key=repr)


def test_people_born_between(cat):
    assert bag(m.people_born_between(cat["names"])) == [("B", 1800), ("C", 1899)]


def test_long_movies(cat):
    assert bag(m.long_movies(cat["basics"])) == [("Long", "movie", 121)]


def test_actor_roles(cat):
    got = bag(m.actor_roles(cat["principals"], cat["names"], cat["basics"]))
    assert got == sorted([("A", "actor", "Hero", "Exact"), ("C", "actor", None, "Long")], key=repr)


def test_smallest_regions_order(cat):
    assert seq(m.smallest_regions(cat["akas"])) == [("UA", 3), (None, 1), ("CA", 1), ("ua", 1)]


def test_smallest_regions_keeps_the_smallest(cat):
    # With a cut of two, the largest region is the one that falls away.
    assert seq(m.smallest_regions(cat["akas"], n=2)) == [(None, 1), ("CA", 1)]


def test_highest_episode_numbers(cat):
    got = seq(m.highest_episode_numbers(cat["basics"], cat["episodes"]))
    assert got == [("Finale", 99), ("Pilot", 1), ("Lost", None)]


def test_top_rated_by_decade_index(cat):
    got = bag(m.top_rated_by_decade_index(cat["basics"], cat["ratings"]))
    assert got == [("New", 2, 9.0, 1), ("Old", 2, 8.0, 2)]


def test_top_rated_by_genre_string(cat):
    got = bag(m.top_rated_by_genre_string(cat["basics"], cat["ratings"]))
    assert got == sorted([("New", "Drama", 9.0, 1), ("Exact", "Drama", 8.0, 2), ("Old", "Drama", 8.0, 3),
                          ("Long", "Comedy,Drama", 7.0, 1), ("Finale", "Drama,Comedy", 9.5, 1)], key=repr)


def test_titles_in_language(cat):
    got = bag(d.titles_in_language(cat["akas"]))
    assert got == sorted([("Довгий", "UA", "uk"), ("Довгий", "UA", "uk"), ("Dovhyi", "CA", "uk")], key=repr)


def test_character_roles(cat):
    got = bag(d.character_roles(cat["principals"], cat["names"], cat["basics"]))
    assert got == [("A", "actor", "Hero", "Exact"), ("B", "actress", "Lead", "Exact")]


def test_adult_titles_by_region(cat):
    assert seq(d.adult_titles_by_region(cat["akas"], cat["basics"])) == [("CA", 1), ("UA", 1)]


def test_series_episode_counts(cat):
    got = seq(d.series_episode_counts(cat["episodes"], cat["basics"]))
    assert got == [("t5", "New", 3), ("t4", "Old", 1)]


def test_popular_by_decade(cat):
    got = bag(d.popular_by_decade(cat["basics"], cat["ratings"]))
    assert got == sorted([("Old", 1910, 8.0, 100, 1), ("Exact", 1990, 8.0, 10, 1),
                          ("Telefilm", 2000, 9.9, 5, 1), ("New", 2000, 9.0, 900, 2),
                          ("Long", 2000, 7.0, 50, 3), ("Pilot", 2000, 6.0, 7, 4)], key=repr)


def test_popular_by_genre(cat):
    got = bag(d.popular_by_genre(cat["basics"], cat["ratings"]))
    assert got == sorted([("Finale", "Drama", 9.5, 20, 1), ("New", "Drama", 9.0, 900, 2),
                          ("Old", "Drama", 8.0, 100, 3), ("Exact", "Drama", 8.0, 10, 4),
                          ("Long", "Drama", 7.0, 50, 5), ("Finale", "Comedy", 9.5, 20, 1),
                          ("Long", "Comedy", 7.0, 50, 2)], key=repr)


def test_results_do_not_depend_on_partitioning(cat):
    """Tie-breakers make the cut results repeatable however the input is split."""
    shuffled = {k: v.repartition(7).sortWithinPartitions("tconst" if "tconst" in v.columns else v.columns[0])
                for k, v in cat.items()}
    assert bag(m.top_rated_by_genre_string(shuffled["basics"], shuffled["ratings"])) == bag(
        m.top_rated_by_genre_string(cat["basics"], cat["ratings"]))
    assert seq(m.smallest_regions(shuffled["akas"])) == seq(m.smallest_regions(cat["akas"]))
