"""Reports without an SQL statement, checked against plain Python over the same rows.

Name normalisation (Unicode NFKC, case folding) has no DuckDB equivalent,
the graph reports are iterative, and the approximate reports have error
bounds rather than exact answers; each is recomputed here by brute force.
"""

from __future__ import annotations

import collections
import json
import math
import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from marquee.plans import approximate, localisation, people, quality
from marquee.sources.catalogue import Catalogue


def norm(s: str) -> str:
    s = unicodedata.normalize("NFKC", s).lower()
    s = re.sub(r"^[ \t\n\r\x0b\x0c]+|[ \t\n\r\x0b\x0c]+$", "", s)
    return re.sub(r"[ \t\n\r\x0b\x0c]+", " ", s)


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    import os

    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no table set {request.param}")
    return path


def test_duplicate_title_candidates(spark, root):
    groups = collections.defaultdict(set)
    for r in table(root, "title_basics"):
        if r["title_type"] != "tvEpisode" and r["start_year"] is not None:
            groups[(norm(r["primary_title"]), r["title_type"], r["start_year"])].add(r["tconst"])
    want = sorted((k[0], k[1], k[2], len(v), sorted(v)) for k, v in groups.items() if len(v) >= 2)
    got = sorted((r.norm_title, r.title_type, r.start_year, r.titles, list(r.tconsts)) for r in
                 quality.duplicate_title_candidates(Catalogue(spark, root).title_basics).collect())
    assert got == want


def test_namesake_people(spark, root):
    groups = collections.defaultdict(set)
    for r in table(root, "name_basics"):
        if r["primary_name"] is not None:
            groups[norm(r["primary_name"])].add(r["nconst"])
    want = sorted((k, len(v), sorted(v)) for k, v in groups.items() if len(v) >= 2)
    got = sorted((r.norm_name, r.people, list(r.nconsts))
                 for r in people.namesake_people(Catalogue(spark, root).name_basics).collect())
    assert got == want


def parse_characters(text):
    if text is None or text == "\\N" or not text.strip().startswith("["):
        return []
    try:
        value = json.loads(text)
    except ValueError:
        return []
    return value if isinstance(value, list) else []


def test_most_played_characters(spark, root):
    titles, persons = collections.defaultdict(set), collections.defaultdict(set)
    for r in table(root, "title_principals"):
        for ch in parse_characters(r["characters"]):
            if ch is not None:
                titles[norm(str(ch))].add(r["tconst"])
                persons[norm(str(ch))].add(r["nconst"])
    ordered = sorted(titles, key=lambda k: (-len(titles[k]), k))[:100]
    want = [(i + 1, k, len(titles[k]), len(persons[k])) for i, k in enumerate(ordered)]
    got = [tuple(r) for r in people.most_played_characters(Catalogue(spark, root).title_principals).collect()]
    assert got == want


def test_title_word_search(spark, root):
    def has_word(name, word="live"):
        return word in re.findall(r"[^\W_]+", unicodedata.normalize("NFKC", name).lower())

    names = set()
    for r in table(root, "title_basics"):
        for n in (r["primary_title"], r["original_title"]):
            if n is not None and has_word(n):
                names.add((r["tconst"], n))
    for r in table(root, "title_akas"):
        if r["title"] is not None and has_word(r["title"]):
            names.add((r["title_id"], r["title"]))
    c = Catalogue(spark, root)
    got = {tuple(r) for r in localisation.title_word_search(c.title_basics, c.title_akas).collect()}
    assert got == names


def components_by_union_find(memberships):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_title = collections.defaultdict(list)
    for person, title in memberships:
        parent.setdefault(person, person)
        by_title[title].append(person)
    for members in by_title.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    label = {p: find(p) for p in parent}
    smallest = {}
    for p, root_ in label.items():
        smallest[root_] = min(smallest.get(root_, p), p)
    return {p: smallest[label[p]] for p in parent}


@pytest.fixture(scope="module")
def small_credits(sf0001):
    return [(r["nconst"], r["tconst"]) for r in table(sf0001, "title_principals")]


def neighbours(memberships):
    by_title = collections.defaultdict(set)
    for person, title in memberships:
        by_title[title].add(person)
    adj = collections.defaultdict(set)
    for members in by_title.values():
        for a in members:
            adj[a] |= members - {a}
        for a in members:
            adj.setdefault(a, set())
    return adj


def test_approx_distinct_people_per_category(spark, root):
    exact = collections.defaultdict(set)
    for r in table(root, "title_principals"):
        exact[r["category"]].add(r["nconst"])
    got = {r.category: r.people for r in approximate.approx_distinct_people_per_category(
        Catalogue(spark, root).title_principals).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - len(v)) <= 0.05 * len(v)


def test_approx_distinct_titles_per_region(spark, root):
    exact = collections.defaultdict(set)
    for r in table(root, "title_akas"):
        if r["region"] not in (None, "\\N"):
            exact[r["region"]].add(r["title_id"])
    got = {r.region: r.titles for r in approximate.approx_distinct_titles_per_region(
        Catalogue(spark, root).title_akas).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - len(v)) <= 0.05 * len(v)


def test_approx_rating_quantiles_by_genre(spark, root):
    ratings = {r["tconst"]: r["average_rating"] for r in table(root, "title_ratings")}
    per_genre = collections.defaultdict(list)
    for r in table(root, "title_basics"):
        g = r["genres"]
        if g in (None, "\\N", "null") or r["tconst"] not in ratings:
            continue
        for name in set(g.split(",")):
            per_genre[name].append(ratings[r["tconst"]])
    c = Catalogue(spark, root)
    got = {r.genre: r for r in approximate.approx_rating_quantiles_by_genre(
        c.title_basics, c.title_ratings).collect()}
    assert set(got) == set(per_genre)
    for g, values in per_genre.items():
        values.sort()
        n = len(values)
        slack = math.ceil(0.01 * n)
        assert got[g].rated_titles == n
        for q, est in ((0.5, got[g].median_rating), (0.9, got[g].p90_rating)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= slack + 1


def test_approx_heavy_credit_people(spark, root):
    rows = table(root, "title_principals")
    total = len(rows)
    counts = collections.Counter(r["nconst"] for r in rows)
    got = {r.nconst: r.credits for r in approximate.approx_heavy_credit_people(
        Catalogue(spark, root).title_principals).collect()}
    must = {p for p, c in counts.items() if c > 0.001 * total}
    assert must <= set(got)
    for p, c in got.items():
        assert counts[p] >= 0.0005 * total
        assert abs(c - counts[p]) <= 0.001 * total


def test_approx_credit_category_mix_sample(spark, root):
    rows = table(root, "title_principals")
    n = len(rows)
    exact = collections.Counter(r["category"] for r in rows)
    got = {r.category: r.share for r in approximate.approx_credit_category_mix_sample(
        Catalogue(spark, root).title_principals).collect()}
    assert set(got) <= set(exact)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for k, share in got.items():
        p = exact[k] / n
        assert abs(share - p) <= 4 * math.sqrt(p * (1 - p) / (0.01 * n)) + 0.001
