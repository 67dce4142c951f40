"""Secret scans: pattern matches against a plain search, learned formats on held-out strings.

All credentials here are random strings made up for the test.
"""

from __future__ import annotations

import random
import re
import string

import pytest

from marquee.llm import secrets
from marquee.llm.automata import learn, likelihood

DICE = random.Random(3)
SCHEMA = "doc_id long, text string, found string, id int"


def drawn(letters: str, n: int) -> str:
    return "".join(DICE.choice(letters) for _ in range(n))


def access_key() -> str:
    return "AKIA" + drawn(string.ascii_uppercase + "234567", 16)


def test_automaton_tells_formats_apart():
    keys = learn([access_key() for _ in range(500)])
    assert len(keys) < 20
    assert min(likelihood(keys, access_key()) for _ in range(100)) > -4 > likelihood(keys, "user12.example.com") + 4
    fixed = learn(["ab", "ab", "abab"])
    assert sum(n for n, _ in fixed[0].values()) >= 3
    assert likelihood(learn([]), "x") < 0


def plain(text: str) -> list[tuple]:
    """Start, kind and end of every match of the rules, written out once more."""
    rules = [("assign", r"""(?:[Pp][Aa][Ss][Ss](?:[Ww][Oo][Rr][Dd]|[Ww][Dd])|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 8),
             ("access", r"(AKIA[A-Z0-9]+)", 16), ("hex", r"([0-9a-f]+)", 32)]
    found = [(m.start(), k, m.end()) for k, (name, rule, least) in enumerate(rules) for m in re.finditer(rule, text) if len(m[1]) >= least]
    return [(start, rules[k][0], end) for start, k, end in sorted(found)]


@pytest.fixture(scope="module")
def rows(spark):
    words = ["the", "größe", "visit", "user12.example.com", "192.168.100.200", "call", "030123456789"]
    texts = [None, "", "token=", "secret=token:abcdefghij", "PaSSword : 'abc.def/12' passſword=abcdefgh1", "AKIA", "x" * 300_000 + " apikey=" + "a1" * 20]
    for i in range(400):
        secret = DICE.choice([lambda: "password=" + drawn("0123456789abcdef", 18), access_key, lambda: drawn("0123456789abcdef", 40),
                              lambda: "Ä api_key: \"" + drawn("0123456789abcdef", 24) + '"'])()
        texts.append(" ".join([*DICE.choices(words, k=20), secret, *DICE.choices(words, k=5)]))
    hidden = drawn("0123456789abcdef", 24)
    texts.append(f"😀 wir nennen {hidden} nicht")
    docs = spark.createDataFrame([(None if i == 9 else 2 ** 53 + i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    docs = docs.unionByName(docs.where("id = 1 and text like '% wir %'")).repartition(3)
    return docs.collect(), secrets.find_secrets(docs).collect(), hidden


def test_known_patterns(rows):
    docs, found, _ = rows
    want = sorted(str((r.doc_id, plain(r.text or ""))) for r in docs)
    assert sorted(str((r.doc_id, [(s.start, s.kind, s.end) for s in r.known])) for r in found) == want


def test_learned_formats(rows):
    _, found, hidden = rows
    values = [s.value for r in found for s in r.learned]
    assert values == [hidden, hidden], "the repeated row's bare secret is found, ordinary strings are not"


def test_few_rows(spark):
    docs = spark.createDataFrame([(1, "password=abcdefgh12 and 0123456789abcdef0123", "x", 1)], SCHEMA)
    row = secrets.find_secrets(docs).first()
    assert [s.value for s in row.known] == ["abcdefgh12"] and row.learned == []
    assert secrets.find_secrets(docs.limit(0)).collect() == []


def test_places_of_secrets(spark, sf001):
    """Counts, digest and places over the given documents."""
    import hashlib

    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = secrets.run_secrets(spark, sf001).collect()
    assert len(found) == len(texts)
    for row in found:
        spans = plain(texts[row.doc_id])
        listed = [f"{kind}:{start}:{end}" for start, kind, end in spans]
        kinds = [kind for _, kind, _ in spans]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(",")) | {""} and row.spans.count(":") == 2 * (len(listed) + row.n_learned)
