"""Manifests against trees built by hand from all rows at once."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from marquee.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, place int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    values = (row.doc_id, row.source, row.lang, row.n_chars, row.text)
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for every first node the nodes beside its path, one list a level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = nodes[k // 8 * 8:k // 8 * 8 + 8]
            paths[i].append(run[:k % 8] + run[k % 8 + 1:])
        nodes = [sha("".join(nodes[k:k + 8])) for k in range(0, len(nodes), 8)]
        at = [k // 8 for k in at]
    return nodes[0], paths


@pytest.mark.parametrize(("sizes", "block_levels"), [
    ({"en": 700, "de": 65, None: 9, "fr": 1, "": 8}, 1),
    ({"en": 130, "de": 64, None: 3}, 4),
    ({f"l{i:02}": i % 3 * 8 + 1 for i in range(20)}, 1),
])
def test_proofs(spark, sizes, block_levels):
    rows = [(None if i == 5 else 2 ** 53 + i, "s" if i % 3 else None, lang, None if i % 7 == 0 else i, "Ää\n" * i if i % 4 else None, "x", 1)
            for lang, n in sizes.items() for i in range(n)]
    rows += rows[:1]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = manifest.dataset_manifest(docs, keep=("n_chars",), block_levels=block_levels).withColumns({
        "folded": manifest.folded_root(F.col("leaf"), F.col("proof")), "digest": manifest.proof_digest(F.col("proof")),
        "other": manifest.folded_root(F.lit(sha("x")), F.col("proof"))}).collect()
    groups = {}
    for row in docs.collect():
        groups.setdefault(row.lang, []).append((row.doc_id if row.doc_id is not None else -1, leaf(row), row.n_chars))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    built = {g: tree([x[1] for x in sorted(groups[g], key=lambda x: x[:2])]) for g in order}
    root, above = tree([built[g][0] for g in order])
    want = []
    for place, g in enumerate(order):
        for (doc, own, chars), path in zip(sorted(groups[g], key=lambda x: x[:2]), built[g][1]):
            want.append((doc, own, built[g][0], root, sha("".join(n for level in path + above[place] for n in level)), str(chars)))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.leaf, r.subroot, r.root, r.digest, str(r.n_chars)) for r in got) == sorted(want)
    assert all(r.folded == root != r.other for r in got)


def test_empty_table(spark):
    assert manifest.dataset_manifest(spark.createDataFrame([], SCHEMA)).collect() == []
