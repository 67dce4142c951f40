"""Secrets in texts: known patterns, and other strings written like them.

Three patterns find credentials that announce themselves: a value assigned to a
name such as ``password``, access keys, and long hexadecimal strings.  These serve
as labelled examples.  For each kind a probabilistic automaton learns its format
(see ``automata``), and another one learns how all other strings of that alphabet
look.  Every remaining string in the texts is scored by both; what fits a
credential's format as well as real ones do, and clearly better than ordinary
strings, is reported too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.automata import learn, likelihood
from marquee.llm.common import read_table, stored
from marquee.operators.ranking import top_n_per_group

# Kind -> pattern, group that holds the credential, shortest length of that group.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
# Other strings that may be credentials: runs of their characters with a digit among them.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
DIGIT = re.compile(r"[0-9]")

# Different examples that each automaton learns from, chosen by hash.  Only learning is bounded.
EXAMPLES = 2_000
# A kind with fewer different examples has no format to learn yet.
FEWEST_EXAMPLES = 20
# A string must be at least as likely as all but this share of the kind's examples ...
UNLIKELY_SHARE = 0.05
# ... and this much likelier (natural logarithm, whole string) than as an ordinary string.
MARGIN = 7.0

SPANS = "array<struct<start:long,kind:string,end:long,value:string>>"
SPAN_LIST = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64()), ("value", pa.string())]))


def _spans(text: str | None) -> list[dict]:
    """Credentials by pattern and, with kind null, the other strings to score, in code points."""
    text, found = text or "", []
    for kind, (pattern, group, least) in PATTERNS.items():
        found += [{"start": m.start(), "kind": kind, "end": m.end(), "value": m[group]}
                  for m in pattern.finditer(text) if len(m[group]) >= least]
    taken = sorted((s["start"], s["end"]) for s in found)
    at = 0
    for m in CANDIDATE.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if (at == len(taken) or taken[at][0] >= m.end()) and DIGIT.search(m[0]):
            found.append({"start": m.start(), "kind": None, "end": m.end(), "value": m[0]})
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # One text at a time: a batch may hold long ones.
        found = pa.array((_spans(text.as_py()) for text in batch["text"]), SPAN_LIST)
        yield pa.record_batch({"id": batch["id"], "found": found})


def _learn_formats(found: DataFrame) -> dict[str, tuple[list, float]]:
    """Per kind ("" for ordinary strings): its automaton and the least likelihood of its examples."""
    strings = (found.select(F.explode("found").alias("s")).select(F.coalesce("s.kind", F.lit("")).alias("kind"), "s.value").distinct())
    examples = top_n_per_group(strings, ["kind"], [F.xxhash64("value"), "value"], EXAMPLES).select("kind", "value")

    def fit(kind: pa.Table) -> pa.Table:
        values = sorted(kind["value"].to_pylist())
        automaton = learn(values)
        usual = sorted(likelihood(automaton, v) for v in values)
        rows = [(s, char, n, to) for s, seen in enumerate(automaton) for char, (n, to) in seen.items()]
        state, char, n, target = zip(*rows)
        return pa.table({"kind": [kind["kind"][0].as_py()] * len(rows), "examples": [len(values)] * len(rows),
                         "least": [usual[int(len(usual) * UNLIKELY_SHARE)]] * len(rows),
                         "state": state, "char": char, "n": n, "target": target})

    learned = examples.groupBy("kind").applyInArrow(
        fit, "kind string, examples long, least double, state long, char string, n long, target long")
    formats: dict[str, tuple[list, float]] = {}
    # At most one row per character of the examples, whose number is bounded.
    for row in learned.where(F.col("examples") >= FEWEST_EXAMPLES).collect():
        automaton, _ = formats.setdefault(row.kind, ([], row.least))
        automaton.extend({} for _ in range(row.state + 1 - len(automaton)))
        automaton[row.state][row.char] = (row.n, row.target)
    return formats


def find_secrets(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The secrets in every row of ``docs``: ``id_column``, ``known`` and ``learned``.

    Both are arrays of (start, kind, end, value), ordered by start: ``known`` are the
    matches of ``PATTERNS`` (leftmost, not overlapping within a kind), ``learned`` the
    other strings that fit the format of a kind.  Positions count code points, the end
    is exclusive.  A null text holds nothing; repeated rows are scanned each; an empty
    table gives no rows.  Where a kind has too few examples, only its pattern is used.
    """
    found = stored(docs.select(docs[id_column].alias("id"), docs["text"].alias("text"))
                   .mapInArrow(_scan, f"id {docs.schema[id_column].dataType.simpleString()}, found {SPANS}"), "secrets")
    formats = _learn_formats(found)
    ordinary = formats.pop("", ([{}], 0.0))[0]

    def best_format(value: str) -> str | None:
        """The kind whose format ``value`` fits best, if any."""
        usual, length = likelihood(ordinary, value), len(value) + 1
        fits = [(chance, kind) for kind, (automaton, least) in formats.items()
                if (chance := likelihood(automaton, value)) >= least and (chance - usual) * length >= MARGIN]
        return max(fits)[1] if fits else None

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, format_of = [None, *PATTERNS], lru_cache(100_000)(best_format)
        for batch in batches:
            known, learned = [], []
            for spans in batch["found"].to_pylist():
                spans.sort(key=lambda s: (s["start"], order.index(s["kind"])))
                known.append([s for s in spans if s["kind"]])
                learned.append([s | {"kind": kind} for s in spans if not s["kind"] and (kind := format_of(s["value"]))])
            yield pa.record_batch({id_column: batch["id"], "known": pa.array(known, SPAN_LIST), "learned": pa.array(learned, SPAN_LIST)})

    kind = docs.schema[id_column].dataType.simpleString()
    return found.mapInArrow(judge, f"`{id_column}` {kind}, known {SPANS}, learned {SPANS}")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number_of(kind: str) -> Column:
    return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")


def run_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = find_secrets(read_table(spark, root, "documents"))
    return found.select(
        "doc_id", *[_number_of(kind).alias(f"n_{kind}") for kind in PATTERNS], F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("known", "learned"))).alias("spans"), F.size("learned").cast("long").alias("n_learned"))
