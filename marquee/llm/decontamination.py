"""Finding benchmark passages in training documents.

Each task indexes its documents in shards of half a million words and looks
up every benchmark phrase by backward search; the cost of a phrase does not
depend on how often its words occur.  Nothing is shuffled.  Overlapping
occurrences merge into removal spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import letter_words, read_table
from marquee.llm.fm_index import FmIndex

SHARD_WORDS = 500_000
# Benchmark words sent to the tasks at once; a larger benchmark is searched in several passes.
BLOCK_WORDS = 1_000_000

_FOUND = "__n_words long, __spans array<struct<start:long,stop:long>>, __items array<string>"


def _blocks(benchmark: DataFrame, window: int) -> Iterator[tuple]:
    """Benchmark phrases in blocks: words, phrases as right-aligned word numbers, phrase-item pairs, items."""
    words, phrases, pairs, items, size = {}, {}, set(), {}, 0

    def block():
        table = np.full((len(phrases), window), -1, np.int64)
        for row, phrase in enumerate(phrases):
            table[row, window - len(phrase):] = phrase
        return list(words), table, np.array(sorted(pairs), np.int64).reshape(-1, 2), list(items)

    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        found = [words.setdefault(w, len(words)) for w in letter_words(text)]
        for i in range(min(len(found), max(1, len(found) - window + 1))):
            phrase = phrases.setdefault(tuple(found[i:i + window]), len(phrases))
            if item is not None:
                pairs.add((phrase, items.setdefault(item, len(items))))
        size += len(found)
        if size >= BLOCK_WORDS:
            yield block()
            words, phrases, pairs, items, size = {}, {}, set(), {}, 0
    yield block()


def _search_shard(texts: list[list[bytes]], block: tuple) -> tuple[list, list]:
    """Per text: merged spans of word offsets that benchmark phrases cover, and the items found."""
    words, table, pairs, items = block
    codes, known = [], {}
    for text in texts:  # 1 ends each text, so no phrase runs over it
        codes.append(np.fromiter((known.setdefault(w, len(known) + 2) for w in text), np.int64, len(text)))
        codes.append(np.ones(1, np.int64))
    starts = np.cumsum([0] + [len(text) + 1 for text in texts])
    spans, found = [[] for _ in texts], [[] for _ in texts]
    if not known or not len(table):
        return spans, found
    index = FmIndex(np.concatenate(codes))
    to_shard = np.array([known.get(w, -1) for w in words] + [0], np.int64)
    phrases = to_shard[table]
    low, high = index.search(phrases)
    count = high - low
    phrase = np.repeat(np.arange(len(table)), count)
    if not len(phrase):
        return spans, found
    rows = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
    at = index.locate(rows)
    edges = np.zeros(starts[-1] + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + (table[phrase] >= 0).sum(axis=1), -1)
    covered = np.diff(np.r_[0, (np.cumsum(edges) > 0).astype(np.int8)])
    for start, stop in zip(np.flatnonzero(covered == 1), np.flatnonzero(covered == -1)):
        text = int(np.searchsorted(starts, start, "right")) - 1
        spans[text].append({"start": int(start - starts[text]), "stop": int(stop - starts[text])})
    seen = np.unique(np.stack([np.searchsorted(starts, at, "right") - 1, phrase]), axis=1)
    first, last = np.searchsorted(pairs[:, 0], seen[1]), np.searchsorted(pairs[:, 0], seen[1], "right")
    for text, a, b in zip(seen[0], first, last):
        found[text].extend(pairs[a:b, 1])
    return spans, [[items[i] for i in sorted(set(f))] for f in found]


def _searcher(block):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results(parts: list[pa.RecordBatch], texts: list[list[bytes]]) -> Iterator[pa.RecordBatch]:
            spans, items = _search_shard(texts, block.value)
            begin = 0
            for part in parts:  # all other columns pass as they are
                end = begin + part.num_rows
                yield pa.record_batch(
                    [*part.columns, pa.array([len(text) for text in texts[begin:end]], pa.int64()),
                     pa.array(spans[begin:end], pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                     pa.array(items[begin:end], pa.list_(pa.string()))],
                    [*part.schema.names, "__n_words", "__spans", "__items"])
                begin = end

        parts, texts, size = [], [], 0
        for batch in batches:
            begin = 0
            for i, text in enumerate(batch["__text"]):
                texts.append(letter_words(text.as_py()))
                size += len(texts[-1])
                if size >= SHARD_WORDS:
                    yield from results([*parts, batch.slice(begin, i + 1 - begin)], texts)
                    parts, texts, size, begin = [], [], 0, i + 1
            parts.append(batch.slice(begin))
        if texts:
            yield from results(parts, texts)
    return search


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Add to ``docs`` what it shares with ``benchmark`` (item_id, text).

    Words are runs of letters and digits with A-Z lower-cased.  Every ``window``
    consecutive words of an item are a phrase; an item of fewer words, but not
    none, is one phrase.  Adds ``__n_words``, ``__spans`` (merged, half-open word
    offsets that phrases cover), ``__n_hit`` (words inside them) and ``__items``
    (identifiers of items found, as sorted strings).  A null text has no words; an
    item without identifier marks words but is not listed; repeated identifiers
    count once.
    """
    spark, names = docs.sparkSession, docs.columns
    found = docs.select("*", docs["text"].alias("__text"), F.array().cast("array<struct<start:long,stop:long>>").alias("__all_spans"),
                        F.array().cast("array<string>").alias("__all_items"))
    for block in _blocks(benchmark, window):
        sent = spark.sparkContext.broadcast(block)
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found.schema if f.name not in ("__n_words",))
        found = found.drop("__n_words").mapInArrow(_searcher(sent), f"{schema}, {_FOUND}").select(
            *[f"`{n}`" for n in names], "__text", "__n_words",
            F.concat("__all_spans", "__spans").alias("__all_spans"), F.array_union("__all_items", "__items").alias("__all_items"))
    # Spans of several passes may overlap: merge them in order of their start.
    merged = F.aggregate(
        F.array_sort("__all_spans"), F.array().cast("array<struct<start:long,stop:long>>"),
        lambda done, s: F.when((F.size(done) > 0) & (F.element_at(done, -1)["stop"] >= s["start"]), F.concat(
            F.slice(done, 1, F.size(done) - 1),
            F.array(F.struct(F.element_at(done, -1)["start"].alias("start"),
                             F.greatest(F.element_at(done, -1)["stop"], s["stop"]).alias("stop")))))
        .otherwise(F.concat(done, F.array(s))))
    return (found.select(*[f"`{n}`" for n in names], "__n_words", merged.alias("__spans"), F.array_sort("__all_items").alias("__items"))
            .withColumn("__n_hit", F.aggregate("__spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark phrase."""
    return benchmark_passages(docs, benchmark, window).where("__n_hit = 0").select(docs.columns)


def run_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its words, those inside benchmark passages, and a digest of the items found."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = benchmark_passages(docs, read_table(spark, root, "benchmark"))
    return found.select("doc_id", F.col("__n_words").alias("n_words"), F.col("__n_hit").alias("n_hit"),
                        F.size("__items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("__items", ","), 256).alias("items_sha256"),
                        (F.col("__n_hit") > 0).alias("contaminated"), F.col("__spans").alias("spans"))
