"""Near-duplicate documents by weighted MinHash.

Texts become sets of five-word shingles weighted by TF-IDF: every shingle's texts are
counted over the whole corpus, copies once.  Improved consistent weighted sampling draws
shingles so that two texts draw the same one with a probability equal to their weighted
Jaccard similarity.  Texts that agree on a band of draws are candidates; the full weighted
sets decide.

Within a band's bucket, texts are compared with its centres, not with each other, so
candidates grow with the documents and not with the square of a group.  Buckets that
then still hold several classes are searched for links between them by an exact rule:
two similar texts share one of the rarest shingles of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.common import keep_rows, letter_words, read_table, row_key, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair of similarity 0.8 shares one of 12 bands of 3 draws with probability 0.9998.
BANDS, BAND_DRAWS = 12, 3
# Shingles whose texts are counted together, and shingles of the texts weighed together.
BLOCK_SHINGLES = 1_000_000
# A text that shares its smallest shingle with earlier ones in two of so many orders passes for a copy.
COPY_ORDERS = 4
# Texts are compared with further centres while at least one pair in so many is alike.
MANY_ALIKE = 50
# Pairs with the same centre that are compared in one place.
CENTRE_PAIRS = 2_000
# Draws are made for so many shingles at once, which stay in the processor's cache.
DRAW_SHINGLES = 30_000
# Texts whose shingles are in memory together.
SKETCH_TEXTS = 500

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, reversibly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of a whole text's distinct shingles, and how often each occurs.

    A text of fewer words, but not none, is one shingle.
    """
    words = letter_words(text)
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=len(words) > 1000)
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    total = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        total = total * _ODD + hashes[i:i + n]
    return np.unique(_mixed(total), return_counts=True)


@cache
def _draw_tables() -> tuple[np.ndarray, np.ndarray]:
    """Quantiles of the Gamma(2, 1) distribution (4,096), and logarithms of finer ones (65,536)."""
    grid = np.r_[0, np.geomspace(1e-6, 60, 400_000)]
    rises = 1 - (1 + grid) * np.exp(-grid)
    coarse, fine = (np.interp((np.arange(n) + 0.5) / n, rises, grid) for n in (4096, 65_536))
    return coarse.astype(np.float32), np.log(fine).astype(np.float32)


def weighted_draws(shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Improved consistent weighted sampling: per text (each begins at one of ``starts``) and hash
    function the drawn shingle and its level, as one 64-bit number."""
    gamma, log_gamma = _draw_tables()
    uneven = np.flatnonzero(weights != 1)
    log_weight = np.log(weights[uneven]).astype(np.float32)
    lengths = np.diff(np.r_[starts, len(shingles)])
    drawn = np.empty((len(starts), BANDS * BAND_DRAWS), np.uint64)
    for i in range(drawn.shape[1]):
        bits = (shingles ^ np.uint64(i + 1)) * np.uint64(0x9E3779B97F4A7C15 + 2 * i)
        bits ^= bits >> np.uint64(32)
        bits *= _ODD
        step = gamma[bits >> np.uint64(52)]
        shift = (bits.astype(np.uint32) >> np.uint32(8)).astype(np.float32) * np.float32(2 ** -24)
        # A weight of 1 is at level 0, whatever the step and shift.
        level = np.floor(log_weight / step[uneven] + shift[uneven])
        rank = log_gamma[(bits >> np.uint64(36)) & np.uint64(0xFFFF)] - step * (1 - shift)
        rank[uneven] -= step[uneven] * level
        lowest = np.flatnonzero(rank == np.repeat(np.minimum.reduceat(rank, starts), lengths))
        best = lowest[np.searchsorted(lowest, starts)]
        levels = np.zeros(len(shingles), np.int64)
        levels[uneven] = level
        drawn[:, i] = shingles[best] + levels[best].view(np.uint64) * _ODD
    return drawn


def _smallest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number of shingles per text, and the smallest one in each of ``COPY_ORDERS`` orders."""
    for frame in frames:
        found = [shingle_counts(text)[0] for text in frame.pop("text")]
        frame["size"] = [len(shingles) for shingles in found]
        frame["smallest"] = [np.array([_mixed(shingles * _ODD + np.uint64(i)).min() for i in range(COPY_ORDERS)], np.uint64).view(np.int64)
                             if len(shingles) else np.zeros(0, np.int64) for shingles in found]
        yield frame


def _distinct_shingles(texts: pd.DataFrame) -> tuple[list, np.ndarray, np.ndarray]:
    """``shingle_counts`` of every text, all their distinct shingles in order, and where each text's are among these."""
    found = [shingle_counts(text) for text in texts["text"]]
    return found, *np.unique(np.concatenate([np.zeros(0, np.uint64), *(shingles for shingles, _ in found)]), return_inverse=True)


def _sum_texts(lists: pd.DataFrame) -> pd.DataFrame:
    """Replace each block's numbers of texts with a shingle by the sums over all blocks."""
    _, place = np.unique(np.frombuffer(b"".join(lists["shingles"]), np.uint32), return_inverse=True)
    sums = np.bincount(place, np.frombuffer(b"".join(lists["texts"]), np.uint32))[place].astype(np.uint32)
    ends = np.cumsum([len(shingles) // 4 for shingles in lists["shingles"]])
    return pd.DataFrame({"block": lists["block"], "part": lists["part"], "texts": [t.tobytes() for t in np.split(sums, ends[:-1])]})


def sketched(docs: DataFrame) -> DataFrame:
    """Weighted shingle sets and band keys of ``docs`` (text and other columns, which stay).

    A shingle's weight is (1 + log10 of its count in the text) times its IDF over all
    texts: 1 if one text has it, near 0 if all have it.  Texts are dealt to blocks.  Each
    block lists its distinct shingles, the lists are added up by ranges of shingles, and
    every block gets the sums back in the order of its list.  Within a range 32 bits tell
    shingles apart: of a million, one in 4,000 is taken for another.

    A text does not make its shingles common by being copied: copies, exact or near, are
    told by their smallest shingles (``COPY_ORDERS``) and count once.
    """
    given = docs.withColumn("__text_key", F.xxhash64(*docs.columns))
    sizes = stored(given.select("__text_key", "text").mapInPandas(_smallest, "__text_key long, size long, smallest array<bigint>"), "text-sizes")
    counted = stored(sizes.select("__text_key", F.explode("smallest").alias("shingle")).groupBy("shingle").agg(F.min("__text_key").alias("__text_key"))
                     .groupBy("__text_key").count().where(F.col("count") > COPY_ORDERS - 2).select("__text_key"), "counted-texts")
    total = max(1, counted.count())
    blocks = (sizes.agg(F.sum("size")).first()[0] or 0) // BLOCK_SHINGLES + 1
    range_bits = max(1, int(blocks - 1).bit_length())
    block = F.pmod("__text_key", F.lit(blocks)).alias("__block")

    def listed(texts: pd.DataFrame, counted_texts: pd.DataFrame) -> pd.DataFrame:
        found, shingles, place = _distinct_shingles(texts)
        counts = texts["__text_key"].isin(counted_texts["__text_key"]) & ~texts["__text_key"].duplicated()
        having = np.bincount(place, np.repeat(counts.to_numpy(float), [len(own) for own, _ in found]), len(shingles)).astype(np.uint32)
        parts, starts = np.unique(shingles >> np.uint64(64 - range_bits), return_index=True)
        low = ((shingles << np.uint64(range_bits)) >> np.uint64(32)).astype(np.uint32)
        ends = [*starts[1:], len(shingles)]
        return pd.DataFrame({"block": texts["__block"].iloc[0] if len(texts) else 0, "part": parts.astype(np.int64),
                             "shingles": [low[a:b].tobytes() for a, b in zip(starts, ends)],
                             "texts": [having[a:b].tobytes() for a, b in zip(starts, ends)]})

    def sketch(texts: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        found, _, place = _distinct_shingles(texts)
        having = np.frombuffer(b"".join(sums.sort_values("part")["texts"]), np.uint32)
        rarity = (np.log((total + 1) / np.maximum(having, 1)) / np.log(total + 1))[place]
        return _sketch(texts.drop(columns=["text", "__text_key", "__block"]), found, rarity)

    dealt = given.select("*", block).groupBy("__block")
    lists = dealt.cogroup(counted.select("*", block).groupBy("__block")).applyInPandas(
        listed, "block long, part long, shingles binary, texts binary")
    sums = lists.groupBy("part").applyInPandas(_sum_texts, "block long, part long, texts binary")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return dealt.cogroup(sums.groupBy("block")).applyInPandas(
        sketch, f"{fields}, node binary, bands array<bigint>, shingles binary, weights binary")


def _bands(texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """One row of band keys per text, from its shingles and weights."""
    starts = np.cumsum([0] + [len(shingles) for shingles, _ in texts[:-1]])
    drawn = weighted_draws(np.concatenate([t[0] for t in texts]), np.concatenate([t[1] for t in texts]), starts)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(texts), 1))
    for i in range(BAND_DRAWS):
        keys = _mixed(keys * _ODD + drawn[:, i::BAND_DRAWS])
    return keys.view(np.int64)


def _sketch(frame: pd.DataFrame, found: list[tuple[np.ndarray, np.ndarray]], rarity: np.ndarray) -> pd.DataFrame:
    """Add node, bands, shingles and weights to ``frame``: node is a fingerprint of a text's shingles and their counts."""
    nodes, sets, weights, end = [], [], [], 0
    bands, waiting, size = [np.zeros(0, np.int64)] * len(found), [], 0
    for i, (shingles, counts) in enumerate(found):
        many = counts.astype(np.uint64)
        nodes.append(np.array([(_mixed(shingles + many) * _ODD).sum(), _mixed(shingles * _ODD ^ many).sum()], np.uint64).tobytes()
                     if len(shingles) else None)
        own = (1 + np.log10(counts)) * rarity[end:end + len(shingles)]
        end += len(shingles)
        sets.append((shingles >> np.uint64(32)).astype(np.uint32).tobytes())
        weights.append(np.clip(np.round(own * 32), 1, 255).astype(np.uint8).tobytes())
        if len(shingles):
            waiting.append((i, shingles, own))
            size += len(shingles)
        if waiting and (size >= DRAW_SHINGLES or i == len(found) - 1):
            for (j, _, _), keys in zip(waiting, _bands([text[1:] for text in waiting])):
                bands[j] = keys
            waiting, size = [], 0
    return frame.assign(node=nodes, bands=bands, shingles=sets, weights=weights)


def similarity(a: bytes, a_weights: bytes, b: bytes, b_weights: bytes) -> float:
    """Weighted Jaccard similarity of two stored shingle sets."""
    x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    p, q = np.frombuffer(a_weights, np.uint8).astype(int), np.frombuffer(b_weights, np.uint8).astype(int)
    at = np.minimum(np.searchsorted(y, x), len(y) - 1)
    same = y[at] == x
    shared = np.minimum(p[same], q[at[same]]).sum()
    return shared / (p.sum() + q.sum() - shared)


def _verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for f in frames:
        alike = [similarity(*row) >= SIMILARITY for row in zip(f["shingles"], f["weights"], f["its_shingles"], f["its_weights"])]
        yield f.loc[alike, ["node", "centre"]]


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The (node, centre) rows of ``pairs`` whose full shingle sets are similar.

    A centre of many pairs is sent to several places, each of which compares a part of them.
    """
    busy = pairs.groupBy("centre").agg(F.ceil(F.count("*") / CENTRE_PAIRS).alias("places")).where("places > 1")
    places = F.coalesce("places", F.lit(1))
    its = (sets.select(F.col("node").alias("centre"), F.col("shingles").alias("its_shingles"), F.col("weights").alias("its_weights"))
           .join(busy, "centre", "left").withColumn("place", F.explode(F.sequence(F.lit(0).cast("long"), places - 1))).drop("places"))
    placed = pairs.join(busy, "centre", "left").select("node", "centre", F.pmod(F.xxhash64("node"), places).alias("place"))
    return placed.join(sets, "node").join(its, ["centre", "place"]).mapInPandas(_verify, "node binary, centre binary")


def _near_classes(sketches: DataFrame) -> DataFrame:
    """(node, label): the class of every text that is similar to another one it shares a band with."""
    members = (sketches.where("node is not null").select("node", F.explode("bands").alias("band")).distinct())
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(shared, "band"), "band-members")
    # The text that the others were made from shares the most bands with the most texts.
    typical = members.groupBy("node").agg(F.sum(F.log2("size")).alias("typical"))
    members = stored(members.drop("size").join(typical, "node"), "typical-members")
    sets = stored(sketches.join(typical, "node", "left_semi").groupBy("node")
                  .agg(F.first("shingles").alias("shingles"), F.first("weights").alias("weights")), "shingle-sets")
    # Each text is compared with one centre first.  Texts that this puts in one class need not meet again.
    centres = members.groupBy("band").agg(F.max(F.struct("typical", "node")).alias("centre"))
    closest = stored(members.join(centres, "band").groupBy("node").agg(F.max("centre")["node"].alias("centre")).where("node != centre"), "closest")
    labels = components(_compared(closest, sets))
    turn, compared, found = 0, 1, 1
    # While many are alike, other centres join more classes.  What is left then is for the exact search.
    while found * MANY_ALIKE > compared:
        named = _named(members, labels)
        text, order = F.struct("node", "label"), F.xxhash64("node", F.lit(turn))
        centres = (named.groupBy("band").agg(F.max(F.struct("typical", "node", "label")).alias("a"), F.min_by(text, order).alias("b"),
                                             F.max_by(text, order).alias("c"))
                   .select("band", F.explode(F.array_distinct(F.array(F.struct("a.node", "a.label"), "b", "c"))).alias("its")))
        pairs = stored(named.join(centres, "band").where("label != its.label")
                       .select(F.least("node", "its.node").alias("node"), F.greatest("node", "its.node").alias("centre")).distinct(), "candidates")
        links = stored(_labelled(_compared(pairs, sets), named.select("node", "label").distinct()), "centre-links")
        labels = _joined_classes(labels, links)
        turn, compared, found = turn + 1, pairs.count(), links.count()
    named = _named(members, labels)
    mixed = named.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("size"))
    unsure = named.join(mixed.where("low != high and size > 3"), "band", "left_semi").select("node", "label").distinct()
    # Bands of up to three texts are done: each of their texts was compared with the others, or is in their class.
    return _joined_classes(labels, stored(_links_between(unsure, sets), "links-between"))


def _named(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``members`` with their label; a text without a class is its own."""
    return members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))


def _labelled(links: DataFrame, texts: DataFrame) -> DataFrame:
    """``links`` with the labels of both ends, from ``texts`` (node, label)."""
    return links.join(texts, "node").join(texts.select(F.col("node").alias("centre"), F.col("label").alias("its_label")), "centre")


def _postings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in (whole.iloc[i:i + SKETCH_TEXTS] for whole in frames for i in range(0, len(whole), SKETCH_TEXTS)):
        weights = [np.frombuffer(w, np.uint8) for w in frame["weights"]]
        lengths = [len(w) for w in weights]
        yield pd.DataFrame({
            "node": np.repeat(frame["node"].to_numpy(), lengths), "label": np.repeat(frame["label"].to_numpy(), lengths),
            "total": np.repeat([int(w.sum()) for w in weights], lengths), "weight": np.concatenate(weights).astype(np.int32),
            "shingle": np.frombuffer(b"".join(frame["shingles"]), np.uint32).astype(np.int64)})


def _links_between(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, centre, label, its_label): all similar pairs of ``texts`` (node, label) with different labels.

    Shingles are put in one order for all texts: those that only one class has, then from
    rare to frequent.  Similar texts share 0.8 of their weights, so the first shingle that
    they share comes before 0.8 of either text's weight is left.
    """
    postings = sets.join(texts, "node").mapInPandas(_postings, "node binary, label binary, total long, weight int, shingle long")
    shared = (postings.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("label").alias("low"), F.max("label").alias("high"))
              .where("low != high").select("shingle", "texts"))
    left = F.sum("weight").over(Window.partitionBy("node").orderBy(F.desc("texts"), F.desc("shingle")).rowsBetween(Window.unboundedPreceding, 0))
    first = stored(postings.join(shared, "shingle").withColumn("left", left).where(F.col("left") >= SIMILARITY * F.col("total") - 1e-6)
                   .select("shingle", "node", "label", "total", "left"), "first-shingles")
    largest = (first.groupBy("shingle", "label").count().groupBy("shingle")
               .agg(F.max(F.struct("count", "label"))["label"].alias("largest")))
    # Of two classes one is not the shingle's largest, so the largest never meets itself.
    others = first.join(largest, "shingle").where("label != largest").drop("largest")
    its = first.select("shingle", F.col("node").alias("centre"), F.col("label").alias("its_label"),
                       F.col("total").alias("its_total"), F.col("left").alias("its_left"))
    # What is left of both texts from their first common shingle on is all that they can share.
    needed = SIMILARITY / (1 + SIMILARITY) * (F.col("total") + F.col("its_total")) - 1e-6
    alike = (F.col("label") != F.col("its_label")) & (F.least("left", "its_left") >= needed)
    pairs = stored(others.join(its, "shingle").where(alike)
                   .select(F.least("node", "centre").alias("node"), F.greatest("node", "centre").alias("centre")).distinct(), "pairs-between")
    return _labelled(_compared(pairs, sets), texts)


def _joined_classes(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (node, label) after joining the classes that ``links`` connect."""
    if links.isEmpty():
        return labels
    joined = components(links.select(F.col("label").alias("node"), F.col("its_label").alias("centre")).distinct())
    # A text that had no class yet is its own label.
    known = labels.union(links.select("label", "label")).union(links.select("its_label", "its_label")).distinct()
    return (known.join(joined.select(F.col("node").alias("label"), F.col("label").alias("new")), "label", "left")
            .groupBy("node").agg(F.min(F.coalesce("new", "label")).alias("label")))


def components(links: DataFrame) -> DataFrame:
    """(node, label): every linked node with the smallest node it is connected to.

    Each round takes the smallest label among neighbours, then the label's own label.
    """
    pairs = stored(links.union(links.select("centre", "node")).distinct(), "links")
    labels = stored(pairs.groupBy("node").agg(F.least("node", F.min("centre")).alias("label")), "labels")
    while True:
        near = (pairs.join(labels.select(F.col("node").alias("centre"), "label"), "centre")
                .groupBy("node").agg(F.min("label").alias("near")))
        stepped = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = stored(stepped.join(jump, "label", "left").select("node", "old", F.least("label", F.coalesce("next", "label")).alias("label")), "labels")
        labels = moved.select("node", "label")
        if moved.where("label != old").isEmpty():
            return labels


def near_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its class of near copies.

    Documents whose weighted sets of five-word shingles have a similarity of 0.8 or
    more are linked, and linked documents form a class, named by its largest doc_id.
    Texts without words (null, empty, signs only) are alone.  Returns doc_id,
    class_id, class_size, kept (true for the document that stays) and __key.
    """
    # As text, since whole numbers beside a null lose digits in pandas.
    given = docs.select(F.col("doc_id").cast("string"), row_key(docs["doc_id"], docs["text"]).alias("__key"), "text")
    sketches = stored(sketched(given).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)), "sketches")
    labels = _near_classes(sketches)
    # A text without words is a class of its own, told apart by its row key.
    named = stored(sketches.select("doc_id", "__key", "node").join(labels, "node", "left")
                   .select("doc_id", "__key", F.coalesce("label", "node", F.col("__key").cast("binary")).alias("label")), "classes")
    classes = named.groupBy("label").agg(F.max(F.struct("doc_id", "__key")).alias("keep"), F.count("*").alias("class_size"))
    return named.join(classes, "label").select("doc_id", F.col("keep.doc_id").alias("class_id"), "class_size",
                                               (F.col("__key") == F.col("keep.__key")).alias("kept"), "__key")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document per class of near copies, all columns kept."""
    return keep_rows(docs, near_copies(docs).where("kept"))


def run_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near copies."""
    return near_copies(read_table(spark, root, "documents")).drop("__key")
