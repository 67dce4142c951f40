"""A class-based bigram language model, trained and applied over a whole corpus.

Every word belongs to one class.  A text's probability is the product, over its
words, of the chance of the word's class after the previous class and the chance of
the word within its class.  Classes come from the exchange algorithm: a word moves
to the class where it makes the training text likeliest.

Documents are packed in blocks of some million words with a word list of their own,
so that the vocabulary, which grows with the corpus, is counted, assigned and looked
up per block and distinct word instead of per word of text:

1. each block reports its most frequent words; the corpus' most frequent ones
   (a fixed number) are exchanged on their bigram counts until no move helps;
2. every word is moved to the class that suits its neighbours in all blocks
   together, and the pairs of classes are counted again with the new classes, in
   rounds until the training text gets hardly likelier;
3. counts and classes are handed back to each block, which then scores its texts.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import dealt_once, read_table, spaced_words, stored
from marquee.operators.lineage import free_shuffles

BLOCK_WORDS = 2_000_000
# Different words whose neighbours a task counts at once.
COUNTED_WORDS = 50_000
FREQUENT_WORDS = 600
CLASSES = 60
# Words are exchanged until a round adds less than this to the log-likelihood of a word.
LEAST_GAIN = 0.005
# Taken off every known word's count and given to unknown words of its class.
DISCOUNT = 0.5
# Every text ends with this word, which no text can contain.
END = b" "


def _squeezed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _restored(packed: bytes) -> bytes:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)


def _pack(values: np.ndarray, kind: type = np.int32) -> bytes:
    return _squeezed(np.asarray(values).astype(kind).tobytes())


def _unpack(packed: bytes, kind: type = np.int32) -> np.ndarray:
    return np.frombuffer(_restored(packed), kind)


def _pack_words(words: list[bytes]) -> bytes:
    """Words hold no line breaks, so these can stand between them."""
    return _squeezed(b"\n".join(words))


def _unpack_words(packed: bytes) -> list[bytes]:
    return _restored(packed).split(b"\n")


def _joined(packed: pd.Series, kind: type = np.int32) -> np.ndarray:
    return np.concatenate([_unpack(p, kind) for p in packed])


def _blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per block: its texts as word numbers, its word list, and the words' counts in training texts."""
    def result():
        codes = np.concatenate(texts)
        lengths = np.array([len(t) for t in texts])
        counts = np.bincount(codes[np.repeat(np.array(trains, bool), lengths)], minlength=len(words))
        top = np.argsort(-counts, kind="stable")[:FREQUENT_WORDS]
        names = list(words)
        return pd.DataFrame({"block": [secrets.randbits(62)], "docs": [ids], "trains": [trains], "lengths": [lengths.astype(np.int32)],
                             "codes": [_pack(codes)], "words": [_pack_words(names)], "counts": [_pack(counts)],
                             "top": [[{"word": names[i], "n": int(counts[i])} for i in top]]})

    words, texts, ids, trains, size = {END: 0}, [], [], [], 0
    for frame in frames:
        for doc_id, text, train in zip(frame["doc_id"], frame["text"], frame["trains"]):
            found = spaced_words(text)
            texts.append(np.fromiter((words.setdefault(w, len(words)) for w in found), np.int32, len(found)))
            texts[-1] = np.append(texts[-1], np.int32(0))
            ids.append(doc_id)
            trains.append(bool(train))
            size += len(found)
            if size >= BLOCK_WORDS:
                yield result()
                words, texts, ids, trains, size = {END: 0}, [], [], [], 0
    if texts:
        yield result()


def _training(row, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The block's training words in order, and each one's predecessor (the end word before a text)."""
    kept = codes[np.repeat(np.asarray(row.trains, bool), row.lengths)]
    return kept, np.r_[np.int32(0), kept[:-1]][:len(kept)]


def _information(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-9))


def exchange_classes(pairs: np.ndarray, classes: int, sweeps: int = 20) -> np.ndarray:
    """The class of each word, from the square table of how often one follows another.

    Starts from classes dealt by frequency and moves one word at a time to its best
    class until a sweep moves none (or ``sweeps`` are done).
    """
    total = (pairs.sum(0) + pairs.sum(1)) / 2
    of = np.empty(len(pairs), np.int64)
    of[np.argsort(-total, kind="stable")] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[of]
    table, size = member.T @ pairs @ member, member.T @ total
    for _ in range(sweeps):
        moved = 0
        for word in np.argsort(-total, kind="stable"):
            after = np.bincount(of, pairs[word], classes)
            before = np.bincount(of, pairs[:, word], classes)
            old = of[word]
            table[old] -= after
            table[:, old] -= before
            table[old, old] += pairs[word, word]
            size[old] -= total[word]
            gain = ((_information(table + after) - _information(table)).sum(1)
                    + (_information(table + before[:, None]) - _information(table)).sum(0)
                    - 2 * (_information(size + total[word]) - _information(size)))
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-9 else old
            after[old] -= pairs[word, word]
            before[old] -= pairs[word, word]
            table[new] += after
            table[:, new] += before
            table[new, new] += pairs[word, word]
            size[new] += total[word]
            of[word], moved = new, moved + (new != old)
        if not moved:
            break
    return of


def _frequent_classes(blocks: DataFrame) -> tuple[dict[bytes, int], np.ndarray]:
    """Classes of the most frequent words, and the table of class pairs; the last row and column stand for all other words."""
    top = (blocks.select(F.explode("top").alias("t")).groupBy(F.col("t.word").alias("word")).agg(F.sum("t.n").alias("n"))
           .where("n > 0").orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect())
    number = {bytes(r["word"]): i for i, r in enumerate(top)}
    width, sent = len(number) + 1, blocks.sparkSession.sparkContext.broadcast(number)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                to_top = np.array([sent.value.get(w, width - 1) for w in _unpack_words(row.words)], np.int64)
                word, before = _training(row, _unpack(row.codes))
                found = np.bincount(to_top[before] * width + to_top[word], minlength=width ** 2)
                pair = np.flatnonzero(found)
                yield pd.DataFrame({"pair": pair, "n": found[pair]})

    # At most FREQUENT_WORDS squared rows, however large the corpus.
    found = (blocks.select("trains", "lengths", "codes", "words").mapInPandas(count, "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toPandas())
    pairs = np.zeros(width ** 2)
    pairs[found["pair"]] = found["n"]
    pairs = pairs.reshape(width, width)
    of = np.r_[exchange_classes(pairs[:-1, :-1], CLASSES), CLASSES]
    member = np.eye(CLASSES + 1)[of]
    return {w: int(of[i]) for w, i in number.items()}, member.T @ pairs @ member


def _numbered(blocks: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """The blocks with their words looked up in the corpus' vocabulary, which is dealt in parts by a hash of the word.

    ``order`` lists a block's words by part (of which ``part`` and ``sizes`` tell) and ``ids`` their numbers there.  ``counts`` (in all training
    texts) and ``first`` (true in one block for each word) are in the order of the block's own numbers.  ``classes``
    are those of ``known``, and ``CLASSES`` for all other words, in the order of ``order``.
    """
    parts, sent = max(1, blocks.count()), blocks.sparkSession.sparkContext.broadcast(known)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                words = _unpack_words(row.words)
                part = np.fromiter((crc32(w) % parts for w in words), np.int32, len(words))
                order = np.argsort(part, kind="stable").astype(np.int32)
                found, start = np.unique(part[order], return_index=True)
                mine = np.split(order, start[1:])
                yield pd.DataFrame({"part": found, "block": row.block, "codes": list(map(_pack, mine)),
                                    "words": [_pack_words([words[i] for i in codes]) for codes in mine],
                                    "counts": [_pack(c) for c in np.split(_unpack(row.counts)[order], start[1:])]})

    def number(group: pd.DataFrame) -> pd.DataFrame:
        lists = [_unpack_words(words) for words in group["words"]]
        ids, words = pd.factorize(np.array([w for words in lists for w in words], object))
        counts = np.bincount(ids, _joined(group["counts"]), len(words)).astype(np.int64)
        first = np.zeros(len(ids), bool)
        first[np.unique(ids, return_index=True)[1]] = True
        classes = np.array([sent.value.get(w, CLASSES) for w in words], np.int8)
        ends = np.cumsum([len(words) for words in lists])[:-1]
        return pd.DataFrame({
            "part": group["part"], "block": group["block"], "codes": group["codes"], "ids": [_pack(i) for i in np.split(ids, ends)],
            "counts": [_pack(c, np.int64) for c in np.split(counts[ids], ends)], "first": [_pack(f, bool) for f in np.split(first, ends)],
            "classes": [_pack(c, np.int8) for c in np.split(classes[ids], ends)]})

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        order = _joined(group["codes"])
        back = np.argsort(order)
        return pd.DataFrame({
            "block": group["block"].iloc[:1], "order": [_pack(order)], "part": [group["part"].to_numpy()],
            "sizes": [[len(_unpack(codes)) for codes in group["codes"]]], "ids": [_pack(_joined(group["ids"]))],
            "counts": [_pack(_joined(group["counts"], np.int64)[back], np.int64)], "first": [_pack(_joined(group["first"], bool)[back], bool)],
            "classes": [_pack(_joined(group["classes"], np.int8), np.int8)]})

    looked_up = stored(blocks.select("block", "words", "counts")
                 .mapInPandas(deal, "part int, block long, codes binary, words binary, counts binary").groupBy("part")
                 .applyInPandas(number, "part int, block long, codes binary, ids binary, counts binary, first binary, classes binary")
                 .groupBy("block").applyInPandas(gather, "block long, order binary, part array<int>, sizes array<int>, ids binary, "
                                                         "counts binary, first binary, classes binary"), "block-vocabulary")
    free_shuffles(blocks.sparkSession)
    # New classes join the blocks in every round.
    return dealt_once(blocks.select("block", "docs", "trains", "lengths", "codes").join(looked_up, "block"), "block")


def _by_code(row) -> np.ndarray:
    """The class of each of the block's words, in the order of the block's own numbers."""
    order = _unpack(row.order)
    of = np.empty(len(order), np.int64)
    of[order] = _unpack(row.classes, np.int8)
    return of


def best_classes(word: np.ndarray, near: np.ndarray, n: np.ndarray, now: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class in which each word makes the training text likeliest while all others stay in theirs.

    Word ``word`` stands ``n`` times next to class ``near``: after it, or before it if ``near`` is ``CLASSES + 1`` or
    more.  ``now`` is each word's class and ``table`` counts how often one class follows another; class ``CLASSES``
    holds the words without one.
    """
    links = np.hstack([table[:, :CLASSES].T, table[:CLASSES]])
    size, total = table.sum(0), np.bincount(word, n, len(now)) / 2
    # Few different counts and neighbours: what they gain in each class is worked out once.
    kinds, kind = np.unique(n.astype(np.int64) * links.shape[1] + near, return_inverse=True)
    times, beside = np.divmod(kinds, links.shape[1])
    gain = _information(links[:, beside] + times) - _information(links[:, beside])
    best, choice = np.full(len(now), -np.inf), np.zeros(len(now), np.int64)
    for c in range(CLASSES):
        value = np.bincount(word, gain[c][kind], len(now)) - 2 * (_information(size[c] + total) - _information(size[c]))
        better = (value > best) & (now != c)
        best[better], choice[better] = value[better], c
    # A word's own occurrences are taken out of its class before it is compared with the others.
    placed = now < CLASSES
    own = placed[word]
    held = links[now[word[own]], near[own]]
    stay = (np.bincount(word[own], _information(held) - _information(held - n[own]), len(now))
            - 2 * (_information(size[now]) - _information(size[now] - total)))
    return np.where(placed & (stay >= best - 1e-6), now, choice)


def _reassign(blocks: DataFrame, table: np.ndarray) -> DataFrame:
    """(block, classes) after every word moved to its best class, by its neighbours in all blocks together."""
    width, sent = CLASSES + 1, blocks.sparkSession.sparkContext.broadcast(table)

    def neighbours(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                of, order = _by_code(row), _unpack(row.order)
                place = np.empty(len(order), np.int64)
                place[order] = np.arange(len(place))
                word, before = _training(row, _unpack(row.codes))
                after = np.r_[word[1:], np.int32(0)][:len(word)]
                at, near_before, near_after = place[word], of[before], width + of[after]
                keys, counts = [], []
                for low in range(0, len(place), COUNTED_WORDS):
                    here = (at >= low) & (at < low + COUNTED_WORDS)
                    cell = (at[here] - low) * (2 * width)
                    found = np.bincount(np.r_[cell + near_before[here], cell + near_after[here]])
                    keys.append(np.flatnonzero(found))
                    counts.append(found[keys[-1]])
                    keys[-1] += low * 2 * width
                key, count = np.concatenate(keys), np.concatenate(counts)
                start = np.r_[0, np.cumsum(row.sizes)[:-1]]
                cuts = np.searchsorted(key, start[1:] * (2 * width))
                # Steps between cells and their counts are small numbers, which pack well.
                beside = [_pack(np.r_[np.diff(k, prepend=first * 2 * width), n])
                          for first, k, n in zip(start, np.split(key, cuts), np.split(count, cuts))]
                yield pd.DataFrame({"part": row.part, "block": row.block, "ids": [_pack(i) for i in np.split(_unpack(row.ids), start[1:])],
                                    "now": [_pack(c, np.int8) for c in np.split(_unpack(row.classes, np.int8), start[1:])], "beside": beside})

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        lists = [_unpack(ids) for ids in group["ids"]]
        ids = np.concatenate(lists)
        now = np.zeros(ids.max() + 1, np.int64)
        now[ids] = _joined(group["now"], np.int8)
        found = np.zeros(len(now) * 2 * width)
        for mine, beside in zip(lists, group["beside"]):
            step, n = _unpack(beside).reshape(2, -1)
            at, near = np.divmod(np.cumsum(step, dtype=np.int64), 2 * width)
            # A block lists each word once, so no cell occurs twice here.
            found[mine[at].astype(np.int64) * (2 * width) + near] += n
        key = np.flatnonzero(found)
        of = best_classes(*np.divmod(key, 2 * width), found[key], now, sent.value).astype(np.int8)
        return pd.DataFrame({"part": group["part"], "block": group["block"], "classes": [_pack(of[mine], np.int8) for mine in lists]})

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": group["block"].iloc[:1], "classes": [_pack(_joined(group.sort_values("part")["classes"], np.int8), np.int8)]})

    return stored(blocks.select("block", "trains", "lengths", "codes", "order", "part", "sizes", "ids", "classes")
                  .mapInPandas(neighbours, "part int, block long, ids binary, now binary, beside binary")
                  .groupBy("part").applyInPandas(choose, "part int, block long, classes binary")
                  .groupBy("block").applyInPandas(gather, "block long, classes binary"), "word-classes")


def _count_classes(blocks: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each class follows another in the training texts, and how many different words of them each class has."""
    width = CLASSES + 1

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                of = _by_code(row)
                word, before = _training(row, _unpack(row.codes))
                new = _unpack(row.first, bool) & (_unpack(row.counts, np.int64) > 0)
                yield pd.DataFrame({"cell": np.arange(width ** 2 + width), "n": np.r_[
                    np.bincount(of[before] * width + of[word], minlength=width ** 2),
                    np.bincount(of[new], minlength=width)]})

    found = (blocks.select("trains", "lengths", "codes", "order", "counts", "first", "classes")
             .mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    cells = np.zeros(width ** 2 + width)
    cells[found["cell"]] = found["n"]
    return cells[:width ** 2].reshape(width, width), cells[width ** 2:]


def _likelihood(table: np.ndarray) -> float:
    """Log-likelihood of the training text under its classes, a word on average, but for a constant."""
    return (_information(table).sum() - 2 * _information(table.sum(0)).sum()) / max(1, table.sum())


def _with_classes(blocks: DataFrame) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """The numbered blocks with every word's class, and what ``_count_classes`` finds in them.

    All words are exchanged in rounds until a round makes the training text hardly likelier.
    """
    known, table = _frequent_classes(blocks)
    numbered = _numbered(blocks, known)
    placed, best = numbered, None
    while True:
        free_shuffles(blocks.sparkSession)
        moved = numbered.drop("classes").join(_reassign(placed, table), "block")
        table, distinct = _count_classes(moved)
        if best and _likelihood(table) < _likelihood(best[1]) + LEAST_GAIN:
            return max(best, (moved, table, distinct), key=lambda found: _likelihood(found[1]))
        placed, best = moved, (moved, table, distinct)


@dataclass(frozen=True)
class ClassModel:
    """log10 chances: of a class after a class, of an unknown word after a class; and training totals."""

    steps: np.ndarray
    unknown: np.ndarray
    class_words: np.ndarray
    total: int
    distinct: int

    def score(self, counts: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 chance of each word of running text under this model, and under smoothed word frequencies.

        ``counts`` and ``classes`` are those of each word; the first one is the end word
        that precedes the text, and gets no chance.  After an unknown word the class
        before it still counts.
        """
        base = np.log10((counts[1:] + 0.5) / (self.total + 0.5 * (self.distinct + 1)))
        if not self.total:
            return np.zeros(len(base)), base
        known = counts > 0
        last = np.maximum.accumulate(np.where(known, np.arange(len(counts)), 0))[:-1]
        before, now = classes[last], classes[1:]
        within = np.log10(np.maximum(counts[1:] - DISCOUNT, DISCOUNT) / np.maximum(self.class_words[now], 1))
        return np.where(known[1:], self.steps[before, now] + within, self.unknown[before]), base


def _fit(table: np.ndarray, distinct: np.ndarray) -> ClassModel:
    table, distinct = table[:CLASSES, :CLASSES], distinct[:CLASSES]
    size = table.sum(0)
    share = size / max(1, size.sum())
    chance = (table + share) / (table.sum(1, keepdims=True) + 1)
    with np.errstate(divide="ignore"):
        return ClassModel(np.log10(chance), np.log10(chance @ (DISCOUNT * distinct / np.maximum(size, 1))), size, int(size.sum()), int(distinct.sum()))


def score_texts(docs: DataFrame, trains: Column) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) with a model learned from the rows where ``trains`` is true.

    Words are runs without white space, A-Z lower-cased; each text, also an empty or
    null one, ends with an end word.  Returns doc_id, trained (whether the row was
    learned from), n_tokens, n_known (words seen in training), train_tokens, base_score
    (log10 probability under smoothed word frequencies) and score (under the class
    model).  Both give all unseen words together the chance of one unknown word.
    """
    blocks = stored(docs.select("doc_id", "text", F.coalesce(trains, F.lit(False)).alias("trains")).mapInPandas(
        _blocks, "block long, docs array<long>, trains array<boolean>, lengths array<int>, codes binary, "
                 "words binary, counts binary, top array<struct<word:binary,n:long>>"), "text-blocks")
    placed, table, distinct = _with_classes(blocks)
    model = docs.sparkSession.sparkContext.broadcast(_fit(table, distinct))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                codes = np.r_[np.int32(0), _unpack(row.codes)]
                counts = _unpack(row.counts, np.int64)[codes]
                ours, base = model.value.score(counts, _by_code(row)[codes])
                start = np.r_[0, np.cumsum(row.lengths)[:-1]]
                yield pd.DataFrame({
                    "doc_id": row.docs, "trained": row.trains, "n_tokens": row.lengths,
                    "n_known": np.add.reduceat((counts[1:] > 0).astype(np.int64), start), "train_tokens": model.value.total,
                    "base_score": np.add.reduceat(base, start), "score": np.add.reduceat(ours, start)})

    return placed.select("docs", "trains", "lengths", "codes", "order", "counts", "classes").mapInPandas(
        score, "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def run_text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document scored; a fifth of them, by a hash of their identifier, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scores = score_texts(read_table(spark, root, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
