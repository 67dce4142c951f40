"""Corpus operators against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import datetime
import hashlib
import json
import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marquee.llm import (class_model, common, decontamination, exact_copies, mixing, near_copies, page_text, quality,
                         token_ledger, tool_calls, toxicity)
from marquee.llm.common import letter_words
from marquee.llm.fm_index import FmIndex, suffix_order
from marquee.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, recipe string, n_words int"
RANDOM = random.Random(5)
WORDS = [f"w{i:03d}" for i in range(300)]


def prose(words: int) -> str:
    return " ".join(RANDOM.choice(WORDS) for _ in range(words)) + "."


def table(spark, texts, sources=("a", "b", None)):
    """Documents with columns whose names the operators use inside."""
    rows = [(None if i == 3 else i, t, "en", sources[i % len(sources)], len(t or ""), "extra", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    long, plain = prose(30_000), [prose(60) for _ in range(20)]
    return [None, "", "  \n", "x", *plain, plain[0].upper(), plain[0], "Ä " + plain[1], "ä " + plain[1], long, long.lower(), "!!! ..."]


def test_exact_copies(spark, texts):
    docs = table(spark, [*texts, texts[5]])
    docs = docs.unionByName(docs.where("doc_id = 7"))
    lower = [(r.doc_id, (r.text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
             for r in docs.collect()]
    size, keep = Counter(t for _, t in lower), {}
    for i, t in lower:
        keep[t] = max(keep.get(t, -1), -1 if i is None else i)
    got = exact_copies.exact_copies(docs).collect()
    want = sorted((str(i), keep[t] if keep[t] >= 0 else None, size[t], hashlib.sha256(t.encode()).hexdigest()) for i, t in lower)
    assert sorted((str(r.doc_id), r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(size)
    kept = exact_copies.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(size)


def test_suffix_order_and_search():
    codes = np.array([RANDOM.randint(1, 4) for _ in range(500)] + [2] * 40)
    assert list(suffix_order(codes)) == sorted(range(len(codes)), key=lambda i: list(codes[i:]))
    index = FmIndex(codes)
    phrases = np.array([[0, 2, 2], [1, 2, 3], [4, 4, 4], [0, 0, 1], [-1, 2, 2]])
    low, high = index.search(phrases)
    for phrase, a, b in zip(phrases, low, high):
        wanted = [c for c in phrase if c]
        places = [i for i in range(len(codes) - len(wanted) + 1) if list(codes[i:i + len(wanted)]) == wanted]
        assert sorted(index.locate(np.arange(a, b))) == places


@pytest.mark.parametrize("block_words", [1_000_000, 30])
def test_benchmark_passages(spark, texts, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    passage, other = prose(25), prose(14)
    docs = table(spark, [*texts, "x y " + passage.upper(), passage[5:] + " " + passage + other, "w001 ONLY tiny-item w002", other])
    items = [(1, passage), (2, other), (10, "tiny item"), (2, other), (None, "only"), (4, None), (5, "...")]
    found = decontamination.benchmark_passages(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    phrases = [(i, w[k:k + 10]) for i, t in items for w in [letter_words(t)] for k in range(min(len(w), max(1, len(w) - 9)))]
    for row in found:
        words, hit, names = letter_words(row.text), set(), set()
        for item, phrase in phrases:
            for k in range(len(words) - len(phrase) + 1):
                if words[k:k + len(phrase)] == phrase:
                    hit.update(range(k, k + len(phrase)))
                    names |= {str(item)} - {"None"}
        assert (row["__n_words"], row["__n_hit"], row["__items"]) == (len(words), len(hit), sorted(names))
        assert {i for s in row["__spans"] for i in range(s.start, s.stop)} == hit
    assert sum(r["__n_hit"] > 0 for r in found) == 4


def test_near_copies(spark, texts):
    base = prose(400).split()
    edited = [" ".join(w if i % 100 != k else "new" for i, w in enumerate(base)) for k in range(0, 80, 8)]
    docs = table(spark, [*texts, " ".join(base), *edited, " ".join(base[:200] + prose(200).split())])
    rows = near_copies.near_copies(docs).collect()
    classes = Counter(r.class_id for r in rows)
    first = len(texts)
    assert {r.class_id for r in rows if r.doc_id is not None and first <= r.doc_id < first + 11} == {first + 10}
    assert classes[first + 11] == 1 and len(rows) == docs.count()
    assert sum(r.kept for r in rows if (r.doc_id or 0) in (0, 1, 2, first - 1)) >= 4, "texts without words stay apart"
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in rows)


@pytest.mark.parametrize("block_shingles", [1_000_000, 700])
def test_every_shingle_is_weighed_by_its_number_of_texts(spark, monkeypatch, block_shingles):
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", block_shingles)
    rng, common, rare = random.Random(8), "a line on every second page", "a line that only three pages have"
    texts, smallest = [], set()
    while len(texts) < 80:
        i = len(texts)
        text = " ".join(str(rng.random()) for _ in range(50)) + (" " + common if i % 2 else "") + (" " + rare if i < 3 else "")
        own = set(next(near_copies._smallest([pd.DataFrame({"text": [text]})]))["smallest"][0])
        if not own & smallest:
            texts.append(text)
            smallest |= own
    having = Counter(s for t in texts for s in near_copies.shingle_counts(t)[0].tolist())
    assert {1, 3, 40} <= set(having.values())
    # Copies of a text do not make its shingles common.
    rows = near_copies.sketched(spark.createDataFrame(list(enumerate([*texts, *[texts[5]] * 30, None])), "doc_id long, text string").repartition(7)).collect()
    assert len(rows) == 111
    for r in rows:
        shingles, counts = near_copies.shingle_counts(texts[r.doc_id if r.doc_id < 80 else 5] if r.doc_id < 110 else None)
        expected = [32 * (1 + np.log10(c)) * np.log(81 / having[s]) / np.log(81) for s, c in zip(shingles.tolist(), counts)]
        assert np.allclose(np.frombuffer(r.weights, np.uint8), np.maximum(1, np.round(expected)), atol=1)


def test_a_large_class_is_compared_with_one_centre(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "CENTRE_PAIRS", 20)
    compared, base = [], prose(300).split()
    whole = near_copies._compared

    def counting(pairs, sets):
        compared.append(pairs.count())
        return whole(pairs, sets)

    monkeypatch.setattr(near_copies, "_compared", counting)
    docs = table(spark, [" ".join(w if i != k else "new" for i, w in enumerate(base)) for k in range(10, 290, 2)])
    assert {r.class_size for r in near_copies.near_copies(docs).collect()} == {140}
    assert sum(compared) < 1.5 * 140


def test_links_between_classes_are_all_found(spark):
    """Texts around a common passage, too unlike for one class, with some similar pairs among them."""
    rng = np.random.default_rng(3)
    passage, sets = rng.choice(10_000, 60, False), []
    for i in range(60):
        own = rng.choice(np.arange(10_000, 90_000), rng.integers(5, 40), False)
        sets.append(np.r_[passage, own] if i % 4 else np.r_[sets[-1][4:], own[:3]] if i else passage)
    rows = []
    for i, members in enumerate(sets):
        members = np.unique(members)
        weights = np.where(members % 7 == 0, 48, 32).astype(np.uint8)
        rows.append((bytes([i]), bytes([i // 3]), members.astype(np.uint32).tobytes(), weights.tobytes()))
    expected = {(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and a[1] != b[1]
                and near_copies.similarity(a[2], a[3], b[2], b[3]) >= near_copies.SIMILARITY}
    table = spark.createDataFrame(rows, "node binary, label binary, shingles binary, weights binary")
    found = near_copies._links_between(table.select("node", "label"), table.drop("label")).collect()
    assert {(bytes(r.node), bytes(r.centre)) for r in found} == expected and len(expected) > 5


def test_deep_and_long_pages():
    deep = [f"{'<div>' * 3000}text {i}{'</div>' * 3000}<p>end {i}" for i in range(9)]
    assert page_text.extract(deep) == [f"text {i}\nend {i}" for i in range(9)]
    long = ["".join(f"<p>line {k} of {i}</p>" for k in range(3000 + i)) for i in range(9)]
    assert [t.count("\n") for t in page_text.extract(long)] == [2999 + i for i in range(9)]


def test_draws_agree_as_often_as_sets_are_alike():
    rng = np.random.default_rng(1)
    shingles = np.sort(rng.integers(0, 2 ** 63, 3000, dtype=np.uint64))
    weights = rng.choice([1.0, 1.0, 2.0, 0.4], 3000)
    same = total = 0.0
    for _ in range(60):
        a, b = np.sort(rng.choice(3000, 200, False)), None
        b = np.sort(np.r_[a[:160], rng.choice(np.setdiff1d(np.arange(3000), a), 40, False)])
        drawn = near_copies.weighted_draws(np.r_[shingles[a], shingles[b]], np.r_[weights[a], weights[b]], np.array([0, 200]))
        same += (drawn[0] == drawn[1]).mean()
        total += weights[np.intersect1d(a, b)].sum() / weights[np.union1d(a, b)].sum()
    assert abs(same - total) / 60 < 0.04


def test_mix_meets_targets(spark):
    docs = table(spark, [None, "", *[prose(RANDOM.randint(1, 90)) for _ in range(400)]], ("a", "a", "a", "b", "c", None))
    rows = mixing.mix_sources(docs).collect()
    taken, target, size = Counter(), {}, Counter()
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source_size] += r.taken
        size[r.source_size] += r.size
        target[r.source_size] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 and size[s] == s for s in target)
    assert math.isclose(sum(target.values()), 1.5 * sum(size.values()))
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(7)).collect()))
    mix = mixing.mixed_documents(docs)
    assert mix.columns == [*docs.columns, "epoch", "take_words"]
    assert mix.agg(F.sum("take_words")).first()[0] == sum(taken.values())


def test_token_ledger_applies_each_batch_once(spark):
    ledger = new_run_dir(spark, "ledger-test")
    docs = spark.createDataFrame([("a b, c", "s", "en"), ("d", "s", "en"), (None, None, None)], "text string, source string, lang string")
    counts = token_ledger.count_tokens(docs)
    assert token_ledger.commit(ledger, "one", token_ledger.changes(counts))
    assert not token_ledger.commit(ledger, "one", token_ledger.changes(counts)), "a second delivery changes nothing"
    gone = token_ledger.count_tokens(docs.where("text = 'd'"))
    assert token_ledger.commit(ledger, "two", token_ledger.changes(gone, -1))
    assert token_ledger.commit(ledger, "three", token_ledger.changes(gone.limit(1), 0, F.lit(5)))
    got = {(r.source, r.tokenizer): (r.documents, r.tokens) for r in token_ledger.totals(spark, ledger).collect()}
    assert got[None, "words-1"] == (1, 0)
    assert sorted([got["s", "words-1"], got["s", "pieces-1"]]) in ([(1, 3), (1, 9)], [(1, 4), (1, 8)])


def test_quality_learns_from_statistics(spark):
    shouts = [prose(50).upper().replace(" ", "!! ") for _ in range(150)]
    rows = [(i, t, int(i >= 150)) for i, t in enumerate([*shouts, *[prose(50) for _ in range(150)]])]
    model = quality.fit_quality(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    new = table(spark, [None, "", shouts[0].lower().upper(), prose(10), *[prose(50) for _ in range(9)], *shouts[:9]])
    scores = [r.score for r in quality.score_quality(new, model).join(new, "doc_id").orderBy("doc_id").collect()]
    assert all(0 <= s <= 1 for s in scores) and min(scores[3:12]) > max(scores[12:])
    steps_at, steps = quality.isotonic(np.array([1.0, 2, 3, 4]), np.array([0.0, 1, 0, 1]))
    assert np.interp([1, 2, 3, 4], steps_at, steps).tolist() == [0, 0.5, 0.5, 1]


def test_toxicity_finds_abusive_words_and_their_forms(spark):
    # "grobian" is made up as an abusive word for this test.
    bad = [prose(30) + " grobian" + RANDOM.choice(["", "en", "isch"]) for _ in range(80)]
    rows = [(i, t, int(i < 80)) for i, t in enumerate([*bad, *[prose(30) for _ in range(400)]])]
    model = toxicity.fit_severity(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    docs = table(spark, [None, "", prose(3000), "You GROBIANLICH.", prose(20), prose(3000) + " grobian"])
    found = toxicity.grade_texts(docs, model)
    assert sorted(r.text[-9:] for r in found.where("__toxic").collect()) == [" grobian", "BIANLICH."] or found.where("__toxic").count() == 2
    assert toxicity.fit_severity(spark.createDataFrame([], "doc_id long, text string, label int")).at_least("x")[0] < 0.01


def test_texts_are_sent_once_to_be_graded(spark):
    docs = table(spark, [prose(20), None])
    graded = toxicity.grade_texts(docs, toxicity.SeverityModel({}, np.array([40.0])))
    sent = graded._jdf.queryExecution().optimizedPlan().children().head().output()
    assert sent.size() == len(docs.columns) and graded.count() == 2


def test_rare_abusive_words_count_however_many_texts_are_toxic(spark):
    # "grobian" and "lumpazi" are made up as abusive words for this test.
    bad = [prose(20) + (" lumpazi" if i < 12 else " grobian") for i in range(1500)]
    copied = [prose(20) + " harmlos grobian"] * 30
    rows = [(i, t, int(i < 1530)) for i, t in enumerate([*bad, *copied, *[prose(20) for _ in range(3000)]])]
    model = toxicity.fit_severity(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    assert model.at_least(prose(20) + " lumpazi")[0] >= toxicity.TOXIC_AT > model.at_least(prose(20) + " harmlos")[0]


def test_class_model_is_a_distribution_and_beats_frequencies(spark):
    left, right = [f"l{i}" for i in range(40)], [f"r{i}" for i in range(40)]
    texts = [" ".join(RANDOM.choice((left, right)[(i + d) % 2]) for i in range(60)) for d in range(300)] + [None, "", "UNSEEN l1"]
    docs = table(spark, texts)
    rows = class_model.score_texts(docs, F.coalesce(F.col("doc_id") % 5 != 1, F.lit(True)) & (F.length("text") > 20)).collect()
    assert len(rows) == len(texts)
    held = [r for r in rows if not r.trained and r.n_tokens > 10]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.2 * sum(r.n_tokens for r in held)
    seen = Counter(w for t, r in zip(texts, range(999)) if t and len(t) > 20 and r % 5 != 1 or r == 3 for w in [*t.split(), "</s>"])
    assert {r.train_tokens for r in rows} == {sum(seen.values())}
    # The chances of all words after one class, unknown words included, add up to 1.
    counts, classes = np.array([6, 3, 1, 5, 2]), np.array([0, 0, 0, 1, 1])
    size, distinct = np.array([10.0, 7.0]), np.array([3.0, 2.0])
    chance = np.array([[0.25, 0.75], [0.5, 0.5]])
    model = class_model.ClassModel(np.log10(chance), np.log10(chance @ (class_model.DISCOUNT * distinct / size)), size, 17, 5)
    after = [10 ** model.score(np.array([6, n]), np.array([0, c]))[0][0] for n, c in [*zip(counts, classes), (0, 0)]]
    assert math.isclose(sum(after), 1)


def test_counts_and_word_frequencies_match_brute_force(spark, texts):
    docs = table(spark, texts)
    got = class_model.score_texts(docs, F.col("doc_id") % 4 != 1).collect()
    words = {None if i == 3 else i: [*"".join(c.lower() if c.isascii() else c for c in t or "").split(), " "] for i, t in enumerate(texts)}
    seen = Counter(w for i, found in words.items() if i is not None and i % 4 != 1 for w in found)
    total = sum(seen.values())
    assert len(got) == len(texts)
    for row in got:
        found = words[row.doc_id]
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in found)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(found), sum(w in seen for w in found), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)


def test_classes_do_not_depend_on_blocks(spark, monkeypatch):
    monkeypatch.setattr(class_model, "FREQUENT_WORDS", 20)
    left, right = [f"l{i}" for i in range(60)], [f"r{i}" for i in range(60)]
    texts = [" ".join(RANDOM.choice((left, right)[(i + d) % 2]) for i in range(30)) for d in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    one, many = ({r.doc_id: r.score for r in class_model.score_texts(docs.repartition(n), F.lit(True)).collect()} for n in (1, 12))
    assert one.keys() == many.keys() and all(math.isclose(one[i], many[i], abs_tol=0.02 * 30) for i in one)


def test_rows_dealt_once_stay_where_they_are(spark):
    rows = common.dealt_once(spark.range(100).selectExpr("id AS block", "id * 2 AS codes"), "block")
    joined = rows.join(spark.range(100).selectExpr("id AS block", "id * 3 AS classes").hint("merge"), "block")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert joined.where("codes = 2 * block AND classes = 3 * block").count() == 100


def test_words_are_exchanged_until_it_hardly_helps(spark, sf001, monkeypatch):
    tables, count = [], class_model._count_classes
    monkeypatch.setattr(class_model, "_count_classes", lambda blocks: tables.append(count(blocks)) or tables[-1])
    assert class_model.run_text_scores(spark, sf001).count()
    likely = [class_model._likelihood(table) for table, _ in tables]
    assert max(likely) > likely[0] + 0.05 and likely[-1] < likely[-2] + class_model.LEAST_GAIN


def test_exchange_separates_word_kinds():
    pairs = np.zeros((8, 8))
    pairs[:4, 4:] = pairs[4:, :4] = 10
    of = class_model.exchange_classes(pairs, 2)
    assert len(set(of[:4])) == len(set(of[4:])) == 1 and of[0] != of[4]


def test_page_text_leaves_out_the_template(spark):
    page = ("<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li>Menu</ul></nav><div class='top'>Our Site</div>"
            "<article><h1>{0} &amp; more</h1><p>First <b>{0}\n  bold<br>line<p>Second &lt;{0}&gt;</p><div class='comments'>me too</div></article>"
            "<script>var x='</p>';</script><form>Search</form><footer>&copy; us</footer></body></html>")
    rows = [(i, f"http://host.example/{i}", page.format(f"story {i}")) for i in range(12)]
    rows += [(20, None, None), (21, "http://a.example", ""), (22, "http://a.example", "plain <b>text"), (23, "http://a.example", "<p>a<td>b</nav>c")]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"story {i} & more\nFirst story {i} bold line\nSecond <story {i}>" for i in range(12))
    assert (got[20], got[21], got[22], got[23]) == ("", "", "plain text", "a\nb\nc")


@pytest.mark.parametrize("page", [
    '<div class="layout has-sidebar"><article><h1>Title</h1><p>Story</article></div>',
    '<div id="page" class="no-ads"><h1>Title</h1><p>Story</div>',
    '<body style="overflow:hidden"><div class="hidden-xs"><h1>Title</h1><p>Story</div>',
    '<article><div class="entry-header"><h1>Title</h1></div><p>Story<div class="comments"><p>me too</div></article>',
    '<article><div class="header banner"><h1>Title</h1></div><p>Story</article><div class="related"><article>More</article></div>',
    '<form><div class="search"><main><h1>Title</h1><p>Story<p hidden>no<p style="color:red; display: none">no</main></div></form>',
])
def test_wrappers_do_not_take_the_article_along(page):
    assert page_text.extract([page]) == ["Title\nStory"]


def test_tool_calls_are_linked_checked_and_ordered(spark):
    # Invented chat turns and tool calls.
    messages = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 2, None, None)], "conv_id long, turn long, role string, text string")
    good = '{"q": "x", "n": 1}'
    calls = [(1, 1, "a", "find", good, None), (1, 1, "b", "find", '{"n":"1","q":"x"}', ["a"]), (1, 1, "c", "find", good, ["a", "b", "a"]),
             (1, 1, "d", "sing", "{}", ["nowhere"]), (1, 1, "e", "find", good, ["f"]), (1, 1, "f", "find", good, ["a", "e"]),
             (1, 1, "g", "find", "{broken", None), (1, 1, "h", "find", '{"q":"x","z":2}', None)]
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, after array<string>")
    results = spark.createDataFrame([("a", "two"), ("a", "one"), ("b", "r"), ("zz", "r"), (None, "r")], "call_id string, content string")
    schema = {"find": {"q": ("string", True), "n": ("integer", False)}, "sing": {}}
    rows = tool_calls.format_chats(messages, calls, results, schema).collect()
    got = {r.call_id: (r.status, r.level) for r in rows if r.call_id}
    assert got == {"a": ("ok", 0), "b": ("bad_arguments", 1), "c": ("no_result", 2), "d": ("no_result", 0), "e": ("circular", 0),
                   "f": ("circular", 0), "g": ("bad_arguments", 0), "h": ("bad_arguments", 0)}
    lines = {r.call_id: r.json for r in rows}
    assert lines["a"] == '{"arguments":{"n":1,"q":"x"},"id":"a","name":"find","result":"one"}'
    assert all(json.dumps(json.loads(x), sort_keys=True, separators=(",", ":")) == x for x in lines.values())


def test_calls_come_after_all_that_they_need(spark):
    """Levels are the longest way back to a call without predecessors, on random graphs with and without circles."""
    dice, needs = random.Random(11), {}
    for graph in range(30):
        size = dice.choice([1, 4, 12, 40])
        for i in range(size):
            low = 0 if graph % 5 else i + 1  # every fifth graph may have circles
            others = range(size) if low and dice.random() < 0.1 else range(i)
            needs[f"{graph}-{i}"] = [f"{graph}-{dice.choice(others)}" for _ in range(dice.randint(0, 3)) if len(others)]
    calls = spark.createDataFrame([(k, v or None) for k, v in needs.items()], "call_id string, after array<string>")
    level, waiting = {}, dict(needs)
    while ready := {k: 1 + max((level[a] for a in v), default=-1) for k, v in waiting.items() if all(a in level for a in v)}:
        level |= ready
        waiting = {k: v for k, v in waiting.items() if k not in ready}
    assert waiting, "some calls wait in circles"
    assert {r.call_id: r.level for r in tool_calls.call_levels(calls).collect()} == level | dict.fromkeys(waiting)


def test_template_is_decided_by_place():
    """A heading that all articles share stays, as does a template's text inside a story."""
    page = "<body><div>Our site</div><article><h2>Ingredients</h2><p>{}</p></article><div>Write to us</div></body>"
    stories = [f"Story {i}" for i in range(9)] + ["Our site"]
    assert page_text.extract([page.format(s) for s in stories]) == [f"Ingredients\n{s}" for s in stories]


def test_forms_and_names_around_a_page():
    wrapped = "<body><form action='/'><h1>Title</h1><p>A long story.</p><input name='x'></form><form>Search</form></body>"
    assert page_text.extract([wrapped]) == ["Title\nA long story."]
    named = "<div class='left-sidebar'>Links</div><div class='has-sidebar'><p>Story</p></div><div class='site-footer'>About us</div>"
    assert page_text.extract([named]) == ["Story"]


def test_values_pass_the_pipeline_unchanged(spark, tmp_path):
    """Large numbers beside nulls, odd types, and columns named like those that the stages add."""
    import corpus_pipeline

    rows = [(2 ** 53 + 1 + i if i % 4 else None, prose(40 + i), "en", "a" if i % 3 else None, 2 ** 60 + i if i % 2 else None, i, "w" if i % 5 else None,
             datetime.datetime(2026, 1, 1, 0, 0, i, i), None if i % 3 else [i, None]) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, epoch int, take_words string, "
                                       "at timestamp, list array<int>")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(30))], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == [*docs.columns, "epoch_", "take_words_"]
    assert {str(tuple(r)[:-2]) for r in mixed.collect()} <= {str(tuple(r)) for r in docs.collect()}
    assert mixed.select("text").distinct().count() >= 20


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    bench = spark.createDataFrame([], "item_id int, text string")
    assert exact_copies.drop_exact_copies(docs).count() == 0
    assert near_copies.drop_near_copies(docs).count() == 0
    assert decontamination.drop_contaminated(docs, bench).count() == 0
    assert mixing.mixed_documents(docs).count() == 0
    assert class_model.score_texts(docs, F.lit(True)).count() == 0
    assert toxicity.drop_toxic(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
    assert quality.score_quality(docs, quality.fit_quality(docs.withColumn("label", F.lit(1)))).count() == 0
    assert page_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
