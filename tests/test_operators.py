"""Reusable operators checked on small rows built here, against brute force."""

from __future__ import annotations

import itertools
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from marquee.functions.text import character_list, distinct_list_items, folded, normalized_name
from marquee.functions.years import calendar_decade, decade_index
from marquee.operators.best import best_per_key


def test_best_per_key_orders_nulls_last_both_ways(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 5, "x"), ("a", 1.0, 7, "y"), ("a", None, 9, "z"),
         ("b", None, None, "p"), ("b", None, 3, "q"), ("c", 2.0, 1, "r")],
        "k string, score double, votes int, name string")
    best = {r.k: r.name for r in best_per_key(
        df, ["k"], [("score", "desc"), ("votes", "desc"), ("name", "asc")], ["name"]).collect()}
    assert best == {"a": "y", "b": "q", "c": "r"}
    worst_first = {r.k: r.name for r in best_per_key(
        df, ["k"], [("score", "asc"), ("votes", "asc")], ["name"]).collect()}
    assert worst_first == {"a": "x", "b": "q", "c": "r"}


def test_year_functions(spark):
    df = spark.createDataFrame([(2000,), (1915,), (2019,), (1999,), (1900,), (None,)], "y int")
    got = [(r.y, r.d, r.c) for r in df.select("y", decade_index("y").alias("d"),
                                              calendar_decade("y").alias("c")).collect()]
    assert got == [(2000, 1, 2000), (1915, 2, 1910), (2019, 2, 2010), (1999, 10, 1990),
                   (1900, 1, 1900), (None, None, None)]


def test_list_text(spark):
    df = spark.createDataFrame([("Drama,Drama",), ("\\N",), ("null",), (None,), ("A,B,A",), ("Solo",)],
                               "g string")
    got = [sorted(r.items) for r in df.select(distinct_list_items("g").alias("items")).collect()]
    assert got == [["Drama"], [], [], [], ["A", "B"], ["Solo"]]


def test_character_list_parsing(spark):
    # Made-up character texts, including malformed ones.
    texts = ['["Role"]', '["A","B"]', "\\N", None, "not a list", '["Unclosed"', "[]", ' ["Pad"] ']
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r.parsed for r in df.select(character_list("c").alias("parsed")).collect()]
    assert got == [["Role"], ["A", "B"], None, None, None, None, [], ["Pad"]]


def test_unicode_folding_matches_python(spark):
    # Made-up names exercising compatibility forms, case and white space.
    names = ["  The  Live\\tShow ", "ＬＩＶＥ ｓｈｏｗ", "Straße", "ǅemal", "İstanbul", "ﬁlm ⅰⅴ",
             "Ａ Ｂ", "plain", "ΟΔΥΣΣΕΥΣ", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    rows = df.select("n", folded("n").alias("f"), normalized_name("n").alias("k")).collect()
    for r in rows:
        if r.n is None:
            assert r.f is None and r.k is None
            continue
        expect = unicodedata.normalize("NFKC", r.n).lower()
        assert r.f == expect
        assert r.k == " ".join(expect.replace("\\t", " ").split(" ")).strip() or r.k == " ".join(
            expect.split())


def test_folding_sends_only_non_ascii_to_python(spark):
    df = spark.range(1000).select(F.concat(F.lit("Title "), F.col("id").cast("string")).alias("n"))
    assert df.where(folded("n") != F.lower("n")).count() == 0


def test_split_hot_key_join_equals_the_plain_join(spark):
    from marquee.operators.joins import hot_values, split_hot_key_join

    # Made-up facts where one key holds a third of the rows, plus keys missing from the dimension.
    facts = ([("hot", i) for i in range(300)] + [(f"k{i % 50}", i) for i in range(600)]
             + [("absent", 1), (None, 2)])
    dim = [("hot", "H")] + [(f"k{i}", f"name{i}") for i in range(40)]
    f = spark.createDataFrame(facts, "key string, v int")
    d = spark.createDataFrame(dim, "key string, name string")
    assert "hot" in {r.key for r in hot_values(f, "key", 0.01).collect()}
    for how in ("inner", "left"):
        got = sorted(map(tuple, split_hot_key_join(f, d, "key", how, share=0.01)
                         .select("key", "v", "name").collect()), key=repr)
        want = sorted(map(tuple, f.join(d, "key", how).select("key", "v", "name").collect()), key=repr)
        assert got == want


def test_number_within_matches_a_window_with_a_hot_group(spark):
    from pyspark.sql import Window

    from marquee.operators.ranking import number_within

    rng = random.Random(11)
    # Made-up rows: group "hot" holds most of them; order keys repeat, ids break ties.
    rows = [("hot" if rng.random() < 0.6 else f"g{rng.randrange(30)}", rng.randrange(20), f"id{i:05d}")
            for i in range(3000)] + [(None, 1, "idnull")]
    df = spark.createDataFrame(rows, "grp string, score int, id string").repartition(9)
    order = [F.col("score").desc(), F.col("id").asc()]
    got = {r.id: r.top for r in number_within(df, ["grp"], order).collect()}
    w = Window.partitionBy("grp").orderBy(*order)
    want = {r.id: r.top for r in df.withColumn("top", F.row_number().over(w)).collect()}
    assert got == want


def test_scale_conf_sizes_partitions_from_input():
    from marquee.session import TARGET_PARTITION_BYTES, scale_conf

    big = scale_conf(100 * 1024 ** 4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // TARGET_PARTITION_BYTES
    small = scale_conf(1024, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 24


def test_number_within_is_stable_under_column_pruning(spark):
    from pyspark.sql import Window

    from marquee.operators.ranking import number_within

    rng = random.Random(3)
    # Made-up rows with a wide payload, so that reading only the numbers
    # prunes columns differently from reading whole rows.
    rows = [(f"p{rng.randrange(5)}", rng.randrange(50), f"t{i:05d}", "x" * rng.randrange(30))
            for i in range(4000)]
    df = spark.createDataFrame(rows, "grp string, cast int, id string, payload string").repartition(7)
    numbered = number_within(df, ["grp"], ["cast", "id"], name="pos")
    want = {r.id: r.pos for r in df.withColumn(
        "pos", F.row_number().over(Window.partitionBy("grp").orderBy("cast", "id"))).collect()}
    assert {r.id: r.pos for r in numbered.select("id", "pos").collect()} == want
    assert numbered.where(F.col("pos") <= 3).count() == 15
