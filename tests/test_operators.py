"""Operators against brute-force versions on small tables built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saleslake.functions import parse_mdy, read_price, read_quantity
from saleslake.operators import paginate, pick_first, rank_within, top_k


def brute_rank(rows):
    out = []
    for g, v in rows:
        out.append(1 + sum(1 for g2, v2 in rows if g2 == g and v2 is not None and (v is None or v2 > v)))
    return out


@pytest.mark.parametrize("partitions", [None, 1, 3, 7, 16])
def test_rank_within_matches_brute_force(spark, partitions):
    rnd = random.Random(partitions)
    groups = ["a", "b", None, "c"]
    # One group holds most rows so that it spans several range partitions; ties and NULL measures included.
    rows = [(rnd.choice(["a"] * 6 + groups), None if rnd.random() < 0.03 else Decimal(rnd.randint(0, 40)) / 4) for _ in range(600)]
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id int, g string, v decimal(20,2)")
    got = {r.id: r.rank for r in rank_within(df, ["g"], "v", partitions=partitions).collect()}
    assert [got[i] for i in range(len(rows))] == brute_rank(rows)


def test_top_k_keeps_ties_at_the_cut(spark):
    df = spark.createDataFrame([("x", 9), ("x", 8), ("x", 8), ("x", 7), ("y", 1), (None, 3)], "g string, v int")
    got = sorted((r.g or "", r.v, r.rank) for r in top_k(df, ["g"], "v", 2).collect())
    assert got == [("", 3, 1), ("x", 8, 2), ("x", 8, 2), ("x", 9, 1), ("y", 1, 1)]


def test_pick_first_prefers_latest_then_attributes(spark):
    t = dt.datetime
    rows = [
        ("k", "b", t(2023, 1, 1)),
        ("k", "a", t(2023, 1, 1)),
        ("k", "z", None),
        ("m", None, t(2022, 1, 1)),
        ("m", "q", t(2022, 1, 1)),
        ("n", "only", None),
    ]
    df = spark.createDataFrame(rows, "key string, name string, ts timestamp")
    got = {r.key: (r.name, r.ts) for r in pick_first(df, ["key"], [("ts", True), ("name", False)], ["name", "ts"]).collect()}
    assert got == {"k": ("a", t(2023, 1, 1)), "m": ("q", t(2022, 1, 1)), "n": ("only", None)}


def test_paginate_pages_partition_the_table(spark):
    rows = [(i % 5, f"k{i:03d}") for i in range(37)] + [(None, "n1")]
    df = spark.createDataFrame(rows, "v int, key string")
    pages = [paginate(df, [("v", True), "key"], page, 10).collect() for page in range(1, 5)]
    keys = [r.key for p in pages for r in p]
    assert sorted(keys) == sorted(k for _, k in rows) and len(keys) == len(set(keys))
    assert keys[0] == "n1"  # NULL sorts first descending
    assert [r.position for r in pages[0]] == list(range(1, 11))
    with pytest.raises(ValueError):
        paginate(df, ["key"], 0, 10)


def test_strict_parsers(spark):
    # Made-up raw values covering the accepted and rejected forms.
    rows = [
        (" 6 ", "3.10", "3/7/2022"),
        ("2.7", "1,25", "03/07/2022"),
        ("-2.7", "NaN", "2/30/2022"),
        ("1e2", "Infinity", "13/1/2022"),
        ("99999999999", "4.5e1", "1/1/22"),
        ("x", "", "4/4/2023 11:01"),
        (None, None, None),
        ("2147483647.9", "1e400", "2021-06-03"),
    ]
    df = spark.createDataFrame(rows, "q string, p string, d string")
    got = df.select(read_quantity("q").alias("q"), read_price("p").alias("p"), parse_mdy("d").alias("d")).collect()
    assert [r.q for r in got] == [6, 2, -2, 100, None, None, None, 2147483647]
    assert [r.p for r in got] == [3.1, None, None, None, 45.0, None, None, None]
    assert [r.d for r in got] == [dt.date(2022, 3, 7), dt.date(2022, 3, 7), None, None, None, None, None, None]


def test_rank_keeps_other_columns(spark):
    df = spark.createDataFrame([("a", 1.0, "x"), ("a", 2.0, "y")], "g string, v double, other string")
    out = rank_within(df, ["g"], "v")
    assert out.columns == ["g", "v", "other", "rank"]
    assert sorted((r.other, r.rank) for r in out.collect()) == [("x", 2), ("y", 1)]
    assert out.where(F.col("rank") == 1).count() == 1


def test_pick_first_descending_numbers_and_text_error(spark):
    df = spark.createDataFrame([("k", 1, "x"), ("k", 3, "y"), ("k", None, "z"), ("m", -2147483648, "w")], "key string, n int, s string")
    got = {r.key: r.s for r in pick_first(df, ["key"], [("n", True)], ["s"]).collect()}
    assert got == {"k": "y", "m": "w"}
    with pytest.raises(TypeError):
        pick_first(df, ["key"], [("s", True)], ["n"])
