"""The bucketed scans equal plain window functions on random input."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shopflow.operators import ordered
from shopflow.operators.ordered import neighbour_value, running_aggregate, seq_bucket


import pytest


@pytest.mark.parametrize("min_hot_rows", [1, 100, 10_000])
def test_bucketed_scans_equal_window_functions(spark, min_hot_rows):
    rng = random.Random(5)
    # One hot key holding most rows, plus a few cold keys.
    rows = [(i, "hot" if rng.random() < 0.7 else f"k{rng.randint(0, 5)}", rng.randint(0, 50))
            for i in range(600)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    b = [seq_bucket(F.col("seq"), 16)]
    w = Window.partitionBy("k").orderBy("seq")
    frame = w.rowsBetween(Window.unboundedPreceding, -1)
    hot = {"min_hot_rows": min_hot_rows}
    got = running_aggregate(df, ["k"], [F.col("seq")], b, F.col("v"), "max", "m",
                            inclusive=False, **hot)
    got = running_aggregate(got, ["k"], [F.col("seq")], b, F.col("v"), "sum", "s", **hot)
    got = neighbour_value(got, ["k"], [F.col("seq")], F.col("seq"), b, F.col("v"), "nxt",
                          "next", **hot)
    want = df.select("*", F.max("v").over(frame).alias("m"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
                     F.lead("v").over(w).alias("nxt"))
    cols = ["seq", "k", "v", "m", "s", "nxt"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_tasks_that_look_up_neighbours_follow_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 10)
    df = spark.range(200).select("id", (F.col("id") % 50).alias("k"))
    got = neighbour_value(df, ["k"], [F.col("id")], F.col("id"),
                          [seq_bucket(F.col("id"), 100)], F.col("id"), "before")
    assert got.rdd.getNumPartitions() == 20
    assert {r.id: r.before for r in got.collect()} == {
        i: i - 50 if i >= 50 else None for i in range(200)}
