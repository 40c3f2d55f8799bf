"""Views before purchases and items bought together, on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopflow import schemas
from shopflow.operators import customers, ordered, text
from shopflow.sources.texts import read_lines

T0 = dt.datetime(2026, 3, 2)


def at(second):
    return T0 + dt.timedelta(seconds=second)


@pytest.mark.parametrize("min_hot_rows", [1, 1_000_000])
def test_purchases_are_credited_to_the_last_view(spark, monkeypatch, min_hot_rows):
    # With a limit of one row every user's time line is cut into buckets.
    monkeypatch.setattr(ordered.running_aggregate, "__defaults__", (True, min_hot_rows))
    views = [(1, 0, 1, "u", "/a", at(0), at(0)), (2, 0, 2, "u", "/b", at(10), at(10)),
             (3, 0, 3, "u", "/c", at(10), at(10)), (4, 0, 4, "u", "/d", at(90_000), at(90_000))]
    sales = [(s, 0, user, "i", Decimal(s), at(t)) for s, user, t in
             [(1, "u", -1), (2, "u", 0), (3, "u", 10), (4, "u", 80_000), (5, "u", 90_001),
              (6, None, 20), (7, "v", 20)]]
    found = customers.last_view_before(spark.createDataFrame(sales, schemas.TRANSACTIONS),
                                       spark.createDataFrame(views, schemas.PAGE_VIEWS))
    assert {int(r.amount): r.url for r in found.collect()} == {
        1: None, 2: "/a", 3: "/c", 4: "/c", 5: "/d", 6: None, 7: None}


@pytest.mark.parametrize("block", [1, 2, 1000])
def test_items_bought_together(spark, block):
    def sale(user, item, day=0):
        return (1, 0, user, item, Decimal(1), at(day * 86_400))

    sales = [sale("u", item) for item in "abcda"] + [sale("v", "a"), sale("v", "b"),
             sale("u", "e", 1), sale(None, "a"), sale("w", None), sale("w", "c")]
    found = customers.bought_together(spark.createDataFrame(sales, schemas.TRANSACTIONS), block)
    want = {(x, y): 2 if {x, y} == {"a", "b"} else 1 for x in "abcd" for y in "abcd" if x != y}
    rows = found.collect()
    assert {(r.item_id, r.other_item_id): r.baskets for r in rows} == want
    assert len(rows) == len(want)


def test_lines_end_at_all_three_line_ends(spark, tmp_path):
    for name, text in (("one", b"a b\rc d\r\ne\n\nf"), ("two", "é g\n".encode())):
        (tmp_path / name).mkdir()
        (tmp_path / name / "file.txt").write_bytes(text)
    lines = read_lines(spark, str(tmp_path / "one"), str(tmp_path / "two"))
    assert sorted(r.line for r in lines.collect()) == ["", "a b", "c d", "e", "f", "é g"]


def test_each_task_counts_phrases_of_a_small_piece_of_text(spark, monkeypatch):
    monkeypatch.setattr(text, "PIECE_BYTES", 10)
    lines = spark.createDataFrame([("a b a b",)] * 30 + [("b c",), (None,)], "line string") \
        .coalesce(1)
    counts = text._phrase_counts(lines.select(F.col("line").alias("__text")), 2, "phrase")
    assert counts.rdd.getNumPartitions() == 21
    assert [tuple(r) for r in text.top_phrases(lines, "line").collect()] == [
        (1, "a b", 60), (2, "b a", 30), (3, "b c", 1)]
