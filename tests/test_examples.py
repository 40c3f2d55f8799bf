"""Small worked examples of the jobs' rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shopflow import schemas
from shopflow.operators import pageviews as pv
from shopflow.operators.addresses import same_day_pairs
from shopflow.operators.text import word_counts

T0 = dt.datetime(2026, 3, 2, 9, 0)


def test_word_count_example(spark):
    df = spark.createDataFrame([("a a b",), ("a b c",), ("c c c",)], "text string")
    got = {r.word: r["count"] for r in word_counts(df, "text").collect()}
    assert got == {"a": 3, "b": 2, "c": 4}


def test_join_example_and_scopes(spark):
    changes = spark.createDataFrame(
        [(1, "1", "1st Street", T0), (2, "3", "3rd Street", T0)], schemas.ADDRESS_UPDATES)
    payments = spark.createDataFrame(
        [(10, 0, "1", "x", Decimal("10.23"), T0), (11, 0, "2", "x", Decimal("123.2"), T0),
         (12, 0, "3", "x", Decimal("5"), T0 + dt.timedelta(days=1)),
         (13, 0, None, "x", Decimal("1"), T0)], schemas.PAYMENTS)
    got = [(r.user_id, r.street, r.amount) for r in same_day_pairs(changes, payments).collect()]
    assert got == [("1", "1st Street", Decimal("10.23"))]


def test_proper_url_passes_and_bot_does_not(spark):
    rows = [(1, 0, 1, "u", "www.proper-url.com", T0, T0), (2, 0, 2, "u", "www.bot.com", T0, T0)]
    out = pv.export_record(pv.clean_views(spark.createDataFrame(rows, schemas.PAGE_VIEWS)))
    assert [(r.url, r.views_counter) for r in out.collect()] == [("www.proper-url.com", 1)]


def test_pairs_never_cross_scopes(spark):
    from pyspark.sql import functions as F
    changes = spark.createDataFrame([(1, "1", "x", T0)], schemas.ADDRESS_UPDATES)
    payments = spark.createDataFrame(
        [(10, 0, "1", "p", Decimal("1"), T0 + dt.timedelta(minutes=5)),
         (11, 1, "1", "p", Decimal("2"), T0 + dt.timedelta(minutes=15))], schemas.PAYMENTS)
    by_slice = same_day_pairs(changes, payments,
                              scope=lambda c: F.window(c, "10 minutes").start,
                              scope_name="slice")
    assert [r.payment_seq for r in by_slice.collect()] == [10]
    assert sorted(r.payment_seq for r in same_day_pairs(changes, payments).collect()) == [10, 11]
