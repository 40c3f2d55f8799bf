"""Small hand-built inputs for the rules the jobs must keep, odd rows included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopflow import schemas
from shopflow.operators import carts, pageviews as pv, payments as pay, sales, sessions as ss
from shopflow.operators.text import word_counts

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def _t(sec: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=sec)


def views(spark, rows):
    """rows: (seq, batch, id, user, url, event second or None)."""
    data = [(s, b, i, u, url, None if e is None else _t(e), _t(s)) for s, b, i, u, url, e in rows]
    return spark.createDataFrame(data, schemas.PAGE_VIEWS)


def test_bot_marker_is_a_case_sensitive_substring(spark):
    df = views(spark, [(1, 0, 1, "u", "/robots.txt", 1), (2, 0, 2, "u", "/bottle", 2),
                       (3, 0, 3, "u", "/BOT", 3), (4, 0, 4, "u", None, 4)])
    assert [r.url for r in pv.clean_views(df).collect()] == ["/BOT"]


def test_duplicate_id_is_used_up_by_a_bot_view(spark):
    df = views(spark, [(1, 0, 7, "u", "www.bot.com", 1), (2, 1, 7, "u", "/clean", 2)])
    assert pv.clean_views(df).count() == 0


def test_running_url_counter_follows_arrival_order(spark):
    df = views(spark, [(3, 2, 3, "a", "/x", 9), (1, 0, 1, "b", "/x", 5), (2, 1, 2, "a", "/x", 1),
                       (4, 2, 4, "a", "/y", 1)])
    got = {r.page_view_id: r.views_counter for r in pv.clean_views(df).collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 1}


def test_out_of_order_keeps_strictly_later_views(spark):
    df = views(spark, [(i, 0, i, "u", "/p", sec) for i, sec in enumerate([5, 1, 3, 5, 6], 1)]
               + [(9, 0, 9, None, "/p", 1), (10, 0, 10, "v", "/p", None)])
    kept = sorted(r.seq for r in pv.in_order_views(df).collect())
    assert kept == [1, 5]


def test_out_of_order_drops_a_repeated_delivery(spark):
    df = views(spark, [(1, 0, 1, "u", "/p", 5), (1, 0, 1, "u", "/p", 5)])
    assert pv.in_order_views(df).count() == 1


def test_batch_positions_put_null_times_first(spark):
    df = views(spark, [(1, 0, 1, "u", "/p", 5), (2, 0, 2, "u", "/p", None), (3, 0, 3, "u", "/p", 1),
                       (4, 1, 4, "u", "/p", 0)])
    got = {r.seq: (r.batch_id, r.position) for r in pv.batch_positions(df).collect()}
    assert got == {2: (0, 1), 3: (0, 2), 1: (0, 3), 4: (1, 1)}


def test_export_time_is_whole_seconds(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 7, 900000),)], "t timestamp")
    assert df.select(F.unix_seconds("t").cast("double")).first()[0] == 1704067207.0


def test_payment_rules(spark):
    rows = [(1, 0, "1", "2", Decimal("12.2")), (2, 0, "1", "666", Decimal("23.2")),
            (3, 0, "666", "1", Decimal("23.2")), (4, 0, "1", "2", Decimal("-23.2")),
            (5, 0, "1", "2", Decimal("0")), (6, 0, "1", "2", Decimal("0.001")),
            (7, 0, None, "2", Decimal("1E-18")), (8, 0, " 666", "2", Decimal("5")),
            (9, 0, "1", "2", None)]
    df = spark.createDataFrame([r + (T0,) for r in rows], schemas.PAYMENTS)
    assert sorted(r.seq for r in pay.validate(df).collect()) == [1, 6, 7, 8]
    reasons = {r.seq: r.r for r in df.select("seq", pay.rejection_reason().alias("r")).collect()}
    assert reasons[2] == "blacklisted_payee" and reasons[3] == "blacklisted_payer"
    assert reasons[4] == reasons[5] == "not_positive" and reasons[9] == "null_amount"


def test_abandoned_carts(spark):
    rows = [(1, 0, "1", "add"), (2, 0, "1", "add"), (3, 0, "2", "remove"), (4, 0, "2", "add"),
            (5, 0, "3", "add"), (6, 1, "3", "remove"), (7, 0, "4", "ADD"), (8, 0, None, "add"),
            (9, 0, "5", "add"), (9, 0, "5", "add")]
    df = spark.createDataFrame([r + (T0,) for r in rows], schemas.CART_EVENTS)
    got = sorted((r.batch_id, r.id) for r in
                 carts.notifications(df, F.col("batch_id"), "batch_id").collect())
    assert got == [(0, "1"), (0, "1"), (0, "3"), (0, "5"), (0, "5")]


def test_top_seller_threshold_is_inclusive(spark):
    rows = [(1, 0, "u", "item_1", Decimal("100.00")), (2, 0, "u", "item_2", Decimal("50.00")),
            (3, 0, "u", "item_2", Decimal("49.99")), (4, 0, "u", "item_3", Decimal("1.00")),
            (5, 0, "u", "item_3", Decimal("1.00")), (6, 0, "u", "item_3", Decimal("-1.00"))]
    df = spark.createDataFrame([r + (T0,) for r in rows], schemas.TRANSACTIONS)
    top = sales.top_sellers(sales.window_sales(df))
    got = top.groupBy("item_id").count().collect()
    assert {r.item_id: r["count"] for r in got} == {"item_1": 5, "item_3": 5}
    products = spark.createDataFrame([("item_1", None, None)], schemas.PRODUCTS)
    row = sales.enrich(top, products).where("item_id = 'item_1'").first()
    assert row.description == "some_description" and row.discount == Decimal("10.00")


def _events(spark, rows):
    return spark.createDataFrame([(s, 0, i, d, last, T0) for s, i, d, last in rows],
                                 schemas.USER_EVENTS)


def test_sessions_close_on_marker_and_seed_is_last_element(spark):
    ev = _events(spark, [(1, 1, "a", False), (2, 1, "b", True), (3, 1, "c", None)])
    seeds = spark.createDataFrame([(1, "s", False)], schemas.SESSION_SEEDS)
    sess = ss.sessions(ev, seeds)
    closed = [[e.data for e in r.user_events] for r in ss.closed_sessions(sess).collect()]
    still = [[e.data for e in r.user_events] for r in ss.open_sessions(sess).collect()]
    assert closed == [["b", "a", "s"]] and still == [["c", "s"]]


def test_seed_marked_last_closes_every_event(spark):
    ev = _events(spark, [(1, 1, "a", False), (2, 1, "b", False)])
    seeds = spark.createDataFrame([(1, "s", True)], schemas.SESSION_SEEDS)
    closed = sorted([e.data for e in r.user_events]
                    for r in ss.closed_sessions(ss.sessions(ev, seeds)).collect())
    assert closed == [["a", "s"], ["b", "s"]]


def test_store_keeps_oldest_element(spark):
    ev = _events(spark, [(1, 1, "a", False), (2, 1, "b", True), (3, 2, "x", False),
                         (4, 2, "y", True)])
    seeds = spark.createDataFrame([(1, "s", False)], schemas.SESSION_SEEDS)
    state = {r.id: r.data for r in ss.store_state(ss.sessions(ev, seeds), seeds).collect()}
    assert state == {1: "s", 2: "x"}


def test_space_split_words(spark):
    df = spark.createDataFrame([("a  b ",), ("",), ("  ",), (None,), ("x\ty",)], "text string")
    got = {r.word: r["count"] for r in word_counts(df, "text").collect()}
    assert got == {"a": 1, "": 2, "b": 1, "x\ty": 1}


def test_batch_positions_truncate_to_milliseconds(spark):
    # .477966 s truncates to 477 ms and sorts before .478454 s, although its
    # seq is larger; .784519 and .784288 share 784 ms, so seq decides.
    base = dt.datetime(2026, 3, 2, 17, 14, 26)
    rows = [(20, 0, 1, "u", "/p", base.replace(microsecond=477966), T0),
            (10, 0, 2, "u", "/p", base.replace(microsecond=478454), T0),
            (30, 0, 3, "u", "/p", base.replace(microsecond=784519), T0),
            (40, 0, 4, "u", "/p", base.replace(microsecond=784288), T0)]
    df = spark.createDataFrame(rows, schemas.PAGE_VIEWS)
    got = {r.seq: r.position for r in pv.batch_positions(df).collect()}
    assert got == {20: 1, 10: 2, 30: 3, 40: 4}


def test_blacklist_table_matches_the_fixed_list(spark):
    rows = [(1, 0, "1", "2", Decimal("1"), T0), (2, 0, "666", "2", Decimal("1"), T0),
            (3, 0, "1", "234", Decimal("1"), T0), (4, 0, None, "2", Decimal("1"), T0),
            (5, 0, "1", None, Decimal("1"), T0), (6, 0, " 123", "2", Decimal("1"), T0)]
    df = spark.createDataFrame(rows, schemas.PAYMENTS)
    listed = spark.createDataFrame([(b,) for b in pay.BLACKLIST], "id string")
    got = sorted(r.seq for r in pay.exclude_listed_parties(df, listed).collect())
    want = sorted(r.seq for r in df.where(~pay.listed("user_id") & ~pay.listed("payee"))
                  .collect())
    assert got == want == [1, 4, 5, 6]


def test_ngrams_of_short_and_empty_texts(spark):
    from shopflow.functions.text import ngram_parts, ngram_text, whitespace_tokens
    df = spark.createDataFrame([(1, "a b\tc  d"), (2, "solo"), (3, "  "), (4, None), (5, "x y")],
                               "id int, text string")
    toks = df.select("id", whitespace_tokens(F.col("text")).alias("t"))
    grams = toks.select("id", F.explode(ngram_parts(F.col("t"), 3)).alias("g")) \
        .select("id", ngram_text(F.col("g"), 3).alias("p"))
    assert sorted((r.id, r.p) for r in grams.collect()) == [(1, "a b c"), (1, "b c d")]
    pairs = toks.select("id", F.explode(ngram_parts(F.col("t"), 2)).alias("g")) \
        .select("id", ngram_text(F.col("g"), 2).alias("p"))
    assert sorted((r.id, r.p) for r in pairs.collect()) == [
        (1, "a b"), (1, "b c"), (1, "c d"), (5, "x y")]
