"""Approximate, iterative and learned queries against exact brute-force
answers computed from the same tables (sf0.01)."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from shopflow.operators import pageviews as pv
from shopflow.operators import payments as pay
from shopflow.plans import learn, pageviews, payments
from shopflow.sources.tables import read_table


def _clean(spark, sf_dir):
    return pv.drop_bots(pv.first_delivery(read_table(spark, sf_dir, "page_views")))


def test_visitor_estimates_are_within_bounds(spark, sf_dir):
    exact = _clean(spark, sf_dir).groupBy(F.to_date("event_time").alias("day"), "url").agg(
        F.countDistinct("user_id").alias("exact"))
    got = pageviews.approx_url_visitors_daily(spark, sf_dir).join(exact, ["day", "url"])
    rows = got.collect()
    close = sum(abs(r.visitors - r.exact) <= 0.1 * r.exact for r in rows)
    assert close >= 0.95 * len(rows)
    assert all(1 <= r.visitors <= r.views for r in rows)


def test_heavy_urls_cover_the_share_rules(spark, sf_dir):
    exact = {r.url: r["count"] for r in _clean(spark, sf_dir).groupBy("url").count().collect()}
    n = sum(exact.values())
    got = {r.url: r.views for r in pageviews.approx_top_urls(spark, sf_dir).collect()}
    assert {u for u, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[u] >= 0.005 * n and abs(v - exact[u]) <= 0.001 * n for u, v in got.items())


def test_lateness_quantiles_have_small_rank_error(spark, sf_dir):
    views = read_table(spark, sf_dir, "page_views").where(F.col("event_time").isNotNull())
    late = views.select(F.window("received_at", "1 hour").start.alias("hour_start"),
                        ((F.unix_micros("received_at") - F.unix_micros("event_time")) / 1e6)
                        .alias("x")).groupBy("hour_start").agg(F.sort_array(F.collect_list("x"))
                                                               .alias("xs"))
    exact = {r.hour_start: r.xs for r in late.collect()}
    for r in pageviews.approx_lateness_quantiles(spark, sf_dir).collect():
        xs = exact[r.hour_start]
        assert r.rows == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(xs))
            first = int(np.searchsorted(xs, v, "left")) + 1   # 1-based ranks held by v
            last = int(np.searchsorted(xs, v, "right"))
            assert first <= last, "the estimate must be one of the hour's values"
            miss = 0 if first <= target <= last else min(abs(target - first),
                                                         abs(target - last))
            assert miss <= 0.01 * len(xs)


def test_payer_estimates_are_close(spark, sf_dir):
    valid = pay.validate(read_table(spark, sf_dir, "payments"))
    exact = {r.day: r.n for r in valid.groupBy(F.to_date("received_at").alias("day")).agg(
        F.countDistinct("id").alias("n")).collect()}
    rows = payments.approx_payers_daily(spark, sf_dir).collect()
    assert sum(abs(r.payers - exact[r.day]) <= 0.1 * exact[r.day] for r in rows) >= 0.95 * len(rows)
    assert all(r.payers <= r.payments for r in rows)


def test_url_rank_matches_a_dense_solve(spark, sf_dir):
    nodes = sorted(r.url for r in _clean(spark, sf_dir).select("url").distinct().collect())
    idx = {u: i for i, u in enumerate(nodes)}
    n, d = len(nodes), 0.85
    m = np.zeros((n, n))
    out = np.zeros(n)
    for r in pageviews.url_moves(spark, sf_dir).collect():
        m[idx[r.to_url], idx[r.from_url]] += r.moves
        out[idx[r.from_url]] += r.moves
    for j in range(n):
        m[:, j] = m[:, j] / out[j] if out[j] > 0 else 1.0 / n
    want = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    got = {r.url: r.rank for r in pageviews.url_transition_rank(spark, sf_dir).collect()}
    assert max(abs(got[u] - want[idx[u]]) for u in nodes) < 1e-10


def test_payment_components_match_union_find(spark, sf_dir):
    valid = pay.validate(read_table(spark, sf_dir, "payments")).where(
        F.col("id").isNotNull() & F.col("payee").isNotNull())
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in valid.select("id", "payee").collect():
        a, b = find(r.id), find(r.payee)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = {}
    for v in list(parent):
        members.setdefault(find(v), []).append(v)
    want = {v: (min(ms), len(ms)) for ms in members.values() for v in ms}
    got = {r.user_id: (r.component, r.size)
           for r in payments.payment_components(spark, sf_dir).collect()}
    assert got == want


def test_segments_beat_a_random_split(spark, sf_dir):
    seg = learn.user_segments(spark, sf_dir, k=4).toPandas()
    assert seg["user_id"].is_unique and set(seg["segment"]) <= set(range(4))
    x = np.log1p(seg[["views", "urls", "adds", "removes", "purchases", "revenue"]]
                 .clip(lower=0).to_numpy())
    x = (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1)

    def sse(labels):
        return sum(((x[labels == c] - x[labels == c].mean(0)) ** 2).sum()
                   for c in set(labels))

    rng = np.random.default_rng(3)
    assert sse(seg["segment"].to_numpy()) < 0.8 * sse(rng.integers(0, 4, len(seg)))
