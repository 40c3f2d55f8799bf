"""Iterative graph operators against direct computations on small graphs."""

from __future__ import annotations

import numpy as np

from pyspark.sql import functions as F

from shopflow.operators import graph
from shopflow.operators.graph import connected_components, stationary_rank
from shopflow.plans import pageviews


def test_rank_matches_a_dense_solve(spark):
    names = ["a", "b", "c", "d", "e"]
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "a", 3.0)]
    n, d = len(names), 0.85
    idx = {v: i for i, v in enumerate(names)}
    m = np.zeros((n, n))
    out = {}
    for s, t, w in edges:
        out[s] = out.get(s, 0.0) + w
    for s, t, w in edges:
        m[idx[t], idx[s]] += w / out[s]
    for v in names:
        if v not in out:
            m[:, idx[v]] += 1.0 / n
    want = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    nodes = spark.createDataFrame([(v,) for v in names], "node string")
    e = spark.createDataFrame(edges, "src string, dst string, w double")
    got = {r.node: r.rank for r in stationary_rank(nodes, e, block=5).collect()}
    for v in names:
        assert abs(got[v] - want[idx[v]]) < 1e-9


def test_components_match_union_find(spark):
    pairs = [("1", "2"), ("2", "3"), ("4", "5"), ("6", "6"), ("7", "3"), ("10", "5")]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {v: find(v) for p in pairs for v in p}
    df = spark.createDataFrame(pairs, "a string, b string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == want


def test_partitions_of_the_url_rank_follow_the_number_of_views(spark, tmp_path, monkeypatch):
    spark.range(900).select(
        F.col("id").alias("seq"), F.lit(1).cast("long").alias("batch_id"),
        F.col("id").alias("page_view_id"), F.lit("u").alias("user_id"),
        F.concat(F.lit("/"), F.col("id") % 3).alias("url"),
        F.timestamp_seconds("id").alias("event_time"),
        F.timestamp_seconds("id").alias("received_at")).write.parquet(f"{tmp_path}/page_views.parquet")
    key, seen = "spark.sql.shuffle.partitions", []

    def rank(nodes, edges, **options):
        seen.append(spark.conf.get(key))
        return stationary_rank(nodes, edges, **options)

    monkeypatch.setattr(graph, "stationary_rank", rank)
    monkeypatch.setattr(pageviews, "ROWS_PER_TASK", 30)
    before = spark.conf.get(key)
    ranks = pageviews.url_transition_rank(spark, str(tmp_path), tol=1e-4).collect()
    assert sorted(r.url for r in ranks) == ["/0", "/1", "/2"]
    assert seen == ["30"] and spark.conf.get(key) == before
