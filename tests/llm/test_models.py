"""Language model, neighbours, web archives and tool calls on small built rows."""

import hashlib
import json
import math
from collections import Counter

import numpy as np
import pyarrow as pa

from shopflow.llm import language_model, neighbours, tool_calls, warc
from shopflow.llm.neighbours import nearest_neighbours
from shopflow.session import new_run_dir


def test_counts_are_exact_and_known_sequences_score_higher(spark):
    texts = {i: f"The red fox {i % 3} ran home" for i in range(60)} | {
        70: None, 71: "", 72: "home ran fox red The", 73: "unseen " * 20_000}
    docs = spark.createDataFrame([(k, v, k < 60, 1.0) for k, v in texts.items()],
                                 "doc_id long, text string, seen boolean, score double")
    rows = {r.doc_id: r for r in language_model.score_texts(docs, "seen", docs_per_group=9).collect()}
    tokens = {k: [*(t or "").lower().split(), None] for k, t in texts.items()}
    counts = Counter(t for k in texts if k < 60 for t in tokens[k])
    total, kinds = sum(counts.values()), len(counts)
    for key, some in tokens.items():
        base = sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in some)
        row = rows[key]
        assert (row.n_tokens, row.train_tokens) == (len(some), total)
        assert row.n_known == sum(counts[t] > 0 for t in some)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
    assert rows[1].score > rows[1].base_score and rows[1].score > rows[72].score
    assert language_model.score_texts(docs.limit(0), "seen").count() == 0
    assert all(r.score < 0 for r in language_model.score_texts(docs, "false").collect())


def test_small_tables_teach_the_mixture(spark):
    rows = [(i, f"the w{i} and the v{i % 50} of the day") for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, "unseen the"), (901, "unseen w7")],
                                 "doc_id long, text string")
    scores = {r.doc_id: r.score for r in language_model.score_texts(docs, "doc_id < 900").collect()}
    # After an unseen word, a frequent token is likelier than a rare one.
    assert scores[900] > scores[901] + 1


def test_neighbours_are_those_of_a_full_search(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(3000, 12)) * random.uniform(0.5, 2, (3000, 1))
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(5000, None, 1), (5001, [0.0] * 12, 1), (5002, [None] * 12, 1),
           (5003, [float("nan")] * 12, 1), (5004, [1.0], 1), (None, [1.0] * 12, 1), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int")
    found = nearest_neighbours(table, "vec_id % 50 = 0", 10).collect()
    scores, hits = vectors @ vectors.T, 0
    np.fill_diagonal(scores, -np.inf)
    for query in range(0, 3000, 50):
        some = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in some] == list(range(1, 11))
        assert np.allclose([r[2] for r in some], [scores[query, r[1]] for r in some])
        hits += len({r[1] for r in some} & set(np.argsort(-scores[query], kind="stable")[:10]))
    assert hits / 600 >= 0.9
    assert nearest_neighbours(table.limit(0), "true").count() == 0


def test_archives_give_back_every_page(spark):
    long = "<p>same</p>" * 200
    pages = [(1, "http://a.b/x y", long), (2, None, long), (3, "http://a.b/3", long),
             (4, "http://a.b/4", None), (5, "u", "short"), (6, "u", "short"), (7, "u", "é" * 600_000)]
    table = spark.createDataFrame([(*p, "x") for p in [*pages, pages[3]]],
                                  "page_id long, url string, html string, digest string")
    folder = new_run_dir(spark, "test")
    captures = warc.assemble_captures(warc.read_records(warc.write_archives(table, folder))).collect()
    assert len(captures) == 8
    texts = {p[0]: (p[2] or "").encode() for p in pages}
    for row in captures:
        page = int(row.metadata.page_id)
        assert row.response.payload_bytes == len(texts[page])
        assert row.response.digest == hashlib.sha1(texts[page]).hexdigest()
        again = page in (1, 2)
        assert row.response.type == ("revisit" if again else "response")
        assert row.metadata.refers_to == ("3" if again else None)
        assert row.response.payload == (None if again else texts[page])
    assert {r.request.target_uri for r in captures} >= {"http://a.b/x%20y", None}
    none = warc.write_archives(table.limit(0), new_run_dir(spark, "test"))
    assert warc.read_records(none).count() == 0


def test_calls_stand_after_what_they_need(spark):
    # Invented tool calls.
    calls = spark.createDataFrame(
        [(1, 0, "a", "add", '{"x": 1.0, "é": 2}', ["b"]), (1, 0, "b", "add", '{"x": 2}', ["c"]),
         (1, 0, "c", "add", '{"x": "no"}', []), (1, 0, "d", "add", "{", None),
         (1, 1, "e", "add", '{"x": 1}', ["f"]), (1, 1, "f", "add", '{"x": 1}', ["e"]),
         (1, 1, "g", "other", "{}", ["missing"]), (1, 0, "a", "add", '{"x": 1.0, "é": 2}', ["b"]),
         (None, 0, "a", "add", "{}", None)],
        "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "a", "3"), (1, "a", "3"), (1, "z", None)],
                                    "conv_id long, call_id string, content string")
    schemas = {"add": {"type": "object", "required": ["x"], "properties": {"x": {"type": "number"}}}}
    found = tool_calls.link_tool_calls(calls, results, schemas).collect()
    assert [r.status for r in found if r.conv_id is None] == ["no id"]
    rows = {r.call_id: r for r in found if r.conv_id is not None}
    assert len(rows) == len(found) - 1
    assert [rows[c].position for c in "cdba"] == [1, 2, 3, 4]
    assert {c: r.status for c, r in rows.items()} == {
        "a": "linked", "b": "no result", "c": "invalid", "d": "invalid", "e": "cyclic",
        "f": "cyclic", "g": "invalid", "z": "no call"}
    assert rows["a"].message == '{"arguments":{"x":1,"é":2},"id":"a","name":"add","result":"3"}'
    assert json.loads(rows["d"].message)["arguments"] is None
    assert tool_calls.link_tool_calls(calls.limit(0), results.limit(0), schemas).count() == 0


def test_neighbours_are_found_among_hundreds_of_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 20)
    vectors = np.random.default_rng(2).normal(size=(10_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(10_000), "embedding": list(vectors)}))
    found = nearest_neighbours(table, "vec_id % 50 = 0").collect()
    scores = vectors[::50] @ vectors.T
    scores[np.arange(200), np.arange(0, 10_000, 50)] = -np.inf
    true = {(50 * q, int(i)) for q, row in enumerate(np.argsort(-scores)[:, :20]) for i in row}
    assert len({(r.query_id, r.vec_id) for r in found} & true) / len(true) >= 0.9


def test_groups_far_from_all_others_find_their_neighbours(spark, monkeypatch):
    """Near copies of one vector fill lists of their own, which searches must still reach."""
    monkeypatch.setattr(neighbours, "LIST_SIZE", 20)
    monkeypatch.setattr(neighbours, "ENTRIES", 16)
    random = np.random.default_rng(8)
    vectors = random.normal(size=(1500, 16))
    vectors[::5] = vectors[0] + random.normal(size=(300, 16)) / 100
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())),
                                  "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, "vec_id % 25 = 0").toPandas().groupby("query_id").vec_id
    assert found.size().tolist() == [20] * 60
    assert found.apply(lambda near: (near % 5 == 0).all()).all()


def test_odd_calls_and_addresses_have_a_result(spark):
    # Made-up tool calls: deep nesting, numbers that JSON lacks, a repeated id, no id.
    deep = "[" * 100_000 + "]" * 100_000
    rows = [("c", 1, "a", "t", deep), ("c", 1, "b", "t", '{"x": NaN}'), ("c", 1, "d", "t", "1e400"),
            ("c", 1, "e", "t", "1"), ("c", 1, "e", "t", "2"), ("c", 1, None, "t", "3")]
    calls = spark.createDataFrame([(*row, []) for row in rows], "conv_id string, turn int, "
                                  "call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([("c", "e", "done")], "conv_id string, call_id string, content string")
    found = tool_calls.link_tool_calls(calls, results, {"t": {}}).collect()
    assert sorted((r.call_id or "", r.status) for r in found) == [
        ("", "no id"), ("a", "invalid"), ("b", "invalid"), ("d", "invalid"), ("e", "linked"),
        ("e", "repeated id")]
    assert not any(word in r.message for r in found for word in ("NaN", "Infinity"))
    assert warc._host_and_path("http://[x/a") == ("", "/")
    assert warc._host_and_path("http://x/a") == ("x", "/a")
