"""Boilerplate lines, quality, near copies and test items on small built rows."""

import random
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from shopflow.llm import blocks, bpe, decontaminate, line_dedup, near_copies, quality, queries


def words(seed: int, count: int) -> list[str]:
    """Made-up words for the tests."""
    source = random.Random(seed)
    return ["".join(source.choices("abcdefghijklmnop", k=source.randint(2, 7)))
            for _ in range(count)]


def test_only_lines_of_many_pages_of_a_host_go(spark):
    rows = [(i, "a", f"Menu \nown {i}\n\nlast {i}", "x") for i in range(20)]
    rows += [(100 + i, "b", "Menu\nonce", "x") for i in range(30)]  # one page, copied
    rows += [(200 + i, None, "null host\n" + str(i), "x") for i in range(9)]
    rows += [(300, "a", None, "x"), (301, "a", "", "x"), (302, "a", "Menu", "x"), (302, "a", "Menu", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, host string")
    out = line_dedup.drop_boilerplate(docs, max_share=0.5, dropped="gone")
    assert out.columns == [*docs.columns, "gone"] and out.count() == len(rows)
    found = {r.doc_id: (r.text, r.gone) for r in out.collect()}
    assert found[3] == ("own 3\n\nlast 3", 1)
    assert found[100] == ("Menu\nonce", 0)
    assert found[204] == ("4", 1)
    assert (found[300], found[301], found[302]) == ((None, 0), ("", 0), ("", 1))
    assert line_dedup.drop_boilerplate(docs.limit(0)).count() == 0


def test_near_copies_keep_the_lines_they_share(spark):
    # Made-up pages: a third of them are copies of one, each changed in a different place.
    rows = [(i, "a", "\n".join(["Menu", *(f"own {i} {n}" for n in range(6))])) for i in range(200)]
    for i in range(200, 300):
        lines = ["Menu", *(f"passage {n}" for n in range(12))]
        lines[1 + i % 12] = f"changed {i}"
        rows.append((i, "a", "\n".join(lines)))
    rows += [(i, "b", f"page {i}\n" + "\n".join(f"few copies {n}" for n in range(12)) if i < 409
              else f"page {i}\nother {i}") for i in range(400, 900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs).collect()}
    assert found == {key: text.removeprefix("Menu\n") for key, _, text in rows}


def test_menus_go_also_where_they_are_most_of_a_page(spark):
    # Made-up pages of six menu lines and four own ones; a column has an awkward name.
    rows = [(i, "a", "\n".join([*(f"menu {n}" for n in range(6)), *(f"own {i} {n}" for n in range(4))]),
             0) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, __lines int")
    cleaned = line_dedup.drop_boilerplate(docs)
    assert cleaned.columns == docs.columns
    assert {r.text for r in cleaned.collect()} == {
        "\n".join(f"own {i} {n}" for n in range(4)) for i in range(300)}


def test_line_shares_equal_plain_counts(spark):
    random_lines = random.Random(8)
    rows = [(i, "ab"[i % 2], "\n".join(random_lines.sample([f"line {n}" for n in range(60)], 5)
                                       + [f"own {i} {n}" for n in range(5)])) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    want = {}
    for host in "ab":
        pages = [set(text.split("\n")) for _, source, text in rows if source == host]
        for line in set().union(*pages):
            want[host, line] = sum(line in page for page in pages) > 0.09 * len(pages)
    assert 10 < sum(want.values()) < 110
    found = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs, max_share=0.09).collect()}
    assert found == {key: "\n".join(line for line in text.split("\n") if not want[host, line])
                     for key, host, text in rows}


def test_quality_model_beats_chance_on_rows_it_never_saw(spark, sf_dir):
    scores = queries.quality_scores(spark, sf_dir)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    unseen = scores.where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in unseen) / len(unseen) > 0.95


def test_every_text_has_a_quality_score(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", 0), (2, "word " * 90_000, 450_000)],
                                 "doc_id long, text string, score long")
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (9, None)], "doc_id long, good int")
    for some in (labels, labels.limit(0)):  # the last model has no example
        machine = quality.train_quality(docs, some, "good", metadata=["score"])
        rows = quality.score_quality(docs, machine, metadata=["score"]).collect()
        assert len(rows) == 3 and all(0 <= r.score <= 1 for r in rows)
    assert all(abs(r.score - 0.5) < 0.01 for r in rows)
    scores = sorted(r.score for r in rows)
    kept = quality.keep_good(docs, machine, metadata=["score"], least=scores[1])
    assert kept.columns == docs.columns and kept.count() == sum(s >= scores[1] for s in scores)


def test_near_copies_equal_comparison_of_all_pairs(spark):
    source, texts = random.Random(5), {}
    for family in range(12):
        base = words(family, source.choice([3, 6, 12, 40, 150, 400]))
        for copy in range(8):
            some = list(base)
            for _ in range(source.randint(0, max(1, len(base) // 40))):
                some[source.randrange(len(some))] = "new" + str(source.random())
            texts[len(texts)] = " ".join(some[source.randint(0, 2):])
    texts |= {900: None, 901: "", 902: " \n ", 903: texts[5].upper(), 904: "one", 905: "One"}
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()] + [(904, "one", 1)],
                                 "doc_id long, text string, component_id int")
    sets = {}
    for key, text in texts.items():
        some = (text or "").lower().split()
        sets[key] = {tuple(some[i:i + 5]) for i in range(max(1, len(some) - 4))} if some else set()
    group = {key: key for key in texts}
    for a, b in combinations(texts, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    rows = near_copies.near_copy_groups(docs).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        k: (len(sets[k]), group[k]) for k in texts}
    kept = near_copies.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0


def test_a_large_family_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_SETS", 7)
    base = words(1, 200)
    rows = [(i, " ".join([*base[:i + 40], f"x{i}", *base[i + 41:]])) for i in range(40)]
    groups = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in groups.collect()} == {0}


@pytest.mark.parametrize("length", [4, 30, 200])
def test_items_are_found_wherever_they_stand(spark, length):
    question, answer = words(7, length), words(8, 2)
    items = spark.createDataFrame(
        [(1, " ".join(question) + "?", " ".join(answer)), (2, None, None), (3, "", "lone answer")]
        + [(10 + i, " ".join(words(50 + i, 30)), None) for i in range(20)],
        "item_id long, question string, answer string")
    noise = words(9, 5000)
    leak = [w.upper() + "," for w in question] + answer
    docs = spark.createDataFrame(
        [(at, " ".join(noise[:at] + leak + noise[at:]), 0) for at in (0, 63, 100, 5000)]
        + [(7000, " ".join(noise), 0), (7001, None, 0), (7002, "", 0),
           (7003, " ".join(noise[:50] + question[:length // 3] + noise[50:]), 0)],
        "doc_id long, text string, score int")
    found = decontaminate.find_test_items(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (63, 1), (100, 1), (5000, 1)}
    clean = decontaminate.drop_test_items(docs, items)
    assert {r.doc_id for r in clean.collect()} == {7000, 7001, 7002, 7003}
    assert decontaminate.find_test_items(docs, items.limit(0)).count() == 0


def test_equal_items_are_all_found(spark):
    # Made-up items: every word stands in all twenty.
    question, answer = " ".join(words(3, 20)), "yes"
    items = spark.createDataFrame([(i, question, answer) for i in range(20)],
                                  "item_id long, question string, answer string")
    noise = words(4, 300)
    docs = spark.createDataFrame(
        [(1, " ".join([*noise[:90], question, answer, *noise[90:]])), (2, " ".join(noise))],
        "doc_id long, text string")
    found = decontaminate.find_test_items(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, i) for i in range(20)]


@pytest.mark.parametrize("operator", [
    near_copies.near_copy_groups,
    lambda docs: quality.keep_good(docs, quality.Machine(0.0, np.zeros(1), np.zeros((1, 1)))),
    lambda docs: bpe.encode_texts(docs, b"")])
def test_workers_get_large_texts_in_small_batches(spark, operator):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": pa.array([batch.nbytes])})

    text = F.concat(F.col("id").cast("string"), F.lit(" word" * 2000))
    docs = spark.range(2000, numPartitions=1).select(F.col("id").alias("doc_id"), text.alias("text"))
    spark.conf.unset(blocks.BATCH_SETTING)
    operator(docs.limit(0))
    largest = docs.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0]
    assert largest < 2 * blocks.BATCH_BYTES


def test_signatures_are_packed_in_little_memory():
    texts = pa.record_batch({"text": [" ".join(words(i, 300)) for i in range(1500)]})
    tracemalloc.start()
    packed = list(near_copies._signature_rows(6)(iter([texts])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    count = sum(len(part) // 4 for rows in packed for part in rows.column("signatures").to_pylist())
    assert count > 300_000
    assert peak < 68 * count
