"""Secret scans: known forms span by span, random runs among ordinary ones.

All credentials here are made up for the test.
"""

import base64
import random

import numpy as np
import pytest

from shopflow.llm.secrets import (ALPHABETS, distance_from_random, find_secrets, infer_encoding)

WORDS = ("the quick brown fox jumps over a lazy dog while seven wizards mix strange potions for "
         "their curious neighbours and nobody asks what happened to last year harvest").split()


@pytest.fixture(scope="module")
def ordinary():
    pick = random.Random(3)
    return [" ".join(pick.choices(WORDS, k=400)) for _ in range(40)]


def spans(spark, texts, extra=()):
    docs = spark.createDataFrame([(i, text, 7) for i, text in enumerate([*texts, *extra])],
                                 "doc_id long, text string, spans int").repartition(3)
    return {row["doc_id"]: [tuple(span) for span in row["spans"]]
            for row in find_secrets(docs).collect()}


def test_known_forms(spark, ordinary):
    texts = {
        'é Password = "hunter2hunter2" ok': [("assign", 2, 28)],
        "api_key:12345678, APIKEY=1234567": [("assign", 0, 16)],
        "toKen=short1": [],
        "AKIA" + "B" * 12 + " AKIA" + "B" * 11: [("access", 0, 16)],
        "secret: " + "0a" * 16: [("assign", 0, 40), ("hex", 8, 40)],
        "f" * 31: [], None: [], "": [],
    }
    found = spans(spark, ordinary, texts)
    for i, want in enumerate(texts.values(), len(ordinary)):
        assert found[i] == want, list(texts)[i - len(ordinary)]
    assert not any(found[i] for i in range(len(ordinary)))


def test_random_runs_are_told_from_names_and_numbers(spark, ordinary):
    pick = random.Random(11)
    keys = [base64.b64encode(pick.randbytes(30)).decode() for _ in range(30)]
    names = ["customerAccountSettings2SaveButton", "some-long-page-name-about-harvest-2024",
             "IMAGE_GALLERY_SUMMER_HOLIDAY_0001", "00000000000000000000000000a0",
             "12345678901234567890123", "Donaudampfschifffahrtsgesellschaft"]
    found = spans(spark, ordinary, [f"look: {run} end" for run in keys + names])
    hits = [found[len(ordinary) + i] == [("random", 6, 6 + len(key))]
            for i, key in enumerate(keys)]
    assert sum(hits) >= 27
    start = len(ordinary) + len(keys)
    assert [found[start + i] for i in range(len(names))] == [[]] * len(names)
    assert not any(found[i] for i in range(len(ordinary)))


def test_distance_grows_with_regularity():
    values = np.random.default_rng(2).integers(0, 64, (4000, 40))
    assert 2 < distance_from_random(values, 64).mean() < 4.5
    assert distance_from_random(np.sort(values, axis=1), 64).min() > 20
    assert distance_from_random(np.zeros((1, 40), int), 16)[0] > 100


def test_encodings():
    runs = {"0a1b": 16, "0A1B": 16, "0z1b": 36, "0Z1B": 36, "0Za1": 64, "a-1": 64, "abc": None,
            "123": None}
    assert {run: infer_encoding(run) for run in runs} == runs
    assert set(filter(None, runs.values())) == set(ALPHABETS)


def test_a_table_without_rows(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []
