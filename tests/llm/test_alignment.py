"""Token alignment against a plain comparison of all token ends."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopflow.llm.alignment import (Alignment, ByteLevelTokens, PieceTokens, _tokenizers,
                                    align_texts, rate_links)
from shopflow.llm.queries import tokenizer_file

# Texts made up for the test; the last but one holds a special token's string.
TEXTS = ["The aligned tokens of a text, the text and the tokens.", "Grüße aus Köln ☃ 漢字\x00 end",
         "  two  spaces \n\n\t tabs", "", None, "a" * 3000, "x", " ", "▁ a piece's own space sign",
         "tokens <|endoftext|> and </s> as text", "The aligned tokens of a text, again " * 400]


def plain_groups(a: list[int], b: list[int]) -> list[tuple[list[int], list[int]]]:
    """Groups between common ends; ``a`` and ``b`` hold token sizes."""
    ends_a, ends_b = np.cumsum(a).tolist(), np.cumsum(b).tolist()
    common = sorted(set(ends_a) & set(ends_b))
    return [([i for i, e in enumerate(ends_a) if low < e <= high],
             [j for j, e in enumerate(ends_b) if low < e <= high])
            for low, high in zip([0, *common], common)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 4), min_size=1, max_size=60), st.randoms(use_true_random=False))
def test_groups_end_where_both_sequences_end(sizes, random):
    total = sum(sizes)
    other = []
    while sum(other) < total:
        # Mostly the same sizes, so that long one-to-one stretches occur.
        same = sizes[len(other)] if len(other) < len(sizes) and random.random() < 0.8 else 1
        other.append(min(same, total - sum(other)))
    ids_a, ids_b = np.array(sizes) % 3, np.array(other) % 2
    found = Alignment(ids_a, ids_b, np.zeros(len(sizes), int), np.zeros(len(other), int),
                      np.cumsum(sizes), np.cumsum(other))
    want = plain_groups(sizes, other)
    assert found.starts[0].tolist() == [group[0][0] for group in want]
    assert found.starts[1].tolist() == [group[1][0] for group in want]
    _, pairs, times = found.linked_pairs()
    assert dict(zip(pairs.tolist(), times.tolist())) == Counter(
        (int(ids_a[i]) << 32) + int(ids_b[j])
        for left, right in want for i in left for j in right)
    assert found.written(1).to_pylist() == [";".join(
        ",".join(str(ids_a[i]) for i in left) + "|" + ",".join(str(ids_b[j]) for j in right)
        for left, right in want)]


@pytest.fixture(scope="module")
def files():
    return tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")


def test_links_and_their_counts_over_all_texts(spark, files):
    a, b = ByteLevelTokens(files[0]), PieceTokens(files[1])
    rows, counts = {}, Counter()
    for key, text in enumerate(TEXTS):
        ids = a.encode([text or ""])[0], b.encode([text or ""])[0]
        spelt = [b"".join(side.tokens[i] for i in found) for side, found in zip((a, b), ids)]
        if not text or {*spelt} != {b" " + text.encode()}:
            rows[key] = ((0, 0), [])
            continue
        groups = plain_groups(*[[len(side.tokens[i]) for i in found]
                                for side, found in zip((a, b), ids)])
        rows[key] = (tuple(map(len, ids)), [([ids[0][i] for i in left], [ids[1][j] for j in right])
                                            for left, right in groups])
        counts.update({(x, y) for left, right in rows[key][1] for x in left for y in right})
    highest = {}
    for (x, _), count in counts.items():
        highest[x] = max(highest.get(x, 0), count)

    docs = spark.createDataFrame([(i, text, "kept out") for i, text in enumerate(TEXTS)],
                                 "doc_id long, text string, pairs string").repartition(3)
    found = {row["doc_id"]: row for row in rate_links(align_texts(docs, *files)).collect()}
    assert set(found) == set(rows)
    for key, (sizes, groups) in rows.items():
        links = [(x, y) for left, right in groups for x in left for y in right]
        row = found[key]
        assert (row["n_a"], row["n_b"]) == sizes
        assert (row["n_groups"], row["n_links"]) == (len(groups), len(links))
        assert row["groups"] == ";".join(
            ",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        assert row["count_sum"] == sum(counts[link] for link in links)
        assert row["n_best"] == sum(counts[link] == highest[link[0]] for link in links)
    assert not any(found[key]["n_a"] for key in (3, 4, 8)) and found[9]["n_a"] > 0


def test_a_table_without_rows(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert rate_links(align_texts(docs, *files)).collect() == []


def test_ids_equal_those_of_the_files_own_library(files):
    from tokenizers import Tokenizer
    library = Tokenizer.from_str(files[0])
    library.encode_special_tokens = True
    random = np.random.default_rng(4)
    spaces = "\t\n\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u3000\ufeff  "
    texts = ["".join(random.choice(list(spaces + "ab'sßé漢☃Ⅷ٣²\U0001f600"), 12)) for _ in range(3000)]
    texts += [text for text in TEXTS if text]
    assert ByteLevelTokens(files[0]).encode(texts) == [
        library.encode(" " + text, add_special_tokens=False).ids for text in texts]


def test_tokenizers_are_built_once_and_join_their_tokens():
    files = tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")
    assert _tokenizers(*files) is _tokenizers(*files)
    for side in _tokenizers(*files):
        ids = side.encode(["Grüße aus Köln"])[0]
        assert side.joined(ids) == b"".join(side.tokens[i] for i in ids) == " Grüße aus Köln".encode()
