"""Byte-level BPE and token files against the tokenizers' own libraries."""

import os
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer, models, pre_tokenizers

from shopflow.llm import bpe, token_files
from shopflow.llm.queries import tokenizer_file
from shopflow.session import new_run_dir

TEXTS = ["", None, "The cat's 12 mats,  and\n\n more ", "a\x1cb \x85 c 　d", "=" * 400,
         " " * 90 + "x", "日本語 ありがとう 🎉🎉", "<|endoftext|> is text", "naïve café ñandú", "ends in\n ",
         "ab" * 30_000 + " word" * 9000, "The cat's 12 mats,  and\n\n more "]
SCHEMA = "doc_id long, text string, key string, token_ids int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def test_encoding_equals_the_library_and_decodes_to_the_text(docs):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=bpe.read_ranks(ranks))
    rows = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks).collect()
    assert len(rows) == len(TEXTS)
    assert sorted(bpe.encode_texts(docs, ranks, decoded=True).collect()) == sorted(rows)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.decoded == text


def test_characters_appear_when_their_last_byte_has_arrived():
    ranks = {bytes([b]): b for b in range(256)}
    ids = [np.array([b], "<u4") for b in "é🎉".encode()]
    assert list(bpe.Decoder(ranks).stream(ids)) == ["", "é", "", "", "", "🎉", ""]
    assert bpe.Decoder(ranks).decode(np.array([0xC3, 0x41], "<u4").tobytes()) == "�A"


def test_token_files_hold_every_document_in_order(spark, docs):
    name = "word_bpe_49k.json"
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    library.encode_special_tokens = True
    files = token_files.write_token_files(docs, tokenizer_file(name).decode(),
                                          new_run_dir(spark, "test"), end_id=1, length=16)
    rows = sorted(token_files.read_token_files(files).collect())
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_words_that_differ_in_case_and_signs_are_encoded_once(monkeypatch):
    """The library's time follows the number of different words, not of their spellings."""
    name = "word_bpe_49k.json"
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    library.encode_special_tokens = True
    encoder, asked = token_files.WordEncoder(tokenizer_file(name).decode()), []
    ids = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda words: asked.extend(words) or ids(words))
    texts = ["mat Mat, MAT. mat!? mat,", "don't 'Tis it's, x'S '' 's -- a-b, 3rd. 12,5", "\x01 a\x01b c",
             "Ünder, Σας. É\u0301 \u0301 ,\u0301", "<|endoftext|>, <|startoftext|>", "", "  a\t,b\x1c. \n"]
    for found, text in zip(encoder.encode(texts, 1), texts, strict=True):
        assert found.tolist() == [*library.encode(text, add_special_tokens=False).ids, 1], text
    assert encoder.cuts and [word for word in asked if "mat" in word.lower()] == ["mat"]


def test_tokenizers_that_heed_case_get_whole_words():
    model = models.WordLevel({"Mat": 0, "mat": 1, ",": 2, "?": 3}, unk_token="?")
    cased = Tokenizer(model)
    cased.pre_tokenizer = pre_tokenizers.Whitespace()
    encoder = token_files.WordEncoder(cased.to_str())
    assert [some.tolist() for some in encoder.encode(["Mat, mat", "hat Mat"], 1)] == \
        [[0, 2, 1, 1], [3, 0, 1]]


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert bpe.encode_texts(none, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
    files = token_files.write_token_files(none, tokenizer_file("word_bpe_49k.json").decode(),
                                          new_run_dir(spark, "test"), end_id=1)
    assert token_files.read_token_files(files).count() == 0


def test_words_get_the_same_ids_each_time_they_are_met():
    """New words are searched, repeated ones read by states: both must equal the library."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=ranks)
    transducer, letters = bpe.Transducer(ranks), np.random.default_rng(4)
    words = ["".join(letters.choice(list("aeinrstß=é"), size)) for size in range(2, 40)] * 4
    for word in words:
        assert transducer.encode(word.encode()) == library._encode_single_piece(word), word


def test_only_words_met_often_make_states():
    """Most new words never come again, so states for them would only cost time and memory."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=ranks)
    transducer = bpe.Transducer(ranks)
    words = ["qu" + "aeinrst"[i % 7] * (i % 5) + "ßtionering" * (i % 3) + "zh" for i in range(5)]
    for times in range(1, 200):
        for word in words:
            assert transducer.encode(word.encode()) == library._encode_single_piece(word), word
        if times == 3:
            assert transducer.count == 0
    assert transducer.count > 0


def test_tokens_stay_apart_as_the_merges_leave_them():
    transducer = bpe.Transducer(bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    tokens, random = list(transducer.ranks), np.random.default_rng(5)
    alike = [token for token in tokens if len(set(token)) <= 2 and len(token) < 20]
    for some in (tokens, alike):
        for i, j in random.integers(len(some), size=(5000, 2)):
            left, right = some[i], some[j]
            assert transducer.may_follow(left, right) == \
                (transducer.merged(left + right) == [left, right]), (left, right)
