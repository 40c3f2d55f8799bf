"""Alignment of two tokenizers' tokens over the same texts.

Both token sequences of a text spell the same bytes, so they are compared by the
byte offsets at which their tokens end. Where both have an end, a group of linked
tokens is complete. Most groups hold one token of each, and between irregular groups
the two sequences run side by side at a fixed shift of their indexes: slices of
doubling length are compared there at once, and only the irregular groups are walked
token by token. All texts of a block form one sequence, for each text's end is an end of
both.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.blocks import text_blocks
from shopflow.llm.bpe import SPLIT_PATTERN
from shopflow.sources.tables import intermediate_table

# Texts are tokenized in blocks of this many bytes; tokens take some fifty times as much.
BLOCK_BYTES = 256 << 10
# Pairs with at least this share of all occurrences are sent to every task: at most
# 50,000 of them can exist.
COMMON_SHARE = 1 / 50_000


def byte_level_alphabet() -> dict[str, int]:
    """Byte of each character in which byte-level vocabularies are written.

    Printable characters of Latin-1 stand for themselves; the other bytes follow, in
    order, from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteLevelTokens:
    """Ids and token bytes of a byte-level tokenizer file (JSON text).

    Ids must follow the order of the merges, as is usual; then they are ranks, from which
    ``tiktoken`` gives the same ids as the file's own library in a quarter of the time.
    """

    def __init__(self, definition: str):
        from tiktoken import Encoding
        model = json.loads(definition)["model"]
        merged = [model["vocab"]["".join(pair) if isinstance(pair, list) else pair.replace(" ", "")]
                  for pair in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        alphabet = byte_level_alphabet()
        known = set(merged)
        # Single characters are bytes; whatever else no merge makes is a special token.
        ranks = {bytes(alphabet[c] for c in token): number
                 for token, number in model["vocab"].items() if len(token) == 1 or number in known}
        self.encoding = Encoding("byte level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                 special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.tokens[number] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]

    def joined(self, ids: list[int]) -> bytes:
        return self.encoding.decode_bytes(ids)


class PieceTokens:
    """Ids and token bytes of a SentencePiece model, which puts a space before texts."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        self.processor = SentencePieceProcessor(model_proto=model)
        self.tokens = [self._bytes(i) for i in range(self.processor.get_piece_size())]

    def _bytes(self, number: int) -> bytes:
        piece = self.processor.id_to_piece(number)
        if self.processor.is_byte(number):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)

    def joined(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def _tokenizers(byte_level: str, pieces: bytes) -> tuple[ByteLevelTokens, PieceTokens]:
    """One pair per Python worker: building it takes as long as aligning many texts."""
    return ByteLevelTokens(byte_level), PieceTokens(pieces)


def irregular_groups(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """``(i, j, end i, end j)`` of every group that doesn't hold one token of each side.

    ``first`` and ``second`` hold the rising end offsets of two tokenizations of the
    same bytes, so their last entries are equal. All other tokens are linked one to one.
    """
    # Different last entries make every slice that passes the end differ.
    a, b = [*first.tolist(), -1], [*second.tolist(), -2]
    raw_a, raw_b = np.append(first, -1).tobytes(), np.append(second, -2).tobytes()
    found, i, j, last = [], 0, 0, len(a) - 1
    while True:
        # One-to-one stretch: double the slice while it agrees, then halve it. Lengths and
        # places are in bytes, eight for each token.
        at, shift, length = 8 * i, 8 * (j - i), 64
        while raw_a[at:at + length] == raw_b[at + shift:at + shift + length]:
            at += length
            length *= 2
        while length > 8:
            length //= 2
            if raw_a[at:at + length] == raw_b[at + shift:at + shift + length]:
                at += length
        i, j = at // 8, (at + shift) // 8
        if i == last:
            return np.array(found, np.int64).reshape(-1, 4)
        # Irregular group: the sequence that is behind goes on until both end.
        start, other, x, y = i, j, a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        i, j = i + 1, j + 1
        found.append((start, other, i, j))


def _distinct(ids: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different ids of each group and how often each stands there, by group."""
    found, times = np.unique((groups << 32) + ids, return_counts=True)
    return found >> 32, found & 0xFFFFFFFF, times


class Alignment:
    """The groups of a block of texts.

    ``first`` and ``second`` are the ids of all texts, ``texts_a`` and ``texts_b`` the
    text of each, and ``ends_a`` and ``ends_b`` their end offsets.
    """

    def __init__(self, first, second, texts_a, texts_b, ends_a, ends_b):
        self.first, self.second, self.text = first, second, texts_a
        irregular = irregular_groups(ends_a, ends_b)
        self.single, self.group, self.starts = [], [], []
        for side, ids in enumerate((first, second)):
            begin, end = irregular[:, side], irregular[:, side + 2]
            marks = np.zeros(len(ids) + 1, np.int64)
            marks[begin] += 1
            marks[end] -= 1
            single = marks.cumsum()[:-1] == 0
            starts = single.copy()
            starts[begin] = True
            self.single.append(single)
            self.starts.append(np.flatnonzero(starts))
            self.group.append(starts.cumsum() - 1)
        self.group_text = texts_a[self.starts[0]]

    def linked_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(text, pair, times)`` of each text's different linked pairs, pairs as
        ``first id * 2**32 + second id``.

        Within a group the same ids are taken together before they are paired, so a long
        group of repeated tokens stays small.
        """
        single_a, single_b = self.single
        group_a, id_a, times_a = _distinct(self.first[~single_a], self.group[0][~single_a])
        group_b, id_b, times_b = _distinct(self.second[~single_b], self.group[1][~single_b])
        begin = np.searchsorted(group_b, group_a)
        width = np.searchsorted(group_b, group_a, "right") - begin
        left = np.repeat(np.arange(len(group_a)), width)
        right = np.arange(len(left)) - np.repeat(width.cumsum() - width, width) + begin[left]
        texts = np.concatenate([self.text[single_a], self.group_text[group_a[left]]])
        ids = np.concatenate([self.first[single_a], id_a[left]])
        others = np.concatenate([self.second[single_b], id_b[right]])
        times = np.concatenate([np.ones(single_a.sum(), np.int64), times_a[left] * times_b[right]])
        # Two ids and the text's number fit in 64 bits for vocabularies below a million.
        bits = int(max(ids.max(initial=0), others.max(initial=0))).bit_length()
        codes, place = np.unique((((texts << bits) + ids) << bits) + others, return_inverse=True)
        mask = (1 << bits) - 1
        return codes >> 2 * bits, (((codes >> bits) & mask) << 32) + (codes & mask), \
            np.bincount(place, times, len(codes)).astype(np.int64)

    def written(self, count: int) -> pa.Array:
        """``a1,a2|b1;a3|b2,b3`` for each of ``count`` texts: the ids of all groups."""
        in_a, in_b = (np.diff(starts, append=len(group))
                      for starts, group in zip(self.starts, self.group))
        # Every group's first ids come before its second ones.
        place_a = np.arange(len(self.first)) + (in_b.cumsum() - in_b)[self.group[0]]
        place_b = np.arange(len(self.second)) + in_a.cumsum()[self.group[1]]
        ids = np.empty(len(self.first) + len(self.second), np.int64)
        ids[place_a], ids[place_b] = self.first, self.second
        signs = np.full(len(ids), ord(","), np.uint8)
        signs[place_a[self.starts[0] + in_a - 1]] = ord("|")
        signs[place_b[self.starts[1] + in_b - 1]] = ord(";")
        digits = len(str(ids.max(initial=0)))
        letters = np.empty((len(ids), digits + 1), np.uint8)
        for i in range(digits):
            letters[:, i] = ids // 10 ** (digits - 1 - i) % 10 + ord("0")
        letters[:, digits] = signs
        used = np.ones(letters.shape, bool)
        for i in range(digits - 1):
            used[:, i] = ids >= 10 ** (digits - 1 - i)
        lengths = used.sum(axis=1)
        last = np.flatnonzero(np.diff(self.group_text, append=-1))
        closing = place_b[(self.starts[1] + in_b - 1)[last]]
        used[closing, digits] = False
        lengths[closing] -= 1
        sizes = np.zeros(count + 1, np.int32)
        texts = np.empty(len(ids), np.int64)
        texts[place_a], texts[place_b] = self.text, self.group_text[self.group[1]]
        sizes[1:] = np.bincount(texts, lengths, count)
        return pa.StringArray.from_buffers(count, pa.py_buffer(sizes.cumsum(dtype=np.int32)),
                                           pa.py_buffer(letters[used]))


def _align_block(texts: list[str], a: ByteLevelTokens, b: PieceTokens, sizes_a: np.ndarray,
                 sizes_b: np.ndarray) -> list[pa.Array]:
    """The columns of :func:`align_texts` after the key."""
    sides = [side.encode(texts) for side in (a, b)]
    for i, text in enumerate(texts):
        whole = b" " + text.encode()
        if not text or any(side.joined(ids[i]) != whole for side, ids in zip((a, b), sides)):
            sides[0][i] = sides[1][i] = []
    counts = [np.array(list(map(len, ids)), np.int64) for ids in sides]
    first, second = (np.fromiter(chain.from_iterable(ids), np.int64, total.sum())
                     for ids, total in zip(sides, counts))
    names = np.arange(len(texts))
    found = Alignment(first, second, *[np.repeat(names, total) for total in counts],
                      sizes_a[first].cumsum(), sizes_b[second].cumsum())
    owner, pairs, times = found.linked_pairs()
    ends = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
    numbers = [*counts, np.bincount(found.group_text, minlength=len(texts)),
               np.bincount(owner, times, len(texts)).astype(np.int64)]
    return [*map(pa.array, numbers), found.written(len(texts)),
            pa.ListArray.from_arrays(ends, pa.array(pairs)),
            pa.ListArray.from_arrays(ends, pa.array(times))]


def align_texts(docs: DataFrame, byte_level: str, pieces: bytes, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Tokenize every whole text twice and group the tokens that cover the same bytes.

    Returns ``key, n_a, n_b, n_groups, n_links, groups, pairs, times``: numbers of
    tokens, groups and links (all pairs of tokens within a group), the groups as
    text (see :meth:`Alignment.written`), and the text's different linked id pairs, each as
    ``a * 2**32 + b``, with how often it is linked. Null and empty texts, and texts
    that a tokenizer doesn't give back byte for byte, have no tokens. Other columns
    of ``docs`` are ignored; repeated rows each have a row.
    """
    def run(batches):
        a, b = _tokenizers(byte_level, pieces)
        sizes_a, sizes_b = (np.array([len(t) for t in side.tokens]) for side in (a, b))
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            texts = [text or "" for text in block.column("text").to_pylist()]
            yield pa.record_batch(
                [block.column("key"), *_align_block(texts, a, b, sizes_a, sizes_b)],
                names=["key", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, n_a long, n_b long, n_groups long, n_links long, "
                                "groups string, pairs array<long>, times array<long>") \
        .withColumnRenamed("key", key)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, texts, best``: in how many texts each id pair is linked, and whether no
    pair with the same first id is linked in more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair") \
        .agg(F.count(F.lit(1)).alias("texts"))
    # A first id has no more pairs than the second vocabulary has entries.
    same_first = Window.partitionBy(F.shiftright("pair", 32))
    return counts.withColumn("best", F.col("texts") == F.max("texts").over(same_first))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to the rows of :func:`align_texts`.

    ``count_sum`` adds up, over all links of a text, in how many texts their id pair is
    linked; ``n_best`` counts the links whose pair is the most frequent of its first
    id, ties included. The columns ``pairs`` and ``times`` are used up.
    """
    rows = intermediate_table(aligned.withColumn("aligned_row", F.monotonically_increasing_id()),
                              "aligned_texts")
    counts = intermediate_table(pair_counts(rows), "linked_pairs")
    total = counts.agg(F.sum("texts")).first()[0] or 0
    links = rows.select("aligned_row", F.explode(F.arrays_zip("pairs", "times")).alias("link")) \
        .select("aligned_row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    common = F.broadcast(counts.where(F.col("texts") >= total * COMMON_SHARE))
    rare = links.join(common.select("pair"), "pair", "left_anti") \
        .join(counts.where(F.col("texts") < total * COMMON_SHARE), "pair")
    sums = links.join(common, "pair").unionByName(rare).groupBy("aligned_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("texts")).alias("count_sum"))
    return rows.drop("pairs", "times").join(sums, "aligned_row", "left").drop("aligned_row") \
        .fillna(0, ["n_best", "count_sum"])
