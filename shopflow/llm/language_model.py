"""A bigram language model with deleted interpolation, trained and applied at once.

The chance of a token is a mixture of its share after the token before it, its
share of all tokens, and an equal chance for every token. The mixture's weights
depend on how often the context was seen. They are learned by expectation-
maximisation on deleted counts: each group of documents is scored with the
counts of all others.

Documents are dealt into groups by a hash. A group sends its distinct tokens and
pairs, each with its count, to where these are summed, and gets back the totals in
the order it sent them. However frequent a pair is, each group sends it once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.blocks import flat_bytes, hashed_words, mixed, text_blocks

DOCS_PER_GROUP = 6000
# With fewer groups, too little would be left to learn from when one is taken out.
MIN_GROUPS = 10
END, START = np.uint64(0xE4D0_F7E7), np.uint64(0x57A2_7000)
CONTEXT_STEPS = 24
# Ratios to the equal chance are kept in quarter octaves for learning weights.
RATIO_STEPS, RATIO_ZERO = 160, 48


def _sequence(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all documents, the tokens before them, whether they are learned
    from, and each document's number of tokens (its end is a token)."""
    tokens, sizes = [], []
    for block in text_blocks(table.select(["text"]).to_batches(), "text"):
        words, owner = hashed_words(*flat_bytes(block.column("text")))
        some = np.full(len(words) + block.num_rows, END)
        some[np.arange(len(words)) + owner] = words
        tokens.append(some)
        sizes.append(np.bincount(owner, minlength=block.num_rows) + 1)
    tokens, sizes = np.concatenate(tokens), np.concatenate(sizes)
    before = np.concatenate([[START], tokens[:-1]])
    before[np.cumsum(sizes) - sizes] = START
    train = np.repeat(table.column("train").to_numpy(), sizes)
    return tokens, before, train, sizes


def _grams(tokens: np.ndarray, before: np.ndarray):
    """Keys of single tokens, then of pairs; made one after the other to save memory."""
    yield mixed(tokens)
    yield mixed(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _small(values: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def _large(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // count}").astype(np.int64) if count \
        else np.zeros(0, np.int64)


def _ask(bits: int):
    """A group's distinct keys and counts, cut by the keys' first bits."""
    def run(group, table):
        tokens, before, train, _ = _sequence(table)
        for gram, keys in enumerate(_grams(tokens, before), 1):
            keys, place = np.unique(keys, return_inverse=True)
            counts = np.bincount(place, train, len(keys)).astype(np.int64)
            cuts = np.searchsorted(keys >> np.uint64(64 - bits), np.arange(2**bits + 1))
            parts = list(zip(cuts[:-1], cuts[1:]))
            yield pa.record_batch({
                "gram": pa.array([gram] * len(parts), pa.int32()),
                "part": pa.array(range(len(parts)), pa.int32()),
                "docs": pa.array([group[0].as_py()] * len(parts), pa.int64()),
                "keys": [keys[a:b].tobytes() for a, b in parts],
                "counts": [_small(counts[a:b]) for a, b in parts]})

    return lambda group, table: pa.Table.from_batches(list(run(group, table)))


def _answer(table: pa.Table) -> pa.Table:
    """Totals for each group's keys, and the number and sum of keys learned from."""
    table = table.combine_chunks()
    keys = [np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()]
    counts = np.concatenate([_large(c, len(k)) for c, k in
                             zip(table.column("counts").to_pylist(), keys)])
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, counts).astype(np.int64)
    ends = np.cumsum([len(k) for k in keys])
    answers = [_small(totals[place[end - len(k):end]]) for k, end in zip(keys, ends)]
    rows = len(table)
    return table.select(["gram", "part", "docs"]).append_column("totals", pa.array(answers, pa.binary())) \
        .append_column("known", pa.array([np.count_nonzero(totals)] * rows, pa.int64())) \
        .append_column("learned", pa.array([totals.sum()] * rows, pa.int64()))


class Counts:
    """Every token's counts in a group: its own, its context's and the pair's."""

    def __init__(self, docs: pa.Table, answers: pa.Table, deleted: bool):
        tokens, before, self.train, self.sizes = _sequence(docs)
        answers = answers.sort_by("part")
        found = []
        for gram, keys in enumerate(_grams(tokens, before), 1):
            keys, place = np.unique(keys, return_inverse=True)
            rows = answers.filter(pa.array(answers.column("gram").to_numpy() == gram))
            parts, at = [], 0
            bits = np.uint64(64 - (len(rows).bit_length() - 1))
            cuts = np.searchsorted(keys >> bits, np.arange(len(rows) + 1))
            for data, a, b in zip(rows.column("totals").to_pylist(), cuts[:-1], cuts[1:]):
                parts.append(_large(data, int(b - a)))
            totals = np.concatenate(parts)
            if deleted:
                totals = totals - np.bincount(place, self.train, len(keys)).astype(np.int64)
            found.append(totals[place])
            if gram == 1:
                self.tokens = int(sum(rows.column("learned").to_pylist()))
                self.kinds = int(sum(rows.column("known").to_pylist()))
        self.token, self.pair = found
        if deleted:
            self.tokens -= int(self.train.sum())
        # A word is a context wherever it stands; a text's start, as often as an end.
        starts = np.cumsum(self.sizes) - self.sizes
        self.context = np.concatenate([[0], self.token[:-1]])
        self.context[starts] = self.token[starts + self.sizes - 1]

    def ratios(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Context step, and both shares as multiples of the equal chance."""
        equal = 1 / (self.kinds + 1)
        step = np.minimum(np.log2(self.context + 1).astype(np.int64), CONTEXT_STEPS - 1)
        return (step, self.pair / np.maximum(self.context, 1) / equal,
                self.token / max(self.tokens, 1) / equal)


def _held_out(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """How often each combination of context step and ratios occurs."""
    counts = Counts(docs, answers, deleted=True)
    step, pair, token = counts.ratios()
    code = step
    for ratio in (pair, token):
        with np.errstate(divide="ignore"):
            level = np.round(4 * np.log2(ratio)) + RATIO_ZERO
        code = code * RATIO_STEPS + np.where(ratio > 0, np.clip(level, 1, RATIO_STEPS - 1), 0) \
            .astype(np.int64)
    code, count = np.unique(code[counts.train], return_counts=True)
    return pa.table({"code": code, "count": count})


def mixture_weights(code: np.ndarray, count: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Weights of pair, token and equal chance for each context step."""
    step, levels = code // RATIO_STEPS**2, (code // RATIO_STEPS % RATIO_STEPS, code % RATIO_STEPS)
    chances = np.stack([np.where(level > 0, 2.0 ** ((level - RATIO_ZERO) / 4), 0)
                        for level in levels] + [np.ones(len(code))], axis=1)
    weights = np.tile([0.3, 0.6, 0.1], (CONTEXT_STEPS, 1))
    for _ in range(rounds):
        parts = weights[step] * chances
        parts *= (count / parts.sum(axis=1))[:, None]
        # One imagined token of each kind keeps every weight above zero.
        sums = np.stack([np.bincount(step, part, CONTEXT_STEPS) for part in parts.T], axis=1) + 1
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def _learn(table: pa.Table) -> pa.Table:
    weights = mixture_weights(table.column("code").to_numpy(), table.column("count").to_numpy())
    return pa.table({"weights": [weights.ravel().tolist()]})


def _score(docs: pa.Table, answers: pa.Table) -> pa.Table:
    counts = Counts(docs, answers, deleted=False)
    found = answers.column("weights")[0].as_py() if len(answers) else None
    weights = np.array(found).reshape(CONTEXT_STEPS, 3) if found else \
        mixture_weights(np.zeros(0, np.int64), np.zeros(0))
    step, pair, token = counts.ratios()
    mix = weights[step]
    starts = np.cumsum(counts.sizes) - counts.sizes
    model = np.log10(mix[:, 0] * pair + mix[:, 1] * token + mix[:, 2]) - np.log10(counts.kinds + 1)
    base = np.log10(counts.token + 1) - np.log10(counts.tokens + counts.kinds + 1)
    return pa.table({
        "key": docs.column("key"), "train": docs.column("train"),
        "n_tokens": counts.sizes.astype(np.int64),
        "n_known": np.add.reduceat((counts.token > 0).astype(np.int64), starts),
        "train_tokens": np.full(len(docs), counts.tokens, np.int64),
        "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(model, starts)})


def score_texts(docs: DataFrame, train: str, key: str = "doc_id", text: str = "text",
                docs_per_group: int = DOCS_PER_GROUP) -> DataFrame:
    """Score every whole text with a model of the rows for which ``train`` holds.

    ``train`` is a boolean SQL expression over ``docs``; null counts as false.
    Returns ``key, train, n_tokens, n_known, train_tokens, base_score, score``: the
    scores are log10 probabilities, the first under shares of single tokens with
    one added to each count. A null or empty text is one token, its end. Repeated
    rows count and are scored each time. Tokens are told apart by 64-bit hashes.
    """
    groups = max(MIN_GROUPS, -(-docs.count() // docs_per_group))
    bits = (groups - 1).bit_length()
    dealt = docs.select(
        F.col(key).alias("key"), F.col(text).alias("text"),
        F.coalesce(F.expr(train), F.lit(False)).alias("train"),
        F.pmod(F.xxhash64(key, text), F.lit(groups)).cast("long").alias("docs"))
    kind = dealt.schema["key"].dataType.simpleString()
    answers = dealt.groupBy("docs").applyInArrow(
        _ask(bits), "gram int, part int, docs long, keys binary, counts binary") \
        .groupBy("gram", "part").applyInArrow(
        _answer, "gram int, part int, docs long, totals binary, known long, learned long")
    held_out = dealt.groupBy("docs").cogroup(answers.groupBy("docs")) \
        .applyInArrow(_held_out, "code long, count long") \
        .groupBy("code").agg(F.sum("count").alias("count")).withColumn("order", F.lit("pairs"))
    # At most one row per combination of steps comes together here.
    weights = held_out.groupBy("order").applyInArrow(_learn, "weights array<double>")
    informed = answers.withColumn("weights", weights.scalar())
    return dealt.groupBy("docs").cogroup(informed.groupBy("docs")).applyInArrow(
        _score, f"key {kind}, train boolean, n_tokens long, n_known long, train_tokens long, "
                "base_score double, score double").withColumnRenamed("key", key)
