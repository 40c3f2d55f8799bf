"""Text quality with a factorisation machine.

The features of a text are its hashed words, figures of its structure (lengths,
repetition, capitals, punctuation) and numbers from its metadata, the last two
in steps. The machine adds a weight per feature and, for every pair of them, the
product of two short vectors; with the sum-of-squares identity all pairs take
time linear in the number of features. It is trained on the driver from a
bounded sample of labelled texts and then scores all texts where they are.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.blocks import flat_bytes, hashed_words, in_small_batches, text_blocks

WORD_FEATURES = 1 << 14
FIGURE_STEPS = 32
FIGURES = 8
# Labelled rows to learn from: those with the smallest hashes of their keys.
TRAINING_ROWS = 6000


@dataclass
class Machine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, features: np.ndarray, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Raw scores of texts whose features begin at ``starts``."""
        scaled = self.vectors[features] * values[:, None]
        sums = np.add.reduceat(scaled, starts, axis=0)
        squares = np.add.reduceat((scaled * scaled).sum(axis=1), starts)
        linear = np.add.reduceat(self.weights[features] * values, starts)
        return self.bias + linear + 0.5 * ((sums * sums).sum(axis=1) - squares)


def _steps(number: int, values: np.ndarray) -> np.ndarray:
    """A feature for each value's step, after the hashed words."""
    steps = np.clip(np.nan_to_num(values, nan=0.0), 0, FIGURE_STEPS - 1).astype(np.int64)
    return WORD_FEATURES + number * FIGURE_STEPS + steps


def text_features(texts: pa.Array, metadata: Sequence[pa.Array] = ()
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(features, values, starts)`` of whole texts, features of a text together.

    A word's value falls with the number of different words of its text, so
    that long and short texts weigh the same; figures have a fixed value.
    """
    offsets, data = flat_bytes(texts)
    count = len(texts)
    words, owner = hashed_words(offsets, data)
    totals = np.bincount(owner, minlength=count).astype(float)
    pairs = np.unique(owner * WORD_FEATURES + (words % np.uint64(WORD_FEATURES)).astype(np.int64))
    owners, hashed = pairs // WORD_FEATURES, pairs % WORD_FEATURES
    different = np.bincount(owners, minlength=count).astype(float)
    # Repeats of the word before, and bytes of some kinds.
    again = np.bincount(owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])],
                        minlength=count)

    def bytes_of(kind: np.ndarray) -> np.ndarray:
        ends = np.concatenate([[0], np.cumsum(kind[data])])
        return (ends[offsets[1:]] - ends[offsets[:-1]]).astype(float)

    table = np.arange(256)
    size = np.maximum(np.diff(offsets), 1).astype(float)
    capitals = bytes_of((table >= 65) & (table <= 90))
    letters = capitals + bytes_of((table >= 97) & (table <= 122))
    signs = bytes_of((table > 32) & (table < 128) & ~np.char.isalnum(
        np.array([chr(b) for b in range(256)])))
    marks = bytes_of(table == ord("!")) + bytes_of(table == ord("|"))
    least = np.maximum(totals, 1)
    figures = [np.log2(1 + totals) * 2, (1 - different / least) * 24, again / least * 31,
               capitals / np.maximum(letters, 1) * 31, signs / size * 100, marks / size * 100,
               size / least * 2, bytes_of(table == 10) / least * 200]
    figures += [np.log2(1 + np.maximum(np.nan_to_num(
        column.cast(pa.float64()).to_numpy(zero_copy_only=False)), 0)) for column in metadata]
    rows = np.arange(count)
    owners = np.concatenate([owners, *[rows] * len(figures)])
    features = np.concatenate([hashed, *[_steps(i, f) for i, f in enumerate(figures)]])
    values = np.concatenate([1 / np.sqrt(np.maximum(different, 1))[owners[:len(hashed)]],
                             np.full(count * len(figures), 0.5)])
    order = np.argsort(owners, kind="stable")
    starts = np.searchsorted(owners[order], rows)
    return features[order], values[order], starts


def fit_machine(features: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray,
                size: int, rank: int = 8, rounds: int = 12, rate: float = 0.1,
                decay: float = 1e-5, batch: int = 32, seed: int = 7) -> Machine:
    """Logistic loss with AdaGrad steps over small batches; classes weigh alike."""
    random = np.random.default_rng(seed)
    machine = Machine(0.0, np.zeros(size), random.normal(0, 0.05, (size, rank)))
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    seen_w, seen_v = np.full(size, 1e-3), np.full((size, rank), 1e-3)
    for _ in range(rounds if len(labels) else 0):
        order = random.permutation(len(labels))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            f, x = np.concatenate([features[r] for r in rows]), np.concatenate(
                [values[r] for r in rows])
            sizes = np.array([len(features[r]) for r in rows])
            starts = np.cumsum(sizes) - sizes
            margins = machine.margins(f, x, starts)
            error = importance[rows] * (1 / (1 + np.exp(-np.clip(margins, -30, 30)))
                                        - labels[rows]) / len(rows)
            machine.bias -= rate * error.sum()
            scaled = machine.vectors[f] * x[:, None]
            sums = np.repeat(np.add.reduceat(scaled, starts, axis=0), sizes, axis=0)
            slope = np.repeat(error, sizes) * x
            names, place = np.unique(f, return_inverse=True)
            by_w = np.bincount(place, slope, len(names)) + decay * machine.weights[names]
            by_v = np.stack([np.bincount(place, column, len(names)) for column in
                             (slope[:, None] * (sums - scaled)).T], axis=1) \
                + decay * machine.vectors[names]
            seen_w[names] += by_w ** 2
            seen_v[names] += by_v ** 2
            machine.weights[names] -= rate * by_w / np.sqrt(seen_w[names])
            machine.vectors[names] -= rate * by_v / np.sqrt(seen_v[names])
    return machine


def train_quality(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id",
                  text: str = "text", metadata: Sequence[str] = (),
                  max_rows: int = TRAINING_ROWS) -> Machine:
    """Learn from at most ``max_rows`` labelled texts, picked by a hash of their key.

    Rows with a null key or label are left out; if a key has several labels or
    texts, each combination is an example. Without examples every score is about 0.5.
    """
    picked = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()) \
        .select(F.col(key).alias("picked"), F.col(label).cast("int").alias("label")) \
        .orderBy(F.xxhash64(F.col("picked"), F.lit(1)), "picked", "label").limit(max_rows)
    # The sample's size is bounded, so it may be sent to every task.
    rows = docs.join(F.broadcast(picked), F.col(key) == F.col("picked")).select(
        F.col("label"), F.col(text).alias("text"),
        *[F.col(c).cast("double").alias(f"m{i}") for i, c in enumerate(metadata)])

    def run(batches):
        for block in text_blocks(batches, "text"):
            features, values, starts = text_features(block.column("text"), block.columns[2:])
            offsets = pa.array([*starts, len(features)], pa.int32())
            yield pa.record_batch(
                [block.column("label"),
                 pa.ListArray.from_arrays(offsets, pa.array(features.astype(np.int32))),
                 pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.float32)))],
                names=["label", "features", "values"])

    table = rows.mapInArrow(run, "label int, features array<int>, values array<float>") \
        .toArrow().combine_chunks()
    split = [[some.values.to_numpy() for some in table.column(c)] for c in ("features", "values")]
    # The rows' order must not change the model.
    order = sorted(range(len(table)), key=lambda i: zlib.crc32(split[0][i].tobytes()))
    return fit_machine([split[0][i] for i in order], [split[1][i] for i in order],
                       table.column("label").to_numpy()[order],
                       WORD_FEATURES + (FIGURES + len(metadata)) * FIGURE_STEPS)


def _scores(machine: Machine, block: pa.RecordBatch, text: str,
            metadata: Sequence[str]) -> np.ndarray:
    margins = machine.margins(*text_features(
        block.column(text), [block.column(c) for c in metadata]))
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def score_quality(docs: DataFrame, machine: Machine, key: str = "doc_id", text: str = "text",
                  metadata: Sequence[str] = ()) -> DataFrame:
    """``key, score``: the chance of label 1 for every row, from its whole text.

    A null text counts as empty and a null number as 0; both have a score.
    """
    def run(batches):
        for block in text_blocks(batches, "text"):
            yield pa.record_batch([block.column("key"),
                                   pa.array(_scores(machine, block, "text", names))],
                                  names=["key", "score"])

    names = [f"m{i}" for i in range(len(metadata))]
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                       *[F.col(c).cast("double").alias(n) for c, n in zip(metadata, names)])
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, score double").withColumnRenamed("key", key)


def keep_good(docs: DataFrame, machine: Machine, text: str = "text",
              metadata: Sequence[str] = (), least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` with a score of ``least`` or more, columns unchanged.

    Null and empty texts have a score like others and may stay. Only scores come back
    from Python; texts and other columns wait in Spark.
    """
    names = ["text", *[f"m{i}" for i in range(len(metadata))]]

    def scores(rows: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays(rows.flatten(), names=names)
        found = [_scores(machine, block, "text", names[1:])
                 for block in text_blocks([batch], "text")]
        return pa.array(np.concatenate(found or [np.zeros(0)]))

    given = F.struct(F.col(text).alias("text"),
                     *[F.col(c).cast("double").alias(n) for c, n in zip(metadata, names[1:])])
    return in_small_batches(docs).where(F.arrow_udf(scores, "double")(given) >= least)
