"""Secrets in texts: known forms of credentials, and runs of characters that look random.

Keys are random characters in some encoding, so a battery of tests asks how far a run
is from that: do all characters of the encoding occur alike (chi-squared), does the run
change between the halves of the alphabet as often as it should (runs), and does a
character tell anything about the next (serial correlation)? Ordinary text of the same
length and encoding seldom comes as close; how seldom is counted over all texts. The
shorter a run, the more often ordinary text passes for random, and the closer it has to
come. A limit on these chances, set over all runs of the corpus, keeps false discoveries
to a small share of what is reported.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.blocks import flat_bytes, text_blocks
from shopflow.sources.tables import intermediate_table

# Known forms in the order in which spans of one place are listed.
KINDS = ["assign", "access", "hex", "random"]
RANDOM = KINDS[3]
# Texts without any of these words, in whatever case, assign nothing.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]+"), re.compile(r"[0-9a-f]+")
# Characters of an assigned value, an access key and a hexadecimal key at least.
LEAST_ASSIGN, LEAST_ACCESS, LEAST_HEX = 8, 16, 32
# Whole runs of the characters of keys: access and hexadecimal keys lie inside them.
RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")
# Runs are compared with ordinary text of the longest of these lengths that they reach.
LENGTHS = (20, 24, 28, 32, 40, 48, 64, 96)
# Sizes of the alphabets: hexadecimal digits, digits and letters of one case, all.
ALPHABETS = (16, 36, 64)
# Stretches drawn to learn how seldom ordinary text looks random.
STRETCHES = 50_000
FALSE_SHARE = 0.01
BLOCK_BYTES = 256 << 10


def _value_table(characters: str, also: str = "") -> np.ndarray:
    """Place of every byte in an alphabet; ``also`` gives second forms of the last ones."""
    table = np.full(256, -1, np.int64)
    table[list(characters.encode())] = np.arange(len(characters))
    for offset, character in enumerate(reversed(also), 1):
        table[ord(character)] = len(characters) - offset
    return table


_DIGITS, _LETTERS = "0123456789", "abcdefghijklmnopqrstuvwxyz"
VALUES = {16: _value_table(_DIGITS + "abcdef"), 36: _value_table(_DIGITS + _LETTERS),
          64: _value_table(_DIGITS + _LETTERS.upper() + _LETTERS + "+/", "-_")}


def distance_from_random(values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the three tests' squared deviations, for each row of ``values``.

    About three for random rows of an alphabet of ``size`` characters.
    """
    rows, length = values.shape
    owner = np.arange(rows)[:, None]
    counts = np.bincount((owner * size + values).ravel(), minlength=rows * size)
    squares = (counts * counts).reshape(rows, size).sum(axis=1)
    uniform = (squares * size / length - length - (size - 1)) \
        / np.sqrt(2 * (size - 1) * (length - 1) / length)
    upper = values >= size // 2
    changes = (upper[:, 1:] != upper[:, :-1]).sum(axis=1)
    runs = (changes - (length - 1) / 2) / np.sqrt((length - 1) / 4)
    centred = (values - (size - 1) / 2).astype(np.float32)
    serial = np.einsum("ij,ij->i", centred[:, 1:], centred[:, :-1]) \
        / ((size * size - 1) / 12 * np.sqrt(length - 1))
    return uniform ** 2 + runs ** 2 + serial ** 2


def infer_encoding(run: str) -> int | None:
    """Size of the smallest alphabet that holds a run; nothing for letters or digits alone,
    which are words and numbers."""
    if run.isalpha() or run.isdigit():
        return None
    if run == run.lower() or run == run.upper():
        lowered = run.lower()
        if lowered.isalnum():
            return 16 if not set(lowered) - set(_DIGITS + "abcdef") else 36
    return 64


def character_pairs(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each character of the large alphabet follows another in all texts.

    Words count as they stand in long names: without gaps, each with a capital.
    """
    def run(batches):
        totals = np.zeros(64 * 64, np.int64)
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            offsets, data = flat_bytes(block.column("text"))
            if not len(data):
                continue
            values = VALUES[64].astype(np.int8)[data]
            plain = (values >= 0) & (values < 62)
            heads = np.concatenate([[True], ~plain[:-1]]) & (values >= 36)
            values[heads] -= 26
            values = values[plain].astype(np.int32)
            totals += np.bincount(values[:-1] * 64 + values[1:], minlength=64 * 64)
        yield pa.record_batch([pa.array(np.arange(64 * 64, dtype=np.int32)), pa.array(totals)],
                              names=["pair", "count"])

    counts = docs.select(F.col(text).alias("text")).mapInArrow(run, "pair int, count long") \
        .where("count > 0").groupBy("pair").agg(F.sum("count").alias("count")).collect()
    totals = np.zeros(64 * 64, np.int64)
    for row in counts:
        totals[row["pair"]] = row["count"]
    return totals.reshape(64, 64)


def ordinary_distances(pairs: np.ndarray, stretches: int = STRETCHES
                       ) -> dict[tuple[int, int], np.ndarray]:
    """Sorted distances from randomness of ordinary text, by alphabet and length.

    The text is drawn from the pairs of characters, always with the same random
    numbers. In the alphabet of hexadecimal digits it is spelt by their codes.
    """
    random = np.random.default_rng(1)
    # Letters that never occur lead to the frequent ones.
    follow = pairs[:62, :62] + pairs[:62, :62].sum(axis=0) / max(pairs.sum(), 1) + 1e-9
    steps = np.cumsum(follow / follow.sum(axis=1, keepdims=True), axis=1) + np.arange(62)[:, None]
    start = np.cumsum(follow.sum(axis=0) / follow.sum())
    drawn = np.empty((stretches, LENGTHS[-1]), np.int64)
    drawn[:, 0] = np.searchsorted(start, random.random(stretches) * start[-1])
    for i in range(1, LENGTHS[-1]):
        # Rows of the table lie one after the other, a whole number apart.
        place = np.searchsorted(steps.ravel(), drawn[:, i - 1] + random.random(stretches))
        drawn[:, i] = np.minimum(place - drawn[:, i - 1] * 62, 61)
    codes = np.frombuffer((_DIGITS + _LETTERS.upper() + _LETTERS).encode(), np.uint8)[drawn]
    spelt = np.stack([codes >> 4, codes & 15], axis=2).reshape(stretches, -1).astype(np.int64)
    texts = {16: spelt, 36: np.where(drawn >= 36, drawn - 26, drawn), 64: drawn}
    return {(size, length): np.sort(distance_from_random(texts[size][:, :length], size))
            for size in ALPHABETS for length in LENGTHS}


def _chance(run: str, size: int, ordinary: dict[tuple[int, int], np.ndarray]) -> float:
    """Share of ordinary text of the run's length that comes as close to random."""
    letters = run if size == 64 else run.lower()
    distance = distance_from_random(VALUES[size][np.frombuffer(letters.encode(), np.uint8)][None],
                                    size)[0]
    like = ordinary[size, max(length for length in LENGTHS if length <= len(run))]
    # One more keeps the chance above zero.
    return float((np.searchsorted(like, distance, "right") + 1) / (len(like) + 1))


def _spans(text: str, ordinary: dict[tuple[int, int], np.ndarray]
           ) -> list[tuple[int, int, int, float | None]]:
    """``(start, kind, end, chance)`` of known forms and, outside them, of runs to test."""
    lowered = text.lower()
    spans = [(found.start(), 0, found.end(), None) for found in ASSIGN.finditer(text)
             if len(found.group(2)) >= LEAST_ASSIGN] if any(n in lowered for n in NAMES) else []
    runs = [found.span() for found in RUN.finditer(text)]
    for start, end in runs:
        for kind, pattern, least in ((1, ACCESS, LEAST_ACCESS), (2, HEX, LEAST_HEX)):
            spans += [(found.start(), kind, found.end(), None)
                      for found in pattern.finditer(text, start, end)
                      if found.end() - found.start() >= least]
    known = [(start, end) for start, _, end, _ in spans]
    for start, end in runs:
        run = text[start:end]
        size = infer_encoding(run) if len(run) >= LENGTHS[0] else None
        if size and not any(a < end and start < b for a, b in known):
            spans.append((start, 3, end, _chance(run, size, ordinary)))
    return sorted(spans, key=lambda span: span[:2])


def _limit(runs: DataFrame, share: float) -> float:
    """Largest chance at which at most ``share`` of the reported runs are expected to be
    ordinary text (the step-up rule of Benjamini and Hochberg).

    Chances take no more values than there are stretches to compare with, so the rows that
    come back are bounded.
    """
    counts = runs.groupBy("chance").count().orderBy("chance").collect()
    total, seen, limit = sum(row["count"] for row in counts), 0, 0.0
    for row in counts:
        seen += row["count"]
        if row["chance"] <= share * seen / total:
            limit = row["chance"]
    return limit


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 false_share: float = FALSE_SHARE) -> DataFrame:
    """``key, spans`` for every row: where its whole text holds secrets.

    A span is ``kind, start, end`` in code points, ``end`` exclusive; kinds are
    ``KINDS``, and spans are sorted by start, then kind. Matches of one form
    don't overlap. Of the runs outside known forms those are reported that pass for
    random; ``false_share`` bounds the expected share of ordinary ones among them. Null and
    empty texts have no spans; repeated rows have the same spans; other columns are
    ignored.
    """
    ordinary = ordinary_distances(character_pairs(docs, text))
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                      ("chance", pa.float64())])

    def run(batches):
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            spans = [[{"kind": KINDS[kind], "start": start, "end": end, "chance": chance}
                      for start, kind, end, chance in _spans(value or "", ordinary)]
                     for value in block.column("text").to_pylist()]
            yield pa.record_batch([block.column("key"), pa.array(spans, pa.list_(span))],
                                  names=["key", "spans"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    found = intermediate_table(
        rows.mapInArrow(run, f"key {kind}, spans array<struct<kind:string,start:int,end:int,"
                             "chance:double>>"), "secret_spans")
    limit = _limit(found.select(F.explode("spans.chance").alias("chance"))
                   .where("chance is not null"), false_share)
    kept = F.filter("spans", lambda s: s["chance"].isNull() | (s["chance"] <= limit))
    return found.select(F.col("key").alias(key), F.transform(
        kept, lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("spans"))
