"""Test items in training texts, found with an inverted index of the items.

The index is small; the texts are the queries. Each passage of a text is scored
against the items by BM25, and those that reach a set share of an item's score
against itself are checked for the item's question and answer. As in block-max
WAND, items stand in blocks with an upper bound per term, and only blocks whose
bounds add up to the threshold are scored; terms that many items share are left
out of this first sum and covered by one bound per block, but for blocks with an
item that such terms alone can find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.blocks import PUNCTUATION, flat_bytes, hashed_words, mixed, text_blocks

STEP = 64
BLOCK_ITEMS = 8
# Share of an item's BM25 score against itself that a passage must reach, and share
# of the word triples of its question and of its answer that must stand there.
MIN_SCORE, MIN_OVERLAP = 0.6, 0.75
K1, B = 1.2, 0.75
# Text of items indexed at once; more items are searched in several indexes.
INDEX_BYTES = 16 << 20


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return hashed_words(*flat_bytes(texts), PUNCTUATION)


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    value = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        value = mixed(value + words[i:i + len(value)])
    return value


def _expanded(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all stretches, and the stretch that each belongs to."""
    at = np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    return at, np.repeat(np.arange(len(counts)), counts)


class ItemIndex:
    """Postings of items, cut into units of at most ``STEP`` words."""

    def __init__(self, questions: list[str], answers: list[str | None]):
        texts = [f"{q or ''} {a or ''}" for q, a in zip(questions, answers)]
        self.parts = []
        for some in (questions, answers):
            words, owner = _words(pa.array([t or "" for t in some], pa.string()))
            cuts = np.searchsorted(owner, np.arange(1, len(some)))
            self.parts.append([(min(3, len(w)), np.unique(_runs(w, min(3, len(w)))))
                               for w in np.split(words, cuts)])
        words, owner = _words(pa.array(texts, pa.string()))
        self.sizes = np.bincount(owner, minlength=len(texts))
        place = np.arange(len(words)) - (np.cumsum(self.sizes) - self.sizes)[owner]
        names, unit = np.unique(owner * (1 << 32) + place // STEP, return_inverse=True)
        self.item = names >> 32
        units = max(len(names), 1)
        self.terms, term = np.unique(words, return_inverse=True)
        pairs, count = np.unique(term * units + unit, return_counts=True)
        term, self.unit = pairs // units, pairs % units
        frequency = np.bincount(term, minlength=len(self.terms))
        length = np.bincount(unit, minlength=units)
        rare = np.log(1 + (units - frequency + 0.5) / (frequency + 0.5))
        weight = rare[term] * count * (K1 + 1) / (
            count + K1 * (1 - B + B * length[self.unit] / max(length.mean(), 1)))
        own = np.bincount(self.unit, weight, units)
        self.weight = weight / (MIN_SCORE * own[self.unit])  # a passage needs 1 in all
        self.ends = np.cumsum(frequency)
        self.blocks = -(-units // BLOCK_ITEMS)
        common = frequency > max(BLOCK_ITEMS, units // 20)
        shared = np.bincount(self.unit, self.weight * common[term], self.blocks * BLOCK_ITEMS)
        self.common_bound = shared.reshape(-1, BLOCK_ITEMS).max(axis=1)
        # Without an uncommon term, only the common ones can lead to an item.
        enough = self.common_bound >= 1 - 1e-9
        self.common_bound[enough] = 0
        kept = ~common[term] | enough[self.unit // BLOCK_ITEMS]
        pairs, place = np.unique(term[kept] * self.blocks + self.unit[kept] // BLOCK_ITEMS,
                                 return_inverse=True)
        self.bound = np.zeros(len(pairs))
        np.maximum.at(self.bound, place, self.weight[kept])
        self.bound_block = pairs % self.blocks
        self.bound_ends = np.cumsum(np.bincount(pairs // self.blocks, minlength=len(self.terms)))

    def _sums(self, passage, term, ends, targets, weights, count, wanted=None):
        """Summed weights of each passage and target of its terms' postings."""
        starts = np.concatenate([[0], ends[:-1]])
        at, row = _expanded(starts[term], ends[term] - starts[term])
        pair = passage[row] * count + targets[at]
        if wanted is not None:
            use = np.isin(passage[row] * self.blocks + targets[at] // BLOCK_ITEMS, wanted)
            at, pair = at[use], pair[use]
        pairs, place = np.unique(pair, return_inverse=True)
        return pairs, np.bincount(place, weights[at], len(pairs))

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float, float, float | None]]:
        """``text, item, score, question, answer`` of every item found in a text: its
        best passage's share of the full score, and the shares of triples there."""
        words, owner = _words(texts)
        if not len(self.terms) or not len(words):
            return
        sizes = np.bincount(owner, minlength=len(texts))
        begins = np.cumsum(sizes) - sizes
        # Passages are two steps long and one apart: each word lies in two.
        passages = sizes // STEP + 2
        base = np.cumsum(passages) - passages
        term = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[term] == words)
        late = base[owner[known]] + (known - begins[owner[known]]) // STEP + 1
        pairs = np.unique(np.concatenate([late, late - 1]) * len(self.terms)
                          + np.tile(term[known], 2))
        passage, term = pairs // len(self.terms), pairs % len(self.terms)
        pairs, bound = self._sums(passage, term, self.bound_ends, self.bound_block, self.bound,
                                  self.blocks)
        wanted = pairs[bound + self.common_bound[pairs % self.blocks] >= 1]
        use = np.isin(passage, wanted // self.blocks)
        units = len(self.item)
        pairs, score = self._sums(passage[use], term[use], self.ends, self.unit, self.weight,
                                  units, wanted)
        best: dict[tuple[int, int], tuple[float, float, float | None]] = {}
        for pair, value in zip(pairs[score >= 1].tolist(), score[score >= 1].tolist()):
            number, item = pair // units, int(self.item[pair % units])
            text = int(np.searchsorted(base, number, "right")) - 1
            # The rest of the item may stand on either side of the passage.
            start = (number - int(base[text]) - 1) * STEP - int(self.sizes[item])
            stop = start + 2 * STEP + 2 * int(self.sizes[item])
            here = words[begins[text] + max(start, 0):begins[text] + min(stop, sizes[text])]
            question, answer = (self._share(*part[item], here) for part in self.parts)
            if min(1 if question is None else question, 1 if answer is None else answer) \
                    >= MIN_OVERLAP:
                found = value * MIN_SCORE, question, answer
                best[text, item] = max(best.get((text, item), found), found, key=lambda f: f[0])
        for (text, item), found in best.items():
            yield text, item, *found

    @staticmethod
    def _share(size: int, runs: np.ndarray, words: np.ndarray) -> float | None:
        """Share of a part's runs of three words (of all, if it has fewer) found."""
        return float(np.isin(runs, _runs(words, size)).mean()) if size else None


def item_indexes(items: DataFrame, item: str = "item_id", question: str = "question",
                 answer: str = "answer") -> Iterator[tuple[list, ItemIndex]]:
    """Indexes over all items, each of about ``INDEX_BYTES`` of text at most."""
    rows = items.select(F.col(item).alias("item"), F.col(question).alias("question"),
                        F.col(answer).alias("answer")).distinct()
    size = F.octet_length(F.concat_ws(" ", "question", "answer"))
    shards = (rows.agg(F.sum(size)).first()[0] or 0) // INDEX_BYTES + 1
    for shard in range(shards):
        some = rows.where(F.pmod(F.xxhash64("item", "question"), F.lit(shards)) == shard) \
            .orderBy("item", "question", "answer").collect()
        yield [r.item for r in some], ItemIndex([r.question for r in some],
                                                [r.answer for r in some])


def find_test_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                    item: str = "item_id", question: str = "question",
                    answer: str = "answer") -> DataFrame:
    """``key, item_id, score, question_overlap, answer_overlap`` of all finds.

    Each text is searched whole, for every item; a text has a row for each item in it.
    Case and punctuation don't matter. An item without a question or an answer is
    checked for its other part only, and one without words is never found, nor is
    anything in a null or empty text. Repeated rows give repeated finds.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kinds = rows.schema["key"].dataType.simpleString(), items.schema[item].dataType.simpleString()
    found = None
    for names, index in item_indexes(items, item, question, answer):
        def run(batches, names=names, index=index):
            for block in text_blocks(batches, "text"):
                finds = list(index.search(block.column("text")))
                keys = block.column("key").take(pa.array([f[0] for f in finds], pa.int64()))
                yield pa.record_batch(
                    [keys, pa.array([names[f[1]] for f in finds]).cast(kind),
                     *(pa.array([f[i] for f in finds], pa.float64()) for i in (2, 3, 4))],
                    names=["key", "item_id", "score", "question_overlap", "answer_overlap"])

        kind = pa.int64() if kinds[1] in ("bigint", "int") else pa.string()
        some = rows.mapInArrow(run, f"key {kinds[0]}, item_id {'long' if kind == pa.int64() else 'string'}, "
                                    "score double, question_overlap double, answer_overlap double")
        found = some if found is None else found.unionByName(some)
    return found.withColumnRenamed("key", key)


def drop_test_items(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id",
                    question: str = "question", answer: str = "answer") -> DataFrame:
    """The rows of ``docs`` in whose texts no item is found, columns unchanged."""
    for _, index in item_indexes(items, item, question, answer):
        def run(batches, index=index):
            for block in text_blocks(batches, text):
                clean = np.ones(block.num_rows, bool)
                clean[[find[0] for find in index.search(block.column(text))]] = False
                yield block.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
