"""Groups of documents whose word sequences are nearly the same.

Two documents are linked if their sets of five-word shingles have a Jaccard
similarity of at least 0.8; a group is what links connect. Links are found with
PartEnum signatures. Sets of similar sizes that are linked differ in at most ``k``
shingles. The domain of shingles is cut into groups of three cells; with more than
``k / 2`` groups, one group has at most one cell with a difference, so the sets agree
on two of its cells. Each set's signatures are the contents of every two cells of
every group.

Sets that share a signature and whose min-hash bits are close form families. The
links within a family are then found by exact comparison of all its sets, and only
edges that connect something leave a task. Equal sets count as one throughout, so
copies cost nothing after the first step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.blocks import flat_bytes, hashed_words, in_small_batches, mixed, text_blocks
from shopflow.operators.graph import connected_components
from shopflow.sources.tables import intermediate_table

WORDS = 5
# Linked: at least this many hundredths of the shingles of both are shared.
PERCENT = 80
CHUNK_SETS = 8000
# Sets whose signatures one task compares, as if it had all signatures of each.
SETS_PER_PART = 6_000
CHUNK_SIGNATURES = 1_500_000
# One-bit min-hashes: linked sets differ in a tenth of them on average, and in more
# than MAX_BITS of 128 with a chance below one in ten million.
MAX_BITS = 34
# Sets compared at once with all others of their family.
BLOCK_SETS = 3000
FAMILY_SETS_PER_TASK = 2000


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(shingles, ends)``: each text's distinct shingles as sorted 64-bit hashes,
    one text after the other. A text of fewer words is one shingle."""
    words, owner = hashed_words(*flat_bytes(texts))
    counts = np.bincount(owner, minlength=len(texts))
    sums = np.zeros(max(len(words) - WORDS + 1, 0), np.uint64)
    for i in range(WORDS):
        sums = sums * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(sums)]
    whole = owner[:len(sums)] == owner[WORDS - 1:]
    hashes, owners = [mixed(sums[whole])], [owner[:len(sums)][whole]]
    short = np.flatnonzero((counts > 0) & (counts < WORDS))
    starts = np.cumsum(counts) - counts
    for text in short:
        value = np.uint64(counts[text])
        for word in words[starts[text]:starts[text] + counts[text]]:
            value = mixed(np.array([value]) + word)[0]
        hashes.append(np.array([value]))
        owners.append(np.array([text]))
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], np.cumsum(np.bincount(owners[new], minlength=len(texts)))


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums modulo 2**64 of the stretches that end at ``ends``."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])
    return total[ends] - total[np.concatenate([[0], ends[:-1]])]


def set_ids(shingles: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit identity of each set: equal sets have the same."""
    return mixed(_sums(mixed(shingles + np.uint64(1)), ends)).view(np.int64)


def size_windows(largest: int) -> np.ndarray:
    """``lowest, highest, k`` of overlapping ranges of set sizes.

    Two linked sets lie together in the range where the smaller one's size is below
    the next range's start; there they differ in at most ``k`` shingles.
    """
    rows, low = [], 1
    while low <= largest:
        following = max(low + 1, low * 5 // 4)
        high = (following - 1) * 100 // PERCENT
        rows.append((low, high, (following - 1 + high) * (100 - PERCENT) // (100 + PERCENT)))
        low = following
    return np.array(rows or [(1, 1, 0)], np.int64)


def signatures(shingles: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(signatures, owners)`` of non-empty sets.

    Some groups of cells are spare, so that linked sets share several signatures.
    Signatures of empty cells are then needed only for a set that has many of them.
    """
    sizes = np.diff(ends, prepend=0)
    windows = size_windows(int(sizes.max(initial=0)))
    found, owners = [], []
    first = np.searchsorted(windows[:, 1], sizes, "left")
    contents = mixed(shingles ^ np.uint64(0x5BD1E995))
    starts = ends - sizes
    for shift in range(int((np.searchsorted(windows[:, 0], sizes, "right") - first).max(initial=0))):
        window = first + shift
        rows = np.flatnonzero((sizes > 0) & (window < len(windows)))
        rows = rows[windows[window[rows], 0] <= sizes[rows]]
        if not len(rows):
            continue
        k = windows[window[rows], 2]
        spare = np.where(k > 0, 2 + k // 16, 0)
        groups = k // 2 + 1 + spare
        # Shingles are sorted, and cells are ranges of them: look up each cell's end.
        cells = groups * 3
        offset = np.cumsum(cells) - cells
        inside = np.repeat(starts[rows] - (np.cumsum(sizes[rows]) - sizes[rows]), sizes[rows]) \
            + np.arange(sizes[rows].sum())
        cell = ((shingles[inside] >> np.uint64(32)) * np.repeat(cells, sizes[rows]).astype(np.uint64)
                >> np.uint64(32)).astype(np.int64) + np.repeat(offset, sizes[rows])
        filled = np.bincount(cell, minlength=int(cells.sum()))
        content = _sums(contents[inside], np.cumsum(filled)).reshape(-1, 3)
        empty = (filled == 0).reshape(-1, 3)
        owner = np.repeat(np.arange(len(rows)), groups)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(groups) - groups, groups)
        name = mixed((window[rows][owner] * 65536 + place).astype(np.uint64))
        pairs = [(0, 1), (0, 2), (1, 2)]
        blank = np.stack([empty[:, a] & empty[:, b] for a, b in pairs])
        blanks = np.bincount(owner, (blank.any(axis=0)), minlength=len(rows))
        needed = (blanks > spare)[owner]
        for i, (a, b) in enumerate(pairs):
            use = ~blank[i] | needed
            value = mixed(mixed(content[:, a] + np.uint64(i)) + content[:, b] + name)
            found.append(value[use])
            owners.append(rows[owner[use]])
    return (np.concatenate(found), np.concatenate(owners)) if found else \
        (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def min_hash_bits(shingles: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """128 bits per set: one of the smallest shingle in each of 128 ranges."""
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    slot = owner * 128 + (shingles >> np.uint64(57)).astype(np.int64)
    least = np.ones(len(slot), bool)
    least[1:] = slot[1:] != slot[:-1]
    bits = np.zeros(len(ends) * 128, bool)
    bits[slot[least]] = (mixed(shingles[least]) & np.uint64(1)).astype(bool)
    return np.packbits(bits.reshape(-1, 128), axis=1).view(np.uint64)


class Sets:
    """Disjoint sets of numbers; ``join`` tells whether it connected something."""

    def __init__(self, count: int):
        self.parent = list(range(count))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b


def _signature_rows(bits: int):
    """Signatures of a few thousand sets at a time, cut by their first bits.

    A signature is kept as one number: its part, its set's place in the chunk (16 bits)
    and its next 32 bits, which are enough, for chance agreement ends at the min-hash bits.
    """
    rest = min(32, 48 - bits)

    def numbers(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
        out = values >> np.uint64(64 - bits) << np.uint64(64 - bits)
        out |= owner.astype(np.uint64) << np.uint64(rest)
        out |= values << np.uint64(bits) >> np.uint64(64 - rest)
        return out

    def pack(ids: np.ndarray, marks: np.ndarray, chunk: list) -> pa.RecordBatch:
        found = np.concatenate(chunk)
        found.sort()
        cuts = np.searchsorted(found, np.arange(2**bits, dtype=np.uint64) << np.uint64(64 - bits))
        rows = {"part": [], "ids": [], "marks": [], "owners": [], "signatures": []}
        for number, (a, b) in enumerate(zip(cuts, np.append(cuts[1:], len(found)))):
            if a == b:
                continue
            held, place = np.unique((found[a:b] >> np.uint64(rest)).astype(np.uint16),
                                    return_inverse=True)
            rows["part"].append(number)
            rows["ids"].append(ids[held].tobytes())
            rows["marks"].append(marks[held].tobytes())
            rows["owners"].append(place.astype(np.uint16).tobytes())
            rows["signatures"].append(
                (found[a:b] & np.uint64(2**rest - 1)).astype(np.uint32).tobytes())
        return pa.record_batch([pa.array(rows["part"], pa.int32()),
                                *(pa.array(rows[n], pa.binary()) for n in list(rows)[1:])],
                               names=list(rows))

    def run(batches):
        none = np.zeros(0, np.int64), np.zeros((0, 2), np.uint64), []
        (ids, marks, chunk), count = none, 0
        for block in text_blocks(batches, "text"):
            for start in range(0, block.num_rows, CHUNK_SETS):
                shingles, ends = shingle_sets(block.column("text").slice(start, CHUNK_SETS))
                own = set_ids(shingles, ends)
                values, owner = signatures(shingles, ends)
                # Of equal sets, only the first one's signatures are sent.
                firsts = np.zeros(len(own), bool)
                firsts[np.unique(own, return_index=True)[1]] = True
                use = (firsts & ~np.isin(own, ids))[owner]
                chunk = [*chunk, numbers(values[use], owner[use] + len(ids))]
                ids = np.concatenate([ids, own])
                marks = np.concatenate([marks, min_hash_bits(shingles, ends)])
                count += len(chunk[-1])
                if len(ids) > CHUNK_SETS or count > CHUNK_SIGNATURES:
                    if count:
                        yield pack(ids, marks, chunk)
                    (ids, marks, chunk), count = none, 0
        if count:
            yield pack(ids, marks, chunk)

    return run


def _near(marks: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(marks[a] ^ marks[b]).sum(axis=-1) <= MAX_BITS


def _shared_signatures(table: pa.Table) -> pa.Table:
    """Edges that connect the sets of one part which share signatures and are near."""
    columns = {name: table.column(name).to_pylist() for name in
               ("ids", "marks", "owners", "signatures")}
    sizes = [len(ids) // 8 for ids in columns["ids"]]
    base = np.cumsum([0] + sizes[:-1])
    ids, held = np.unique(np.frombuffer(b"".join(columns["ids"]), np.int64), return_inverse=True)
    marks = np.zeros((len(ids), 2), np.uint64)
    marks[held] = np.frombuffer(b"".join(columns["marks"]), np.uint64).reshape(-1, 2)
    owner = np.concatenate([held[np.frombuffer(o, np.uint16).astype(np.int64) + b]
                            for o, b in zip(columns["owners"], base)])
    values = np.frombuffer(b"".join(columns["signatures"]), np.uint32).astype(np.int64)
    values <<= 31
    values |= owner
    pairs = np.unique(values)
    values, owner = pairs >> 31, pairs & (1 << 31) - 1
    starts = np.flatnonzero(np.diff(values, prepend=-1))
    counts = np.diff(starts, append=len(values))
    sets, edges = Sets(len(ids)), []

    def connect(a: np.ndarray, b: np.ndarray) -> None:
        near = _near(marks, a, b)
        for x, y in zip(a[near].tolist(), b[near].tolist()):
            if sets.join(x, y):
                edges.append((ids[x], ids[y]))

    # Small groups: all members against those a few places on, over all groups at once.
    small = counts <= 32
    for step in range(1, int(counts[small].max(initial=1))):
        some = small & (counts > step)
        lengths = counts[some] - step
        at = np.repeat(starts[some] - (np.cumsum(lengths) - lengths), lengths) \
            + np.arange(lengths.sum())
        both = np.unique(owner[at] << 31 | owner[at + step])
        connect(both >> 31, both & (1 << 31) - 1)
    # Large ones: a member is compared with all that it isn't connected with yet.
    for start, count in zip(starts[~small], counts[~small]):
        members = owner[start:start + count]
        roots, known = None, -1
        for member in members.tolist():
            if known != len(edges):
                roots, known = np.array([sets.root(x) for x in members.tolist()]), len(edges)
            others = members[roots != sets.root(member)]
            connect(np.full(len(others), member), others)
    return pa.table({"a": pa.array([a for a, _ in edges], pa.int64()),
                     "b": pa.array([b for _, b in edges], pa.int64())})


def _linked(sets: list[np.ndarray], split: int) -> Iterator[tuple[int, int]]:
    """Edges that connect linked sets, each of the first ``split`` (all, if that is
    their number) with all others."""
    sizes = np.array([len(s) for s in sets])
    shingles, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(place, kind="stable")
    ends = np.cumsum(np.bincount(place, minlength=len(shingles)))
    starts, held = np.concatenate([[0], ends[:-1]]), owner[order]
    begins, joined = np.cumsum(sizes) - sizes, Sets(len(sets))
    for i in range(split):
        own = place[begins[i]:begins[i] + sizes[i]]
        lengths = ends[own] - starts[own]
        at = np.repeat(starts[own] - (np.cumsum(lengths) - lengths), lengths) \
            + np.arange(lengths.sum())
        shared = np.bincount(held[at], minlength=len(sets))
        either = sizes + sizes[i] - shared
        for j in np.flatnonzero(100 * shared >= PERCENT * either).tolist():
            if joined.join(i, j):
                yield i, j


def _family_links(table: pa.Table) -> pa.Table:
    """Exact links of the families, or blocks of a large family, in one task."""
    table = table.combine_chunks()
    shingles, ends = [], []
    for block in text_blocks(table.select(["text"]).to_batches(), "text"):
        some, stops = shingle_sets(block.column("text"))
        ids = set_ids(some, stops)
        shingles += np.split(some, stops[:-1])
        ends.append(ids)
    ids, wanted = np.concatenate(ends), table.column("set").to_numpy()
    family, side = table.column("family").to_numpy(), table.column("side").to_numpy()
    edges = []
    # A repeated key may have brought another text along.
    rows = np.flatnonzero(ids == wanted)
    rows = rows[np.lexsort((side[rows], family[rows]))]
    for some in np.split(rows, np.flatnonzero(np.diff(family[rows])) + 1):
        left = int((side[some] == 0).sum())
        if len(some) > 1:
            edges += [(ids[some[i]], ids[some[j]])
                      for i, j in _linked([shingles[r] for r in some], left)]
    return pa.table({"a": pa.array([a for a, _ in edges], pa.int64()),
                     "b": pa.array([b for _, b in edges], pa.int64())})


def _in_blocks(families: DataFrame) -> DataFrame:
    """Deal families to tasks. One of more than ``BLOCK_SETS`` sets is cut into blocks,
    and each pair of blocks meets in a task of its own (``side`` 0 and 1)."""
    sizes = families.groupBy("component").agg(F.count("*").alias("size"))
    tasks = max(1, families.count() // FAMILY_SETS_PER_TASK)
    blocks = F.ceil(F.col("size") / BLOCK_SETS).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = families.join(sizes, "component").withColumn("blocks", blocks) \
        .withColumn("own", own).withColumn("other", other)
    low, high = F.least("own", "other"), F.greatest("own", "other")
    return dealt.select(
        F.col("node").alias("set"), F.col("component").alias("family"),
        F.when(F.col("own") <= F.col("other"), 0).otherwise(1).alias("side"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks)))
        .otherwise(F.xxhash64("component", low, high)).alias("task"))


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id`` for every row.

    ``component_id`` is the smallest key that links lead to, the row's own included.
    A row without words has no shingles and is linked with nothing. Repeated rows are
    copies of each other; rows with equal keys but different texts are told apart.
    Other columns play no part.
    """
    rows = in_small_batches(docs).select(F.col(key).cast("long").alias("key"),
                                         F.col(text).alias("text"))

    def measure(batches):
        for block in text_blocks(batches, "text"):
            shingles, ends = shingle_sets(block.column("text"))
            yield pa.record_batch([block.column("key"), pa.array(np.diff(ends, prepend=0)),
                                   pa.array(set_ids(shingles, ends))],
                                  names=["key", "n_shingles", "set"])

    sets = intermediate_table(rows.mapInArrow(measure, "key long, n_shingles long, set long"),
                              "shingle_sets")
    bits = max(2, (sets.count() // SETS_PER_PART).bit_length())
    signed = rows.mapInArrow(_signature_rows(bits), "part int, ids binary, marks binary, "
                                                    "owners binary, signatures binary")
    families = connected_components(
        signed.groupBy("part").applyInArrow(_shared_signatures, "a long, b long")).checkpoint()
    firsts = sets.where("n_shingles > 0").groupBy("set").agg(F.min("key").alias("first"))
    members = _in_blocks(families).join(firsts, "set").checkpoint()
    # The texts are fetched once per set, then dealt to the tasks that compare it.
    texts = rows.join(members.select(F.col("first").alias("key")).distinct(), "key", "left_semi")
    links = members.join(texts, F.col("first") == F.col("key")) \
        .select("task", "family", "side", "set", "text") \
        .groupBy("task").applyInArrow(_family_links, "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "linked")
    labelled = sets.where("n_shingles > 0").join(groups, F.col("set") == F.col("linked"), "left") \
        .select("key", "n_shingles", F.coalesce("component", "set").alias("group"))
    smallest = labelled.groupBy("group").agg(F.min("key").alias("component_id"))
    return labelled.join(smallest, "group").select("key", "n_shingles", "component_id") \
        .unionByName(sets.where("n_shingles = 0").select(
            "key", "n_shingles", F.col("key").alias("component_id"))) \
        .withColumnRenamed("key", key)


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` but for near copies of a row with a smaller key.

    Rows with equal keys stay or go together; a row with a null key stays.
    """
    copies = near_copy_groups(docs, key, text).where(F.col("component_id") < F.col(key)) \
        .select(key).distinct()
    return docs.join(copies, key, "left_anti").select(docs.columns)
