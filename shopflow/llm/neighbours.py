"""Approximate nearest neighbours with balanced posting lists.

The space is halved again and again, always with equally many sampled vectors on
both sides; the centres of the final parts head the posting lists. A vector goes to
the list of its nearest centre and, if it lies near a border, to those that are
hardly farther. A query reads the lists whose centres are not much farther than its
nearest one; how much is learned from some sampled queries, answered by comparison
with all vectors. Centres are found by walking a graph of neighbouring centres held in
memory. Neighbouring lists share a shelf, which one task searches, so that a query is
sent, and answers, once per shelf. For the largest inner product, vectors get one more
coordinate that makes them equally long, so that the nearest has the largest product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.sources.tables import intermediate_table

# Vectors sampled to place the centres, and vectors per list and per task's block.
SAMPLE, LIST_SIZE, BLOCK_SIZE = 40_000, 400, 20_000
MAX_LISTS = 4096
# Shelves at least, for enough tasks.
SHELVES = 16
REPLICAS, REPLICA_RATIO = 3, 1.05
# Queries answered in full to learn how many lists to read, and the share of their
# neighbours that these lists must hold.
TRIALS, RECALL = 128, 0.95
# Links per centre, centres kept on a walk, and the number wanted from which all are measured.
DEGREE, BEAM, MANY = 24, 12, 96
# Centres spread over all parts of the space, from the nearest of which a walk starts.
ENTRIES = 256


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def balanced_centres(points: np.ndarray, lists: int) -> np.ndarray:
    """Centres of ``lists`` parts (rounded up to a power of two) of equal size."""
    if lists <= 1 or len(points) < 2:
        return points.mean(axis=0, keepdims=True)
    near = points[:1]
    for _ in range(4):  # a direction in which the points lie far apart
        far = points[_distances(near, points).argmax()][None]
        side = _distances(points, np.concatenate([near, far])).argmin(axis=1) == 1
        near, far = points[~side].mean(0, keepdims=True), points[side].mean(0, keepdims=True) \
            if side.any() else far
    order = np.argsort(points @ (far - near)[0], kind="stable")
    half = len(points) // 2
    return np.concatenate([balanced_centres(points[part], -(-lists // 2))
                           for part in (order[:half], order[half:])])


@dataclass
class CentreGraph:
    """Each centre's nearest centres, and a few distant ones as shortcuts."""

    centres: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centres: np.ndarray) -> CentreGraph:
        count = len(centres)
        near = np.concatenate([_distances(centres[i:i + 512], centres)
                               .argsort(axis=1)[:, 1:DEGREE + 1] for i in range(0, count, 512)])
        far = np.random.default_rng(3).integers(0, count, (count, 4))
        ring = (np.arange(count)[:, None] + 1) % count  # keeps the graph connected
        return cls(centres, np.concatenate([near, far, ring], axis=1))

    def nearest(self, points: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """``(centres, distances)`` of each point, nearest first: keep the best
        ``BEAM`` seen, and look at the neighbours of the best not looked at yet.
        Where more are wanted, measuring all centres is faster."""
        if wanted > MANY:
            distance = _distances(points, self.centres)
            best = distance.argsort(axis=1)[:, :wanted]
            return best, np.sqrt(np.take_along_axis(distance, best, 1))
        count, width = len(points), min(max(BEAM, wanted), len(self.centres))
        rows = np.arange(count)[:, None]
        seen = np.zeros((count, len(self.centres)), bool)
        entries = min(len(self.centres), max(ENTRIES, width))
        entry = np.arange(entries) * len(self.centres) // entries
        distance = _distances(points, self.centres[entry])
        pick = np.argpartition(distance, width - 1, axis=1)[:, :width]
        best, distance = entry[pick], np.take_along_axis(distance, pick, 1)
        seen[:, entry] = True
        size = (self.centres * self.centres).sum(1)
        own = (points * points).sum(1)[:, None]

        def measure(names):
            return own + size[names] - 2 * np.einsum("nd,nkd->nk", points, self.centres[names])

        open_ = np.full(best.shape, entries < len(self.centres))
        while open_.any():
            pick = np.where(open_, distance, np.inf).argmin(axis=1)[:, None]
            active = open_.any(axis=1)[:, None]
            open_[rows, pick] = False
            fresh = self.links[best[rows, pick][:, 0]]
            new = ~seen[rows, fresh] & active
            first = np.sort(fresh, axis=1)
            seen[rows, fresh] |= active
            apart = np.where(new, measure(fresh), np.inf)
            # A centre may be linked twice: keep its first place only.
            if (first[:, 1:] == first[:, :-1]).any():
                order = np.argsort(fresh, axis=1, kind="stable")
                again = np.zeros(fresh.shape, bool)
                again[rows, order[:, 1:]] = np.diff(np.take_along_axis(fresh, order, 1)) == 0
                apart[again] = np.inf
            best, distance = np.concatenate([best, fresh], 1), np.concatenate([distance, apart], 1)
            open_ = np.concatenate([open_, np.isfinite(apart)], 1)
            keep = np.argpartition(distance, width - 1, axis=1)[:, :width]
            best, distance, open_ = (np.take_along_axis(x, keep, 1) for x in (best, distance, open_))
        order = np.argsort(distance, axis=1)[:, :wanted]
        return np.take_along_axis(best, order, 1), np.sqrt(np.maximum(
            np.take_along_axis(distance, order, 1), 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _hardly_farther(distances: np.ndarray) -> np.ndarray:
    """Which of a vector's nearest centres keep it in their lists."""
    return distances <= REPLICA_RATIO * distances[:, :1] + 1e-9


def _lists_to_read(rows: DataFrame, trials: pa.Table, sample: pa.Table, graph: CentreGraph,
                   level, count: int) -> tuple[int, float]:
    """Up to how many times the distance of the nearest centre the lists lie that hold
    ``RECALL`` of the trial queries' true neighbours, and how many lists that are at most."""
    names, asked = trials.column("id").to_numpy(), _matrix(trials.column("vector").combine_chunks())

    def best(ids: np.ndarray, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores = asked @ matrix.T
        scores[names[:, None] == ids] = -np.inf
        at = np.argsort(-scores, axis=1, kind="stable")[:, :count]
        return at, np.take_along_axis(scores, at, 1)

    # What is worse than the last neighbour in the sample is none among all vectors.
    floor = np.full(len(names), -np.inf)
    if len(sample) > count:
        found = best(sample.column("id").to_numpy(), _matrix(sample.column("vector").combine_chunks()))
        floor = found[1][:, -1] - 1e-9 * np.abs(found[1][:, -1])

    def run(batches):
        for batch in batches:
            at, scores = best(batch.column("id").to_numpy(zero_copy_only=False),
                              _matrix(batch.column("vector")))
            trial, place = np.nonzero(np.isfinite(scores) & (scores >= floor[:, None]))
            yield pa.record_batch(
                [pa.array(trial, pa.int32()), pa.array(scores[trial, place]),
                 *batch.take(pa.array(at[trial, place])).columns],
                names=["trial", "score", "id", "vector"])

    kind = rows.schema["id"].dataType.simpleString()
    nearest = Window.partitionBy("trial").orderBy(F.desc("score"), "id")
    true = rows.select("id", "vector").mapInArrow(
        run, f"trial int, score double, id {kind}, vector array<double>") \
        .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count) \
        .select("trial", "vector").toArrow().combine_chunks()
    if not len(true):
        return 1, 1.0
    apart = np.sqrt(_distances(np.pad(asked, ((0, 0), (0, 1))), graph.centres)) + 1e-12
    apart /= apart.min(axis=1, keepdims=True)
    lists, distances = graph.nearest(level(_matrix(true.column("vector").combine_chunks())),
                                     min(REPLICAS, len(graph.centres)))
    needed = np.where(_hardly_farther(distances),
                      apart[true.column("trial").to_numpy()[:, None], lists], np.inf).min(axis=1)
    ratio = float(np.quantile(needed, RECALL, method="higher")) * (1 + 1e-9)
    return int((apart <= ratio).sum(axis=1).max()), ratio


def _by_shelf(row: np.ndarray, lists: np.ndarray, shelf_of: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each row's lists, gathered per shelf: ``(row, shelf, lists)``."""
    shelf = shelf_of[lists]
    order = np.lexsort((lists, shelf, row))
    row, shelf, lists = row[order], shelf[order], lists[order]
    first = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(shelf) != 0)][:len(row)])
    return row[first], shelf[first], pa.ListArray.from_arrays(
        pa.array(np.r_[first, len(row)], pa.int32()), pa.array(lists, pa.int32()))


def _listed(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(lists, starts, rows)``: the row numbers of each list, by list and then by id."""
    names = rows.column("lists").combine_chunks()
    row = np.repeat(np.arange(len(rows)), names.value_lengths().to_numpy())
    names = names.flatten().to_numpy()
    order = np.lexsort((rows.column("id").to_numpy()[row], names))
    lists, starts = np.unique(names[order], return_index=True)
    return lists, np.r_[starts, len(row)], row[order]


def _best_in_shelf(held: pa.Table, asking: pa.Table, count: int) -> tuple[np.ndarray, ...]:
    """``(query rows, held rows, scores)`` of the best ``count`` in the lists each query reads."""
    ids, query_ids = held.column("id").to_numpy(), asking.column("id").to_numpy()
    matrix, wanted = (_matrix(t.column("vector").combine_chunks()) for t in (held, asking))
    lists, starts, members = _listed(held)
    asked, ask_starts, readers = _listed(asking)
    # A query's best so far has a last place, which later lists must reach.
    floor, found = np.full(len(asking), -np.inf), []
    for name, low, high in zip(asked, ask_starts, ask_starts[1:]):
        at = np.searchsorted(lists, name)
        if at == len(lists) or lists[at] != name:
            continue
        inside = members[starts[at]:starts[at + 1]]
        for start in range(low, high, 256):
            who = readers[start:min(high, start + 256)]
            scores = wanted[who] @ matrix[inside].T
            scores[query_ids[who][:, None] == ids[inside]] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :count]
            top = np.take_along_axis(scores, best, 1)
            row, place = np.nonzero(np.isfinite(top) & (top >= floor[who][:, None]))
            near = inside[best[row, place]]
            # The same sum for the same pair, wherever it is met.
            found.append((who[row], near, (wanted[who[row]] * matrix[near]).sum(axis=1)))
            if top.shape[1] == count:
                last = top[:, -1] - 1e-9 * np.abs(top[:, -1])
                floor[who] = np.maximum(floor[who], np.where(np.isfinite(last), last, -np.inf))
    if not found:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    query, near, score = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((ids[near], -score, query))
    query, near, score = query[order], near[order], score[order]
    new = np.r_[True, (np.diff(query) != 0) | (np.diff(near) != 0)][:len(query)]
    query, near, score = query[new], near[new], score[new]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < count
    return query[keep], near[keep], score[keep]


def nearest_neighbours(vectors: DataFrame, queries: str, count: int = 20, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """``query_id, rank, key, score``: the ``count`` nearest found for each query.

    ``queries`` is an SQL expression over ``vectors`` that picks the queries; all rows
    but those with the query's own key are candidates. The score is the inner product
    of the given vectors in double precision, ties go to the smaller key. Null and zero
    vectors, those with null, infinite or NaN components, null keys and vectors of
    another length than most take no part. Repeated rows count once.
    """
    values = F.col(vector).cast("array<double>")
    usable = F.exists(values, lambda x: x != 0) & F.forall(
        values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & usable).select(
        F.col(key).alias("id"), values.alias("vector"),
        F.coalesce(F.expr(queries), F.lit(False)).alias("asks")).distinct()
    kind = rows.schema["id"].dataType.simpleString()
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("rows"), F.max(F.aggregate(
            "vector", F.lit(0.0), lambda s, x: s + x * x)).alias("longest"))
    usual = lengths.orderBy(F.desc("rows"), "length").first()
    if usual is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"),
                           F.col("id").alias(key), F.lit(0.0).alias("score"))
    rows = rows.where(F.size("vector") == usual["length"])
    longest = usual["longest"]

    def level(points: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(longest - (points * points).sum(1), 0))
        return np.concatenate([points, rest[:, None]], axis=1)

    share = min(1.0, SAMPLE / usual["rows"])
    sample = rows.where(F.pmod(F.xxhash64("id", F.lit(5)), F.lit(1 << 30)) <= share * (1 << 30)) \
        .select("id", "vector").toArrow().combine_chunks().sort_by("id")
    points = level(_matrix(sample.column("vector").combine_chunks())) if len(sample) \
        else np.zeros((1, usual["length"] + 1))
    points = np.unique(points, axis=0)  # copies would make several equal centres
    lists = min(MAX_LISTS, max(1, usual["rows"] // LIST_SIZE), max(1, len(points) // 8))
    graph = CentreGraph.of(balanced_centres(points, lists))

    trials = rows.where("asks").orderBy(F.xxhash64("id", F.lit(7)), "id").limit(TRIALS) \
        .select("id", "vector").toArrow().combine_chunks()
    probes, ratio = _lists_to_read(rows, trials, sample, graph, level, count) \
        if len(trials) else (1, 1.0)
    shelves = max(SHELVES, REPLICAS * usual["rows"] // BLOCK_SIZE)
    shelf_of = np.arange(len(graph.centres)) * shelves // len(graph.centres)

    def place(wanted: int, asks: bool):
        step = max(1, min(1000, 50_000 // wanted))

        def run(batches):
            for batch in batches:
                for start in range(0, batch.num_rows, step):
                    some = batch.slice(start, step)
                    points = _matrix(some.column("vector"))
                    points = np.pad(points, ((0, 0), (0, 1))) if asks else level(points)
                    names, distances = graph.nearest(points, min(wanted, len(graph.centres)))
                    if asks:  # and, if the nearest lists are short, more of them
                        nearer = np.cumsum(held[names], axis=1) - held[names]
                        reads = (distances <= ratio * distances[:, :1]) | (nearer <= REPLICAS * count)
                    else:
                        reads = _hardly_farther(distances)
                    row, at = np.nonzero(reads)
                    row, shelf, lists = _by_shelf(row, names[row, at], shelf_of)
                    yield pa.record_batch(
                        [pa.array(shelf, pa.int32()), lists, *some.take(pa.array(row)).columns],
                        names=["shelf", "lists", "id", "vector"])

        return run

    schema = f"shelf int, lists array<int>, id {kind}, vector array<double>"
    posted = intermediate_table(
        rows.select("id", "vector").mapInArrow(place(REPLICAS, False), schema), "posting_lists")
    counts = posted.select(F.explode("lists").alias("list")).groupBy("list").count().toArrow()
    held = np.zeros(len(graph.centres), np.int64)
    held[counts.column("list").to_numpy()] = counts.column("count").to_numpy()
    asked = rows.where("asks").select("id", "vector").mapInArrow(place(probes, True), schema)
    # A shelf that copies make long is cut into blocks, and its queries go to each.
    sizes = posted.groupBy("shelf").agg(F.ceil(F.count("*") / BLOCK_SIZE).alias("blocks"))
    posted = posted.join(F.broadcast(sizes), "shelf").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    asked = asked.join(F.broadcast(sizes.toDF("shelf", "parts")), "shelf").withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))

    def compare(held: pa.Table, asking: pa.Table) -> pa.Table:
        query, near, score = _best_in_shelf(held, asking, count) \
            if len(held) and len(asking) else ([], [], [])
        return pa.table([asking.column("id").take(pa.array(query, pa.int64())),
                         held.column("id").take(pa.array(near, pa.int64())),
                         pa.array(score, pa.float64())], names=["query_id", "id", "score"])

    found = posted.groupBy("shelf", "block").cogroup(asked.groupBy("shelf", "block")) \
        .applyInArrow(compare, f"query_id {kind}, id {kind}, score double") \
        .groupBy("query_id", "id").agg(F.max("score").alias("score"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count) \
        .select("query_id", "rank", F.col("id").alias(key), "score")
