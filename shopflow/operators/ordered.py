"""Ordered per-key scans that stay balanced when one key is huge.

A running count or running maximum per key is naturally a window function
partitioned by the key. On real traffic one key (the shop's home page, a
crawler's user id) can hold a large share of all rows, and a window partition
is processed by a single task. These helpers split each key's rows into
*buckets* that are monotone in the scan order -- every row of bucket ``b``
comes before every row of bucket ``b' > b`` -- and combine three cheap steps:

1. a window over ``(key, bucket)``: the scan inside each bucket;
2. for the keys that have several buckets, an aggregate of each and an exclusive
   prefix over them: what all earlier buckets contribute (one row per bucket, so
   even a hot key is small here);
3. a left join of the two on ``(key, bucket)``; the big side is already hash
   partitioned on those columns by step 1, so it is shuffled only once.

Only hot keys are split: those with ``min_hot_rows`` rows or more, found with a
hash aggregate. Every other key keeps a single bucket and needs nothing carried
over, so the joined table is small or empty.

The result equals the plain window function on every input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOW = {"sum": F.sum, "max": F.max, "min": F.min}

# A key is split into buckets from this many rows on (a window task holds
# at most about this many rows of one key).
MIN_HOT_ROWS = 1_000_000

# Rows that a task of :func:`neighbour_value` sorts on average.
ROWS_PER_TASK = 200_000


def hot_keys(df: DataFrame, keys: Sequence[str], min_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """All keys with ``min_rows`` rows or more, flagged ``__hot``. There are at
    most as many as the table's rows divided by ``min_rows``."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    return counts.where(F.col("__n") >= min_rows).select(*keys, F.lit(True).alias("__hot"))


def _bucketed(df: DataFrame, keys: Sequence[str], buckets: Sequence[Column],
              min_hot_rows: int) -> tuple[DataFrame, list[str]]:
    """Attach ``__hot`` and bucket columns: the given buckets for hot keys, 0 otherwise."""
    # Few keys are hot, so the rows needn't be shuffled and sorted to find theirs.
    tagged = df.join(F.broadcast(hot_keys(df, keys, min_hot_rows)), list(keys), "left")
    names = [f"__bucket{i}" for i in range(len(buckets))]
    cols = [F.when(F.col("__hot"), b.cast("long")).otherwise(F.lit(0).cast("long")).alias(n)
            for b, n in zip(buckets, names)]
    return tagged.select(*df.columns, "__hot", *cols), names


def _combine(how: str, carry: Column, local: Column) -> Column:
    if how == "sum":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if how == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def running_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                      buckets: Sequence[Column], value: Column, how: str,
                      out: str, inclusive: bool = True, min_hot_rows: int = MIN_HOT_ROWS
                      ) -> DataFrame:
    """Add ``out``: per ``keys``, in ``order``, the running ``how`` of ``value``.

    ``how`` is ``sum``, ``max`` or ``min``. With ``inclusive`` the row itself
    counts, otherwise only earlier rows (``max``/``min`` are then null on a
    key's first row, ``sum`` is 0). ``order`` must be a total order within a
    key up to rows that are identical copies, and ``buckets`` must be monotone
    in it. Key columns must not be null.
    """
    agg = _HOW[how]
    frame_end = Window.currentRow if inclusive else -1
    with_value = df.withColumn("__value", value)
    staged, bcols = _bucketed(with_value, keys, buckets, min_hot_rows)
    inside = Window.partitionBy(*keys, *bcols).orderBy(*order)
    local = staged.withColumn(
        "__local",
        agg("__value").over(inside.rowsBetween(Window.unboundedPreceding, frame_end)))
    totals = staged.where("__hot").groupBy(*keys, *bcols).agg(agg("__value").alias("__total"))
    across = Window.partitionBy(*keys).orderBy(*bcols).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = totals.select(*keys, *bcols, agg("__total").over(across).alias("__carry"))
    joined = local.join(carry, [*keys, *bcols], "left")
    return joined.withColumn(out, _combine(how, F.col("__carry"), F.col("__local"))) \
        .drop("__carry", "__local", "__value", "__hot", *bcols)


def neighbour_value(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    order_struct: Column, buckets: Sequence[Column], value: Column,
                    out: str, direction: str = "previous", min_hot_rows: int = MIN_HOT_ROWS
                    ) -> DataFrame:
    """Add ``out``: ``value`` of the previous (or next) row of the same key.

    The bucketed equivalent of ``lag``/``lead``. ``order_struct`` is a struct
    of the ``order`` columns so a bucket's first/last row can be found with
    ``min_by``/``max_by``. ``df`` is counted first, for the number of tasks follows its
    rows and not the session's number of partitions.
    """
    step = F.lag if direction == "previous" else F.lead
    with_value = df.select("*", value.alias("__value"), order_struct.alias("__ord"))
    staged, bcols = _bucketed(with_value, keys, buckets, min_hot_rows)
    inside = Window.partitionBy(*keys, *bcols).orderBy(*order)
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_PER_TASK)
    local = staged.repartition(tasks, *keys, *bcols) \
        .withColumn("__local", step("__value").over(inside)) \
        .withColumn("__edge", (F.row_number().over(inside) == 1) if direction == "previous"
                    else (step(F.lit(1)).over(inside).isNull()))
    hot = staged.where("__hot")
    if direction == "previous":
        ends = hot.groupBy(*keys, *bcols).agg(
            F.max_by("__value", "__ord").alias("__end"))
        across = Window.partitionBy(*keys).orderBy(*bcols)
        carry = ends.select(*keys, *bcols, F.lag("__end").over(across).alias("__carry"))
    else:
        ends = hot.groupBy(*keys, *bcols).agg(
            F.min_by("__value", "__ord").alias("__end"))
        across = Window.partitionBy(*keys).orderBy(*bcols)
        carry = ends.select(*keys, *bcols, F.lead("__end").over(across).alias("__carry"))
    joined = local.join(carry, [*keys, *bcols], "left")
    return joined.withColumn(
        out, F.when(F.col("__edge"), F.col("__carry")).otherwise(F.col("__local"))) \
        .drop("__carry", "__local", "__value", "__ord", "__edge", "__hot", *bcols)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key in ``order``.

    ``row_number() == 1`` lets Spark insert a partial per-key limit before
    the shuffle, so a key with millions of copies sends at most one row per
    input partition across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def seq_bucket(seq: Column, width: int) -> Column:
    """Bucket of an arrival sequence number: consecutive ranges of ``width``."""
    return F.floor(seq / F.lit(width)).cast("long")
