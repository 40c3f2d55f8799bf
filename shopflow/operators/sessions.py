"""User sessions started from a stored seed and closed by an end marker.

Per user id, events are walked in ``seq`` order. A session holds its events
newest first, then the id's seed (if any) as the last element. It closes at
the first event whose ``is_last`` is true -- or at once when the seed itself
is marked last, so that every event then closes a two-element session. There
is no inactivity timeout here (see :mod:`shopflow.streaming.sessions`).

The session an event belongs to is the number of closing events before it,
a running sum computed with the bucketed scan of
:mod:`shopflow.operators.ordered`, so one very active user does not end up
in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.ordered import running_aggregate, seq_bucket


def with_seed(events: DataFrame, seeds: DataFrame) -> DataFrame:
    """Attach the id's seed (``seed_data``, ``seed_is_last``, ``has_seed``)."""
    s = seeds.select(F.col("id"), F.col("data").alias("seed_data"),
                     F.col("is_last").alias("seed_is_last"),
                     F.lit(True).alias("has_seed"))
    return events.join(s, "id", "left").withColumn(
        "has_seed", F.coalesce("has_seed", F.lit(False)))


def numbered_events(events: DataFrame, seeds: DataFrame,
                    bucket_width: int = 1 << 16) -> DataFrame:
    """Every event with ``closes`` (it ends its session) and ``session_idx``
    (0-based number of sessions of the id closed before it)."""
    ev = with_seed(events, seeds).withColumn(
        "closes", F.coalesce("is_last", F.lit(False)) | F.coalesce("seed_is_last", F.lit(False)))
    return running_aggregate(
        ev, keys=["id"], order=[F.col("seq").asc()],
        buckets=[seq_bucket(F.col("seq"), bucket_width)],
        value=F.col("closes").cast("long"), how="sum", out="session_idx", inclusive=False)


def seed_element() -> F.Column:
    return F.struct(F.col("id").cast("long").alias("id"), F.col("seed_data").alias("data"),
                    F.col("seed_is_last").alias("is_last"))


def sessions(events: DataFrame, seeds: DataFrame) -> DataFrame:
    """One row per (id, session): ``closed``, first/last seq, event count,
    oldest event and ``user_events`` (newest first, seed last)."""
    ev = numbered_events(events, seeds)
    element = F.struct(F.col("id").cast("long").alias("id"), F.col("data"), F.col("is_last"))
    grouped = ev.groupBy("id", "session_idx").agg(
        F.max("closes").alias("closed"),
        F.max("seq").alias("last_seq"),
        F.min("seq").alias("first_seq"),
        F.count(F.lit(1)).alias("n_events"),
        F.min_by(element, F.col("seq")).alias("oldest"),
        F.sort_array(F.collect_list(F.struct(F.col("seq"), element.alias("e"))),
                     asc=False).alias("__evs"),
        F.first("has_seed").alias("has_seed"),
        F.first("seed_data").alias("seed_data"),
        F.first("seed_is_last").alias("seed_is_last"))
    # Selecting a field of an array of structs yields the array of that field.
    newest_first = F.col("__evs")["e"]
    elements = F.when(F.col("has_seed"), F.concat(newest_first, F.array(seed_element()))) \
        .otherwise(newest_first)
    return grouped.withColumn("user_events", elements).drop("__evs")


def closed_sessions(sess: DataFrame) -> DataFrame:
    return sess.where("closed").withColumn("session_no", (F.col("session_idx") + 1).cast("int"))


def open_sessions(sess: DataFrame) -> DataFrame:
    return sess.where(~F.col("closed"))


def store_state(sess: DataFrame, seeds: DataFrame, keep: str = "oldest") -> DataFrame:
    """Keyed store after writing every closed session's elements newest first
    over the seed snapshot: the last write of a session is its oldest element,
    so seeded ids keep their seed and other ids hold the first event of their
    latest closed session. ``keep="newest"`` stores each id's latest closing
    event instead."""
    if keep == "newest":
        last = closed_sessions(sess).groupBy("id").agg(
            F.max_by(F.element_at("user_events", 1), "session_idx").alias("row")) \
            .select("id", F.col("row.data").alias("data"), F.col("row.is_last").alias("is_last"))
        return seeds.select("id", "data", "is_last").join(last, "id", "left_anti") \
            .unionByName(last)
    unseeded = closed_sessions(sess).where(~F.col("has_seed"))
    latest = unseeded.groupBy("id").agg(
        F.max_by("oldest", "session_idx").alias("row")) \
        .select("id", F.col("row.data").alias("data"), F.col("row.is_last").alias("is_last"))
    return seeds.select("id", "data", "is_last").unionByName(latest)
