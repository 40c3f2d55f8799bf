"""The streaming session job: events become sessions, closed by an end marker.

Each user's open session is a list in Spark's state store. New events are appended to
it, and the list is read only when the session closes, so a batch costs what its own
events cost, however long sessions grow.

Every event carries its place in the stream, a struct ``at`` whose fields order the
user's events: ``seq, batch_id`` for stored events, ``time`` (in microseconds), ``partition, offset``
for messages of a topic.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from shopflow.operators import ingest
from shopflow.operators.sessions import with_seed
from shopflow.schemas import USER_EVENT_STRUCT
from shopflow.session import ROCKSDB, STATE_STORE, setting
from shopflow.streaming.io import newest_rows, read_batches, start_batches, write_batch

_ELEMENT = USER_EVENT_STRUCT.simpleString()


class SessionBuilder(StatefulProcessor):
    """Appends a user's events to the open session and closes it.

    Emits a row for every closed session, with its elements newest first and the seed
    last, and one for every new event of a session that stays open.
    """

    def __init__(self, at_type: str, at_fields: list[str], gap_seconds: float | None = None):
        self.at_type, self.at_fields, self.gap = at_type, at_fields, gap_seconds

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.events = handle.getListState(
            "open_events", f"at {self.at_type}, data string, is_last boolean")
        # Number of closed sessions, and when the last event arrived, in milliseconds.
        self.progress = handle.getValueState("progress", "closed int, seen long")
        self.seed = handle.getValueState("seed", "data string, is_last boolean")

    def _closed(self, user: int, number: int, new: list[Row], seed: tuple | None) -> Row:
        events = [*self.events.get(), *new]
        elements = [Row(id=user, data=e[1], is_last=e[2]) for e in reversed(events)]
        if seed is not None:
            elements.append(Row(id=user, data=seed[0], is_last=seed[1]))
        self.events.clear()
        return Row(id=user, session_no=number, at=events[-1][0], closed=True, data=None,
                   is_last=None, user_events=elements)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        user, pending = key[0], []
        new = sorted(rows, key=lambda row: [row["at"][name] for name in self.at_fields])
        if not new:
            return
        closed, seen = self.progress.get() if self.progress.exists() else (0, None)
        if seen is None and new[0]["has_seed"]:
            self.seed.update((new[0]["seed_data"], new[0]["seed_is_last"]))
        seed = self.seed.get() if self.seed.exists() else None
        # Events of earlier batches in the open session, as far as they matter here.
        waiting = self.gap is not None and self.events.exists()
        for row in new:
            if (self.gap is not None and (pending or waiting)
                    and row["received_ms"] - seen > self.gap * 1000):
                closed += 1
                yield self._closed(user, closed, pending, seed)
                pending, waiting = [], False
            pending.append((row["at"], row["data"], row["is_last"]))
            seen = row["received_ms"]
            if row["is_last"] or (seed and seed[1]):
                closed += 1
                yield self._closed(user, closed, pending, seed)
                pending, waiting = [], False
        if pending:
            self.events.appendList(pending)
        for place, data, is_last in pending:
            yield Row(id=user, session_no=closed + 1, at=place, closed=False, data=data,
                      is_last=is_last, user_events=None)
        self.progress.update((closed, seen))
        if self.gap is not None:
            for timer in self.handle.listTimers():
                self.handle.deleteTimer(timer)
            if pending or waiting:
                # A timer must lie after the watermark; a late arrival's may not.
                due = seen + int(self.gap * 1000)
                self.handle.registerTimer(
                    max(due, timerValues.getCurrentWatermarkInMs() + 1))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        if self.events.exists():
            closed, seen = self.progress.get()
            seed = self.seed.get() if self.seed.exists() else None
            yield self._closed(key[0], closed + 1, [], seed)
            self.progress.update((closed + 1, seen))

    def close(self) -> None:
        pass


# Workers can run the class without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _seconds(interval: str) -> float:
    value, unit = interval.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return float(value) * scale


def session_stream(events: DataFrame, seeds: DataFrame, at: Column, gap: str | None = None,
                   delay: str = "10 minutes") -> DataFrame:
    """Closed sessions, and the new events of open ones, as they come out of a batch.

    ``events`` has ``id, data, is_last, received_at``; ``at`` is the struct that orders
    them. ``seeds`` is a static snapshot. With ``gap`` (e.g. ``"30 minutes"``) a session
    also closes after that long without events, behind a watermark of ``delay``.
    """
    rows = with_seed(events.withColumn("at", at), seeds).select(
        "id", "at", "data", "is_last", "received_at", "seed_data", "seed_is_last", "has_seed",
        F.unix_millis("received_at").alias("received_ms"))
    if gap is not None:
        rows = rows.withWatermark("received_at", delay)
    place = rows.schema["at"].dataType
    at_type = place.simpleString()
    return rows.groupBy("id").transformWithState(
        SessionBuilder(at_type, place.names, _seconds(gap) if gap else None),
        f"id long, session_no int, at {at_type}, closed boolean, data string, is_last boolean, "
        f"user_events array<{_ELEMENT}>", "append", "EventTime" if gap else "None")


def _start(rows: DataFrame, seeds: DataFrame, out_root: str, checkpoint: str,
           trigger: dict | None, keep: str) -> StreamingQuery:
    seeds.select("id", "data", "is_last").write.mode("ignore").parquet(f"{out_root}/seeds")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        closed = batch.where("closed").select("id", "session_no", "at", "user_events")
        write_batch(closed, f"{out_root}/history", batch_id)
        element = F.element_at("user_events", -1 if keep == "oldest" else 1)
        write_batch(newest_rows(closed, ["id"], "session_no").select(
            "id", element["data"].alias("data"), element["is_last"].alias("is_last")),
            f"{out_root}/store", batch_id)
        write_batch(batch.where("not closed").select("id", "session_no", "at", "data", "is_last"),
                    f"{out_root}/open", batch_id)
        batch.unpersist()

    # Lists in the state need this store, whichever one the session names.
    with setting(rows.sparkSession, STATE_STORE, ROCKSDB):
        return start_batches(rows, checkpoint, handle, trigger)


def start_sessions(events: DataFrame, seeds: DataFrame, out_root: str, checkpoint: str,
                   gap: str | None = None, trigger: dict | None = None,
                   keep: str = "oldest") -> StreamingQuery:
    """Run the session job over stored events.

    Every batch lands its closed sessions in ``history``, the element that each id's last
    one leaves in the keyed store in ``store``, and the new events of open sessions in
    ``open``. A replayed batch replaces its own files. Elements are written newest first,
    so by default the store keeps a session's oldest one; ``keep="newest"`` stores the
    closing event instead. Read the results with :func:`session_history`,
    :func:`session_store` and :func:`open_sessions`.
    """
    rows = session_stream(events, seeds, F.struct("seq", "batch_id"), gap)
    return _start(rows, seeds, out_root, checkpoint, trigger, keep)


def start_topic_sessions(envelope: DataFrame, seeds: DataFrame, out_root: str, checkpoint: str,
                         topic: str = "user_event", trigger: dict | None = None,
                         keep: str = "oldest") -> StreamingQuery:
    """Run the session job straight from a topic's messages, with the same outputs.

    A message delivered again is one event. Messages that fail to decode are no events;
    :func:`shopflow.streaming.topics.start_rejects` lands them.
    """
    messages = envelope.where(F.col("topic") == topic).dropDuplicates(["partition", "offset"])
    events = ingest.decode_topic(messages, topic).where("reject_reason is null") \
        .withColumn("received_at", F.col("timestamp"))
    rows = session_stream(events, seeds, F.struct(
        F.unix_micros("timestamp").alias("time"), "partition", "offset"))
    return _start(rows, seeds, out_root, checkpoint, trigger, keep)


def session_history(spark: SparkSession, out_root: str) -> DataFrame:
    """All closed sessions: ``id, session_no, at, user_events, batch``; ``at`` is the place
    of the closing event."""
    return read_batches(spark, f"{out_root}/history")


def session_elements(spark: SparkSession, out_root: str) -> DataFrame:
    """One row per element of every closed session, newest first, the seed last."""
    seeded = spark.read.parquet(f"{out_root}/seeds").select("id", F.lit(True).alias("seeded"))
    rows = session_history(spark, out_root).join(seeded, "id", "left")
    return rows.select("*", F.posexplode("user_events").alias("place", "e")).select(
        F.col("at.*"), "id", "session_no", (F.col("place") + 1).alias("position"), "e.data",
        "e.is_last", (F.coalesce("seeded", F.lit(False))
                      & (F.col("place") == F.size("user_events") - 1)).alias("is_seed"))


def session_store(spark: SparkSession, out_root: str) -> DataFrame:
    """The keyed store: ``id, data, is_last`` as the last closed session left it, or the
    seed."""
    written = read_batches(spark, f"{out_root}/store")
    seeds = spark.read.parquet(f"{out_root}/seeds").withColumn("batch", F.lit(-1))
    return newest_rows(written.unionByName(seeds), ["id"]).drop("batch")


def _as_sessions(events: DataFrame, seeds: DataFrame) -> DataFrame:
    """Open sessions from their events, elements newest first and the seed last."""
    element = F.struct(F.col("id"), F.col("data"), F.col("is_last"))
    grouped = events.groupBy("id").agg(
        F.min("at").alias("first_at"),
        F.sort_array(F.collect_list(F.struct("at", element.alias("e"))), asc=False).alias("found"))
    seed = seeds.select("id", F.array(element).alias("seed"))
    return grouped.join(seed, "id", "left").select(
        "id", "first_at", F.concat(F.col("found.e"), F.coalesce(
            "seed", F.array().cast(f"array<{_ELEMENT}>"))).alias("user_events"))


def open_sessions(spark: SparkSession, out_root: str) -> DataFrame:
    """Sessions that are open after the last batch: ``id, first_at, user_events``."""
    last = session_history(spark, out_root).groupBy("id").agg(
        F.max("session_no").alias("last_closed"))
    events = read_batches(spark, f"{out_root}/open").join(last, "id", "left") \
        .where(F.col("session_no") > F.coalesce("last_closed", F.lit(0)))
    return _as_sessions(events, spark.read.parquet(f"{out_root}/seeds"))


def saved_open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Sessions that a stopped job still holds open, from its checkpoint alone.

    Neither the job's input nor its output is read, and the checkpoint stays as it is. A
    missing checkpoint is an error.
    """
    def state(name: str) -> DataFrame:
        reader = spark.read.format("statestore").option("stateVarName", name)
        return reader.load(checkpoint)

    events = state("open_events").select(F.col("key.id").alias("id"), "list_element.*")
    seeds = state("seed").select(F.col("key.id").alias("id"), "value.*")
    return _as_sessions(events, seeds)
