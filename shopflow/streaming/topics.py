"""Jobs that read their events straight from a topic's messages.

All take the message envelope as a stream. Messages that fail to decode take no part in
a job; :func:`start_rejects` lands them with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.operators import carts, ingest
from shopflow.streaming.io import json_messages, start_message_sink


def start_rejects(envelope: DataFrame, topic: str, path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Land every message of ``topic`` that fails to decode, once, with the reason."""
    # Only the marker at the end of a finite input has no value.
    messages = envelope.where((F.col("topic") == topic) & F.col("value").isNotNull()) \
        .dropDuplicates(["partition", "offset"])
    failed = ingest.decode_topic(messages, topic).where("reject_reason is not null").select(
        "topic", "partition", "offset", F.col("reject_reason").alias("reason"), "value")
    return (failed.writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
            .start())


def cart_notifications(envelope: DataFrame, topic: str = "cart_event",
                       delay: str = "0 seconds", slice_length: str = "10 minutes") -> DataFrame:
    """``batch_start, id`` for every add of a user who removed nothing in that slice.

    A slice of broker time is final once the stream has passed it by ``delay``; its state
    is dropped then, and so are later messages of it. Messages that fail, and actions
    other than add and remove, count for nothing but still move the stream's time, so the
    conditions sit inside the aggregate and not in a filter, also not on the user, which
    Spark would move below the watermark.
    """
    events = ingest.decode_topic(envelope.withWatermark("timestamp", delay), topic)
    good = F.col("reject_reason").isNull()

    def messages(action: str) -> Column:
        """Number of different messages; a message delivered again is in the set already."""
        return F.size(F.collect_set(F.when(good & (F.col("action") == action),
                                           F.struct("partition", "offset"))))

    counted = events.groupBy(F.window("timestamp", slice_length).alias("slice"),
                             F.when(good, F.col("user_id")).alias("id")).agg(
        messages(carts.ADD).alias("adds"), messages(carts.REMOVE).alias("removes"))
    return counted.where(carts.abandoning(counted)).select(
        F.col("slice.start").alias("batch_start"), "id",
        F.explode(F.sequence(F.lit(1), F.col("adds").cast("int"))).alias("n")).drop("n")


def start_cart_notifications(envelope: DataFrame, checkpoint: str, delay: str = "0 seconds",
                             **sink) -> StreamingQuery:
    """Publish every notification as a JSON message keyed by the user's id."""
    notes = cart_notifications(envelope, delay=delay)
    fields = {"batch_start": F.col("batch_start"), "id": F.col("id")}
    return start_message_sink(json_messages(notes, F.col("id"), fields), checkpoint, **sink)
