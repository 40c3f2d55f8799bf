"""Monitoring the message envelope: records and offset ranges per slice,
idle slices, redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE = "10 minutes"
SLICE_SECONDS = 600


def slice_start(col: str, seconds: int) -> F.Column:
    """Start of the epoch-aligned slice of ``seconds`` holding ``col``."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(col)) / F.lit(step)) * F.lit(step))


def offset_ranges(envelope: DataFrame, slice_length: str = SLICE,
                  time_col: str = "timestamp") -> DataFrame:
    """Per (slice, topic, partition): records, first offset and exclusive end
    offset. Values are not decoded, so broken messages count too."""
    return envelope.groupBy(F.window(time_col, slice_length).start.alias("window_start"),
                            "topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"))


def records_per_slice(envelope: DataFrame, seconds: int = SLICE_SECONDS,
                      time_col: str = "timestamp") -> DataFrame:
    """Messages per epoch-aligned slice from the first to the last, idle
    slices reported as 0.

    The slice list is generated from the min and max time (one row), so its
    size depends on the time span, not on the data volume.
    """
    counts = envelope.groupBy(slice_start(time_col, seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"))
    span = counts.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi"))
    slices = span.select(F.explode(F.sequence(
        "lo", "hi", F.expr(f"INTERVAL {seconds} SECONDS"))).alias("window_start"))
    return slices.join(counts, "window_start", "left").select(
        "window_start", F.coalesce("records", F.lit(0)).cast("long").alias("records"))


def redeliveries(envelope: DataFrame) -> DataFrame:
    """Coordinates (topic, partition, offset) delivered more than once."""
    return envelope.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("deliveries")).where(F.col("deliveries") > 1)
