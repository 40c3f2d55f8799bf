"""Clickstream cleaning: first delivery, crawler filter, running URL counter,
out-of-order check, per-batch ordering and the Avro export record.

Arrival order ``O`` of page views is ``(batch_id, event time truncated to
milliseconds with nulls first, seq)``; ``seq`` is unique per delivery and
equal only for identical copies, so ``O`` is a total order up to copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.operators.ordered import (first_per_key, neighbour_value,
                                        running_aggregate, seq_bucket)

# Marker of crawler traffic: a case-sensitive substring of the URL.
BOT_MARKER = "bot"

# Sentinel that sorts a null event time before every real one.
_NULL_FIRST_MS = -(2 ** 63)


def event_millis(col: str = "event_time") -> Column:
    """Event time truncated to epoch milliseconds, nulls mapped to the lowest value."""
    return F.coalesce(F.unix_millis(F.col(col)), F.lit(_NULL_FIRST_MS))


def arrival_order() -> list[Column]:
    """The order ``O``: batch, event time in milliseconds (null first), seq."""
    return [F.col("batch_id").asc(), event_millis().asc(), F.col("seq").asc()]


def first_delivery(views: DataFrame, id_col: str = "page_view_id") -> DataFrame:
    """Keep the first row in ``O`` of every page view id; later rows are dropped
    whatever they hold, so an id is used up by its first delivery."""
    return first_per_key(views, [id_col], arrival_order())


def is_complete(df: DataFrame | None = None) -> Column:
    return (F.col("url").isNotNull() & F.col("user_id").isNotNull()
            & F.col("event_time").isNotNull())


def is_bot(marker: str = BOT_MARKER) -> Column:
    """Crawler test: the URL contains ``marker`` (case-sensitive)."""
    return F.col("url").contains(marker)


def drop_bots(views: DataFrame, marker: str = BOT_MARKER) -> DataFrame:
    """Drop crawler views and views lacking url, user or event time."""
    return views.where(is_complete() & ~is_bot(marker))


def running_url_count(views: DataFrame, out: str = "views_counter",
                      bucket_ms: int = 1000) -> DataFrame:
    """Tag each view with its 1-based position in ``O`` among views of its URL.

    Buckets are (batch, event second), so the home page's share of traffic is
    spread over many tasks. Rows must have a non-null url and event time.
    """
    ms = F.unix_millis("event_time")
    return running_aggregate(
        views, keys=["url"], order=arrival_order(),
        buckets=[F.col("batch_id"), F.floor(ms / F.lit(bucket_ms)).cast("long")],
        value=F.lit(1).cast("long"), how="sum", out=out)


def clean_views(views: DataFrame) -> DataFrame:
    """Steps 1-3 of the page-view filter job: first delivery, drop incomplete
    and crawler views, tag with the running URL count."""
    return running_url_count(drop_bots(first_delivery(views)))


def export_record(counted: DataFrame) -> DataFrame:
    """The five-field export record; time becomes whole epoch seconds (floor)."""
    return counted.select(
        F.col("page_view_id").cast("int").alias("page_view_id"),
        F.col("user_id"),
        F.col("url"),
        F.unix_seconds("event_time").cast("double").alias("event_timestamp"),
        F.col("views_counter").cast("int").alias("views_counter"),
    )


def in_order_views(views: DataFrame, bucket_width: int = 1 << 16) -> DataFrame:
    """Per user, keep a view only if its event time is strictly later than
    that of every earlier-arriving view of the user (by ``seq``).

    Rows with a null user or event time are left out. The first row of a user
    always passes; equal times (such as a repeated delivery) are dropped.
    """
    base = views.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    scanned = running_aggregate(
        base, keys=["user_id"], order=[F.col("seq").asc()],
        buckets=[seq_bucket(F.col("seq"), bucket_width)],
        value=F.col("event_time"), how="max", out="__earlier_max", inclusive=False)
    return scanned.where(F.col("__earlier_max").isNull()
                         | (F.col("event_time") > F.col("__earlier_max"))) \
        .drop("__earlier_max")


def batch_positions(views: DataFrame, bucket_ms: int = 1000) -> DataFrame:
    """Position of every row inside its arrival batch by event time in
    milliseconds (nulls first), ties by seq. Copies take adjacent positions."""
    ms = event_millis()
    bucket = F.when(F.col("event_time").isNull(), F.lit(_NULL_FIRST_MS)) \
        .otherwise(F.floor(F.unix_millis("event_time") / F.lit(bucket_ms)).cast("long"))
    return running_aggregate(
        views, keys=["batch_id"], order=[ms.asc(), F.col("seq").asc()],
        buckets=[bucket], value=F.lit(1).cast("long"), how="sum", out="position")


def previous_url(clean: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Add ``prev_url``: the URL of the same user's previous clean view in ``O``."""
    ms = F.unix_millis("event_time")
    return neighbour_value(
        clean, keys=["user_id"], order=arrival_order(),
        order_struct=F.struct(F.col("batch_id"), ms, F.col("seq")),
        buckets=[F.col("batch_id"), F.floor(ms / F.lit(bucket_ms)).cast("long")],
        value=F.col("url"), out="prev_url", direction="previous")
