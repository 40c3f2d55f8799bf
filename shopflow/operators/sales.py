"""Item sales: sliding-window aggregates, the top-seller threshold and
catalogue enrichment."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Sliding window of the top-seller job over arrival time.
WINDOW_LENGTH = "5 seconds"
WINDOW_SLIDE = "1 second"
# An item is a top seller in a window at this many sales or this revenue.
MIN_SALES_COUNT = 3
MIN_SALES_AMOUNT = Decimal("100.00")
# Values used when the catalogue has no entry (or a null) for an item.
DEFAULT_DESCRIPTION = "some_description"
DEFAULT_DISCOUNT = Decimal("10.00")


def sellable(sales: DataFrame) -> DataFrame:
    """Sales that count: an item and an amount are present."""
    return sales.where(F.col("item_id").isNotNull() & F.col("amount").isNotNull())


def window_sales(sales: DataFrame, time_col: str = "received_at",
                 length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Sales count and revenue per item in every epoch-aligned ``[start, end)``
    sliding window; each row lands in ``length / slide`` windows."""
    win = F.window(time_col, length, slide)
    return sellable(sales).groupBy(win.alias("w"), "item_id").agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("amount").alias("sales_amount")) \
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "item_id", "sales_count", "sales_amount")


def top_sellers(windowed: DataFrame, min_count: int = MIN_SALES_COUNT,
                min_amount: Decimal = MIN_SALES_AMOUNT) -> DataFrame:
    """Windows in which an item reached the count or the revenue threshold."""
    return windowed.where((F.col("sales_count") >= min_count)
                          | (F.col("sales_amount") >= F.lit(min_amount)))


def enrich(items: DataFrame, products: DataFrame, item_col: str = "item_id") -> DataFrame:
    """Attach catalogue description and discount, with defaults for gaps."""
    lookup = products.select(
        F.col("item_id").alias("__pid"), F.col("description").alias("__desc"),
        F.col("discount").alias("__disc"))
    joined = items.join(lookup, items[item_col] == lookup["__pid"], "left")
    return joined.withColumn("description",
                             F.coalesce("__desc", F.lit(DEFAULT_DESCRIPTION))) \
        .withColumn("discount",
                    F.coalesce("__disc", F.lit(DEFAULT_DISCOUNT)).cast("decimal(18,2)")) \
        .drop("__pid", "__desc", "__disc")
