"""Sales queries: the top-seller job and item reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.operators import sales as s
from shopflow.sources.tables import read_table


def window_item_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales count and revenue of every item in every 5 s window sliding by 1 s."""
    return s.window_sales(read_table(spark, tables_dir, "transactions"))


_WIN = """
w AS (SELECT to_timestamp(b.s) AS window_start, to_timestamp(b.s + 5) AS window_end,
             t.item_id, t.amount
      FROM (SELECT *, CAST(floor(epoch(received_at)) AS BIGINT) AS sec FROM transactions
            WHERE item_id IS NOT NULL AND amount IS NOT NULL) t,
           (SELECT unnest(range(0, 5)) AS k) r,
           LATERAL (SELECT t.sec - r.k AS s) b),
ws AS (SELECT window_start, window_end, item_id, count(*) AS sales_count,
              CAST(sum(amount) AS DECIMAL(28,2)) AS sales_amount FROM w GROUP BY 1, 2, 3)
"""

WINDOW_ITEM_SALES_SQL = "WITH " + _WIN + "SELECT * FROM ws"


def top_seller_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items reaching 3 sales or 100.00 revenue in a sliding window, enriched."""
    windowed = s.window_sales(read_table(spark, tables_dir, "transactions"))
    top = s.top_sellers(windowed)
    products = read_table(spark, tables_dir, "products")
    return s.enrich(top, products).select(
        "window_start", "window_end", F.col("item_id").alias("id"), "description",
        "discount", "sales_count", "sales_amount")


TOP_SELLER_JOB_SQL = "WITH " + _WIN + """
SELECT window_start, window_end, ws.item_id AS id,
       COALESCE(p.description, 'some_description') AS description,
       CAST(COALESCE(p.discount, 10.00) AS DECIMAL(18,2)) AS discount,
       sales_count, sales_amount
FROM ws LEFT JOIN products p ON p.item_id = ws.item_id
WHERE sales_count >= 3 OR sales_amount >= 100.00
"""


def top_seller_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: qualifying windows, first such window, peak count and revenue."""
    top = top_seller_job(spark, tables_dir)
    return top.groupBy("id").agg(
        F.count(F.lit(1)).alias("windows"), F.min("window_start").alias("first_window"),
        F.max("sales_count").alias("peak_count"), F.max("sales_amount").alias("peak_amount"))


TOP_SELLER_WINDOW_COUNTS_SQL = "WITH " + _WIN + """
SELECT item_id AS id, count(*) AS windows, min(window_start) AS first_window,
       max(sales_count) AS peak_count, max(sales_amount) AS peak_amount
FROM ws WHERE sales_count >= 3 OR sales_amount >= 100.00 GROUP BY 1
"""


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales = s.sellable(read_table(spark, tables_dir, "transactions"))
    return sales.groupBy(F.to_date("received_at").alias("day"), "item_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("revenue"),
        F.countDistinct("user_id").alias("buyers"))


def item_sales_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item and UTC day: sales, revenue and distinct buyers."""
    return _daily(spark, tables_dir)


ITEM_SALES_DAILY_SQL = """
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, item_id, count(*) AS sales,
       CAST(sum(amount) AS DECIMAL(28,2)) AS revenue, count(DISTINCT user_id) AS buyers
FROM transactions WHERE item_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2
"""


def top_items_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` items with the highest revenue each UTC day, with description."""
    sales = s.sellable(read_table(spark, tables_dir, "transactions"))
    daily = sales.groupBy(F.to_date("received_at").alias("day"), "item_id") \
        .agg(F.sum("amount").alias("revenue"))
    w = Window.partitionBy("day").orderBy(F.col("revenue").desc(), F.col("item_id").asc())
    top = daily.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    products = read_table(spark, tables_dir, "products")
    return s.enrich(top, products).select("day", "rank", "item_id", "description", "revenue")


TOP_ITEMS_DAILY_SQL = """
WITH d AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, item_id,
                  CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
           FROM transactions WHERE item_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY revenue DESC, item_id) AS rank FROM d)
SELECT day, CAST(rank AS INTEGER) AS rank, r.item_id,
       COALESCE(p.description, 'some_description') AS description, revenue
FROM r LEFT JOIN products p ON p.item_id = r.item_id WHERE rank <= 10
"""


def unknown_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold items with no catalogue entry: sales and first arrival."""
    sales = read_table(spark, tables_dir, "transactions").where(F.col("item_id").isNotNull())
    per_item = sales.groupBy("item_id").agg(F.count(F.lit(1)).alias("sales"),
                                            F.min("received_at").alias("first_seen"))
    products = read_table(spark, tables_dir, "products").select("item_id")
    return per_item.join(products, "item_id", "left_anti")


UNKNOWN_ITEMS_SQL = """
SELECT item_id, count(*) AS sales, min(received_at) AS first_seen FROM transactions
WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM products) GROUP BY 1
"""


def hourly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival hour: sales, revenue and refunds (negative amounts)."""
    sales = read_table(spark, tables_dir, "transactions").where(F.col("amount").isNotNull())
    return sales.groupBy(F.window("received_at", "1 hour").start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("revenue"),
        F.count(F.when(F.col("amount") < 0, 1)).alias("refunds"))


HOURLY_REVENUE_SQL = """
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, count(*) AS sales,
       CAST(sum(amount) AS DECIMAL(28,2)) AS revenue, count(*) FILTER (WHERE amount < 0) AS refunds
FROM transactions WHERE amount IS NOT NULL GROUP BY 1
"""


def sales_by_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items, sales, buyers and revenue for each discount announced to customers."""
    sold = read_table(spark, tables_dir, "transactions") \
        .where("item_id is not null and amount is not null")
    return s.enrich(sold, read_table(spark, tables_dir, "products")).groupBy("discount").agg(
        F.count_distinct("item_id").alias("items"), F.count("*").alias("sales"),
        F.count_distinct("user_id").alias("buyers"),
        F.sum("amount").cast("decimal(28,2)").alias("revenue"))


SALES_BY_DISCOUNT_SQL = """
SELECT coalesce(p.discount, 10.00)::DECIMAL(18, 2) AS discount, count(DISTINCT t.item_id) AS items,
       count(*) AS sales, count(DISTINCT t.user_id) AS buyers,
       sum(t.amount)::DECIMAL(28, 2) AS revenue
FROM transactions t LEFT JOIN products p USING (item_id)
WHERE t.item_id IS NOT NULL AND t.amount IS NOT NULL GROUP BY 1
"""
