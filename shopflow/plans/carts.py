"""Cart queries: the abandoned-cart job and its summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.operators import carts
from shopflow.sources.tables import read_table


def abandoned_cart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival batch, one notification per add of each add-only user."""
    events = read_table(spark, tables_dir, "cart_events")
    return carts.notifications(events, F.col("batch_id"), "batch_id")


_ACT = """
act AS (SELECT {scope} AS scope, user_id,
          count(*) FILTER (WHERE action = 'add') AS adds,
          count(*) FILTER (WHERE action = 'remove') AS removes
        FROM cart_events WHERE user_id IS NOT NULL AND action IN ('add', 'remove')
        GROUP BY 1, 2)
"""

ABANDONED_CART_JOB_SQL = "WITH " + _ACT.format(scope="batch_id") + """
SELECT scope AS batch_id, user_id AS id FROM act, range(adds) WHERE removes = 0
"""


def abandoned_carts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of arrival, add-only users and their notification count."""
    events = read_table(spark, tables_dir, "cart_events")
    act = carts.cart_activity(events, F.to_date("received_at"), "day")
    return act.where(carts.abandoning(act)).select(
        "day", F.col("user_id").alias("id"), F.col("adds").alias("notifications"))


ABANDONED_CARTS_BY_DAY_SQL = "WITH " + _ACT.format(
    scope="CAST(received_at AT TIME ZONE 'UTC' AS DATE)") + """
SELECT scope AS day, user_id AS id, adds AS notifications FROM act
WHERE adds > 0 AND removes = 0
"""


def cart_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival batch: active users, abandoning users, notifications."""
    events = read_table(spark, tables_dir, "cart_events")
    act = carts.cart_activity(events, F.col("batch_id"), "batch_id")
    ab = carts.abandoning(act)
    return act.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count(F.when(ab, 1)).alias("abandoning_users"),
        F.coalesce(F.sum(F.when(ab, F.col("adds"))), F.lit(0)).cast("long")
        .alias("notifications"))


CART_BATCH_SUMMARY_SQL = "WITH " + _ACT.format(scope="batch_id") + """
SELECT scope AS batch_id, count(*) AS active_users,
       count(*) FILTER (WHERE adds > 0 AND removes = 0) AS abandoning_users,
       CAST(COALESCE(sum(adds) FILTER (WHERE adds > 0 AND removes = 0), 0) AS BIGINT)
         AS notifications
FROM act GROUP BY 1
"""


def abandoned_cart_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each user notified in a batch, when they first bought in a later one."""
    told = abandoned_cart_job(spark, tables_dir).groupBy("batch_id", "id") \
        .agg(F.count("*").alias("notifications"), F.lit(None).cast("timestamp").alias("at"))
    bought = read_table(spark, tables_dir, "transactions") \
        .where("amount > 0 and user_id is not null").groupBy("batch_id", "user_id") \
        .agg(F.lit(0).cast("long").alias("notifications"), F.min("received_at").alias("at"))
    # One row per user and batch, however many purchases there were.
    both = told.unionByName(bought.withColumnRenamed("user_id", "id")).groupBy("id", "batch_id") \
        .agg(F.sum("notifications").alias("notifications"), F.min("at").alias("at"))
    later = Window.partitionBy("id").orderBy("batch_id").rowsBetween(1, Window.unboundedFollowing)
    return both.withColumn("bought_at", F.min("at").over(later)).where("notifications > 0") \
        .select("batch_id", "id", "notifications", "bought_at")


ABANDONED_CART_RECOVERY_SQL = f"""
WITH told AS (SELECT batch_id, id, count(*) AS notifications
              FROM ({ABANDONED_CART_JOB_SQL}) GROUP BY ALL)
SELECT batch_id, id, notifications, min(received_at) AS bought_at
FROM told LEFT JOIN (SELECT batch_id AS bought_in, user_id, received_at
                     FROM transactions WHERE amount > 0)
  ON user_id = id AND bought_in > batch_id GROUP BY ALL
"""
