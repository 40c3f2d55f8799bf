"""Customer reports that join tables over time, by basket and by user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.operators import carts, payments as pay
from shopflow.operators.customers import bought_together, last_view_before
from shopflow.plans.pageviews import _FIRST_SQL, _clean_unique
from shopflow.sources.tables import read_table


def sales_by_last_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, buyers and revenue per page that buyers viewed last before buying."""
    purchases = read_table(spark, tables_dir, "transactions").where("amount > 0")
    return last_view_before(purchases, _clean_unique(spark, tables_dir)).groupBy("url").agg(
        F.count(F.lit(1)).alias("purchases"), F.countDistinct("user_id").alias("buyers"),
        F.sum("amount").cast("decimal(28,2)").alias("revenue"))


SALES_BY_LAST_VIEW_SQL = "WITH " + _FIRST_SQL + """,
views AS (SELECT user_id, event_time, arg_max(url, seq) AS url FROM kept GROUP BY 1, 2),
bought AS (SELECT user_id, received_at, amount FROM transactions WHERE amount > 0)
SELECT v.url, count(*) AS purchases, count(DISTINCT b.user_id) AS buyers,
       CAST(sum(b.amount) AS DECIMAL(28,2)) AS revenue
FROM bought b ASOF LEFT JOIN views v ON b.user_id = v.user_id AND b.received_at >= v.event_time
GROUP BY 1
"""


def also_bought_items(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For every item, the ``k`` items most often bought by the same user on the same day."""
    pairs = bought_together(read_table(spark, tables_dir, "transactions").where("amount > 0"))
    order = Window.partitionBy("item_id").orderBy(F.col("baskets").desc(), "other_item_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("item_id", "rank", "other_item_id", "baskets")


ALSO_BOUGHT_ITEMS_SQL = """
WITH items AS (SELECT DISTINCT user_id, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, item_id
               FROM transactions
               WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND amount > 0),
pairs AS (SELECT a.item_id, b.item_id AS other_item_id, count(*) AS baskets
          FROM items a JOIN items b
          ON a.user_id = b.user_id AND a.day = b.day AND a.item_id <> b.item_id GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id
                                        ORDER BY baskets DESC, other_item_id) AS rank FROM pairs)
SELECT item_id, CAST(rank AS INTEGER) AS rank, other_item_id, baskets FROM ranked WHERE rank <= 5
"""


def user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, cart adds, purchases, payments, address and last activity of every user.

    Every table is reduced to counters per row, and one aggregate brings a user's rows
    together; sums are formed before the shuffle, so very active users send little.
    """
    def table(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    seen = F.col("received_at").alias("last_seen")
    # A street may be null, so it is packed: the largest seq decides, whatever it holds.
    parts = [
        _clean_unique(spark, tables_dir).select("user_id", F.lit(1).alias("views")),
        table("page_views").select("user_id", seen),
        table("cart_events").select(
            "user_id", seen, (F.col("action") == carts.ADD).cast("int").alias("cart_adds")),
        table("transactions").select(
            "user_id", seen, (F.col("amount") > 0).cast("int").alias("purchases"),
            F.when(F.col("amount") > 0, F.col("amount")).alias("spent")),
        table("payments").select("user_id", seen, pay.passes().cast("int").alias("payments_sent")),
        table("address_updates").select("user_id", seen, "seq", F.struct("street").alias("home"))]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)

    def total(name: str) -> F.Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)

    return rows.where("user_id is not null").groupBy("user_id").agg(
        total("views"), total("cart_adds"), total("purchases"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(28,2)").alias("spent"),
        total("payments_sent"), F.max_by("home", "seq")["street"].alias("street"),
        F.max("last_seen").alias("last_seen"))


USER_PROFILE_SQL = "WITH " + _FIRST_SQL + """,
seen AS (SELECT user_id, received_at FROM page_views
         UNION ALL SELECT user_id, received_at FROM cart_events
         UNION ALL SELECT user_id, received_at FROM transactions
         UNION ALL SELECT user_id, received_at FROM payments
         UNION ALL SELECT user_id, received_at FROM address_updates),
users AS (SELECT user_id, max(received_at) AS last_seen FROM seen
          WHERE user_id IS NOT NULL GROUP BY 1),
v AS (SELECT user_id, count(*) AS n FROM kept GROUP BY 1),
c AS (SELECT user_id, count(*) AS n FROM cart_events WHERE action = 'add' GROUP BY 1),
t AS (SELECT user_id, count(*) AS n, sum(amount) AS spent FROM transactions
      WHERE amount > 0 GROUP BY 1),
p AS (SELECT user_id, count(*) AS n FROM payments
      WHERE amount > 0 AND user_id NOT IN ('666', '123', '234')
      AND COALESCE(payee NOT IN ('666', '123', '234'), TRUE) GROUP BY 1),
a AS (SELECT user_id, street FROM address_updates
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1)
SELECT u.user_id, COALESCE(v.n, 0) AS views, COALESCE(c.n, 0) AS cart_adds,
       COALESCE(t.n, 0) AS purchases, CAST(COALESCE(t.spent, 0) AS DECIMAL(28,2)) AS spent,
       COALESCE(p.n, 0) AS payments_sent, a.street, u.last_seen
FROM users u LEFT JOIN v USING (user_id) LEFT JOIN c USING (user_id) LEFT JOIN t USING (user_id)
LEFT JOIN p USING (user_id) LEFT JOIN a USING (user_id)
"""


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users first seen on a day, how many visited again each number of days later."""
    visits = _clean_unique(spark, tables_dir).select(
        "user_id", F.to_date("event_time").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    return visits.withColumn("first_day", first).groupBy(
        "first_day", F.date_diff("day", "first_day").alias("days_later")).agg(
        F.count(F.lit(1)).alias("users"))


VISITOR_RETENTION_SQL = "WITH " + _FIRST_SQL + """,
visits AS (SELECT DISTINCT user_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day FROM kept),
firsts AS (SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS first_day FROM visits)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS users
FROM firsts GROUP BY 1, 2
"""
