"""What customers do across tables: the view before a purchase, items bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.ordered import running_aggregate

# Items of one basket are paired in blocks of this many.
BASKET_BLOCK = 1000


def last_view_before(purchases: DataFrame, views: DataFrame) -> DataFrame:
    """Add ``url``: the page that the buyer viewed last at or before ``received_at``.

    Views and purchases of a user form one time line, along which the latest view is
    carried; of views at the same time the one with the larger ``seq`` counts. So every
    row is sorted once, and no purchase is joined with all earlier views. Purchases
    without such a view, or without a user, have a null ``url``.
    """
    known = purchases.where("user_id is not null").select(
        "user_id", F.col("received_at").alias("at"), F.lit(1).alias("kind"), "seq", "amount",
        F.lit(None).cast("struct<at:timestamp,seq:bigint,url:string>").alias("view"))
    seen = views.select(
        "user_id", F.col("event_time").alias("at"), F.lit(0).alias("kind"), "seq",
        F.lit(None).cast("decimal(18,2)").alias("amount"),
        F.struct(F.col("event_time").alias("at"), "seq", "url").alias("view"))
    credited = running_aggregate(
        known.unionByName(seen), keys=["user_id"], order=[F.col("at"), F.col("kind"), F.col("seq")],
        buckets=[F.floor(F.unix_seconds("at") / 3600)], value=F.col("view"), how="max", out="last")
    anonymous = purchases.where("user_id is null").select(
        "user_id", "amount", F.lit(None).cast("string").alias("url"))
    return credited.where("kind = 1").select("user_id", "amount", F.col("last.url").alias("url")) \
        .unionByName(anonymous)


def bought_together(purchases: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """``item_id, other_item_id, baskets``: in how many baskets two items stand together,
    for both directions of every pair.

    A basket is what one user bought on one day. Its items are numbered and cut into
    blocks, and blocks are paired, so the pairs of a large basket come from many tasks.
    Each pair is counted once and turned round after counting.
    """
    items = purchases.where("user_id is not null and item_id is not null") \
        .select("user_id", F.to_date("received_at").alias("day"), "item_id").distinct()
    basket = Window.partitionBy("user_id", "day")
    numbered = items.select(
        "*", (F.row_number().over(basket.orderBy("item_id")) - 1).alias("place"),
        F.count(F.lit(1)).over(basket).alias("size")).where("size > 1")
    own = F.floor(F.col("place") / block).cast("int")
    last = F.floor((F.col("size") - 1) / block).cast("int")
    # The first item of a pair stands before the second, so its block isn't a later one.
    first = numbered.select("user_id", "day", F.col("item_id").alias("first"), "place",
                            own.alias("block_a"), F.explode(F.sequence(own, last)).alias("block_b"))
    second = numbered.select("user_id", "day", F.col("item_id").alias("second"),
                             F.col("place").alias("other"), own.alias("block_b"),
                             F.explode(F.sequence(F.lit(0), own)).alias("block_a"))
    pairs = first.join(second, ["user_id", "day", "block_a", "block_b"]) \
        .where("place < other").groupBy("first", "second").agg(F.count(F.lit(1)).alias("baskets"))
    both = F.explode(F.array(F.struct(F.col("first").alias("item_id"),
                                      F.col("second").alias("other_item_id")),
                             F.struct(F.col("second").alias("item_id"),
                                      F.col("first").alias("other_item_id"))))
    return pairs.select(both.alias("pair"), "baskets").select("pair.*", "baskets")
