"""Address changes: latest address per user, validity periods, and the
same-day pairing of address changes with payments."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.operators.ordered import first_per_key, neighbour_value, seq_bucket


def latest_per_user(changes: DataFrame) -> DataFrame:
    """The change with the largest ``seq`` per user, whatever it holds."""
    rows = changes.where(F.col("user_id").isNotNull())
    return first_per_key(rows, ["user_id"], [F.col("seq").desc()])


def validity_periods(changes: DataFrame, bucket_width: int = 1 << 16) -> DataFrame:
    """One period per change: from its arrival to the user's next change.

    Copies of a change (equal ``seq``) are identical rows and count once;
    ``distinct`` merges them with a hash aggregate.
    """
    rows = changes.where(F.col("user_id").isNotNull()).select(
        "seq", "user_id", "street", "received_at").distinct()
    nxt = neighbour_value(
        rows, keys=["user_id"], order=[F.col("seq").asc()], order_struct=F.col("seq"),
        buckets=[seq_bucket(F.col("seq"), bucket_width)], value=F.col("received_at"),
        out="valid_to", direction="next")
    return nxt.select("user_id", "seq", "street", F.col("received_at").alias("valid_from"),
                      "valid_to", F.col("valid_to").isNull().alias("is_current"))


def same_day_pairs(changes: DataFrame, payments: DataFrame,
                   scope: Callable[[str], Column] | None = None,
                   scope_name: str = "day") -> DataFrame:
    """Inner equi-join of address changes and payments on user and scope.

    ``scope`` maps a timestamp column name to the scope value (default: its
    UTC date); rows of different scopes never meet, and null users never
    match. Every matching pair is one row.
    """
    scope = scope or (lambda c: F.to_date(c))
    a = changes.where(F.col("user_id").isNotNull()).select(
        scope("received_at").alias(scope_name), "user_id",
        F.col("seq").alias("address_seq"), "street")
    p = payments.where(F.col("user_id").isNotNull()).select(
        scope("received_at").alias(scope_name), "user_id",
        F.col("seq").alias("payment_seq"), "amount")
    return a.join(p, [scope_name, "user_id"], "inner").select(
        scope_name, "user_id", "address_seq", "street", "payment_seq", "amount")
