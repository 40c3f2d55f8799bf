"""Abandoned carts: users whose cart events in a scope are all adds.

A scope is a column (arrival batch, day, window start); scopes share nothing.
Only the exact actions ``add`` and ``remove`` count; other actions and rows
without a user are ignored. A remove anywhere in the scope suppresses the
user, and each add row gives one notification.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADD = "add"
REMOVE = "remove"


def cart_activity(events: DataFrame, scope: Column, scope_name: str) -> DataFrame:
    """Adds and removes per (scope, user) -- one row per active user."""
    rows = events.where(F.col("user_id").isNotNull()
                        & F.col("action").isin(ADD, REMOVE))
    return rows.groupBy(scope.alias(scope_name), "user_id").agg(
        F.count(F.when(F.col("action") == ADD, 1)).alias("adds"),
        F.count(F.when(F.col("action") == REMOVE, 1)).alias("removes"))


def abandoning(activity: DataFrame) -> Column:
    return (F.col("adds") > 0) & (F.col("removes") == 0)


def notifications(events: DataFrame, scope: Column, scope_name: str) -> DataFrame:
    """One row ``(scope, id)`` per add of every abandoning user."""
    act = cart_activity(events, scope, scope_name)
    return act.where(abandoning(act)).select(
        scope_name, F.col("user_id").alias("id"),
        F.explode(F.sequence(F.lit(1), F.col("adds").cast("int"))).alias("__n")) \
        .drop("__n")
