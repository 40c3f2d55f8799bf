"""Learned reports: item sales forecast, user segments, payment anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import learn
from shopflow.operators import pageviews as pv
from shopflow.operators import payments as pay
from shopflow.sources.tables import read_table


def item_sales_forecast(spark: SparkSession, tables_dir: str,
                        horizon_hours: int = 24) -> DataFrame:
    """Each item's forecast hourly sales and revenue for the hours after the input."""
    return learn.forecast_item_sales(read_table(spark, tables_dir, "transactions"),
                                     horizon_hours=horizon_hours)


def user_segments(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Users clustered into ``k`` segments by browsing, cart and purchase behaviour."""
    views = pv.drop_bots(pv.first_delivery(read_table(spark, tables_dir, "page_views")))
    feats = learn.behaviour_features(views, read_table(spark, tables_dir, "cart_events"),
                                     read_table(spark, tables_dir, "transactions"))
    return learn.segment_users(feats, k=k)


def payment_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated payments scored by how unusual the amount is for the payer."""
    valid = pay.validate(read_table(spark, tables_dir, "payments"))
    return learn.payment_anomalies(valid)
