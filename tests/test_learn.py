"""Learned reports: held-out accuracy and sanity of outputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopflow.operators import learn
from shopflow.sources.tables import read_table


def test_forecast_beats_a_flat_rate_on_the_last_day(spark, sf_dir):
    sales = read_table(spark, sf_dir, "transactions")
    end = sales.agg(F.max("received_at")).first()[0]
    cut = F.lit(end) - F.expr("INTERVAL 1 DAY")
    train = sales.where(F.col("received_at") < cut)
    test = sales.where(F.col("received_at") >= cut)
    fc = learn.forecast_item_sales(train, horizon_hours=24)
    actual = learn.hourly_item_sales(test).select(
        "item_id", F.timestamp_seconds("hour").alias("hour_start"), "sales")
    # Flat rate: the item's mean hourly count over the training span.
    hours = train.agg(((F.max("received_at").cast("long") - F.min("received_at").cast("long"))
                       / 3600).alias("h")).first()["h"]
    flat = learn.hourly_item_sales(train).groupBy("item_id").agg(
        (F.sum("sales") / F.lit(hours)).alias("flat"))
    j = fc.join(actual, ["item_id", "hour_start"], "left").fillna({"sales": 0.0}) \
        .join(flat, "item_id", "left").fillna({"flat": 0.0})
    err = j.agg(F.avg(F.abs(F.col("forecast_sales") - F.col("sales"))).alias("model"),
                F.avg(F.abs(F.col("flat") - F.col("sales"))).alias("flat")).first()
    assert err["model"] <= err["flat"] * 1.05


def test_anomaly_scores_flag_an_outlier(spark):
    rows = [(i, "p", "q", float(v)) for i, v in enumerate([10, 11, 9, 10, 12, 10, 5000], 1)]
    df = spark.createDataFrame(rows, "seq long, id string, payee string, amount double") \
        .withColumn("amount", F.col("amount").cast("decimal(38,18)"))
    flagged = [r.seq for r in learn.payment_anomalies(df).where("is_anomaly").collect()]
    assert flagged == [7]
