"""Models learned from the event tables, fitted with Spark aggregates and
Spark ML so the work stays distributed.

* :func:`forecast_item_sales` -- per-item level by exponential smoothing of
  hourly sales plus a shared hour-of-day profile, projected past the end of
  the input.
* :func:`behaviour_features` / :func:`segment_users` -- per-user browsing,
  cart and purchase features clustered with k-means.
* :func:`payment_anomalies` -- how far a payment's (log) amount is from the
  payer's other payments.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600


def hourly_item_sales(sales: DataFrame) -> DataFrame:
    """Sales count and revenue per item and epoch-aligned arrival hour."""
    rows = sales.where(F.col("item_id").isNotNull() & F.col("amount").isNotNull())
    return rows.groupBy(
        "item_id",
        (F.floor(F.unix_seconds("received_at") / HOUR) * HOUR).cast("long").alias("hour")) \
        .agg(F.count(F.lit(1)).cast("double").alias("sales"),
             F.sum("amount").cast("double").alias("revenue"))


def forecast_item_sales(sales: DataFrame, horizon_hours: int = 24, half_life_hours: float = 72.0,
                        end_hour: int | None = None) -> DataFrame:
    """Forecast each item's hourly sales for ``horizon_hours`` after the input.

    Level: an exponentially weighted mean of the item's hourly counts over
    every hour of the input (from its first hour to its last), hours without
    sales counting as zero
    (the zero hours enter through a closed-form weight sum, so no calendar of
    empty hours is materialised). Profile: each hour of the day's share of
    all sales, normalised to mean 1. Forecast = level x profile(hour).
    """
    hourly = hourly_item_sales(sales)
    decay = 0.5 ** (1.0 / half_life_hours)
    bounds = hourly.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).first()
    end = bounds["hi"] if end_hour is None else end_hour
    if end is None:
        return hourly.select("item_id", F.lit(None).cast("timestamp").alias("hour_start"),
                             F.lit(0.0).alias("forecast_sales"),
                             F.lit(0.0).alias("forecast_revenue")).limit(0)
    age = (F.lit(end) - F.col("hour")) / F.lit(HOUR)
    w = F.pow(F.lit(decay), age)
    per_item = hourly.groupBy("item_id").agg(
        F.sum(w * F.col("sales")).alias("ws"), F.sum(w * F.col("revenue")).alias("wr"))
    # Sum of decay^a over every hour of the input, a = 0..span.
    span = (end - bounds["lo"]) / HOUR if bounds["lo"] is not None else 0
    wsum = F.lit((1.0 - decay ** (span + 1)) / (1.0 - decay))
    level = per_item.select("item_id", (F.col("ws") / wsum).alias("lvl_sales"),
                            (F.col("wr") / wsum).alias("lvl_rev"))
    hod = hourly.groupBy(((F.col("hour") / HOUR) % 24).cast("int").alias("hod")).agg(
        F.sum("sales").alias("s"))
    profile = hod.select("hod", (F.col("s") * 24 / F.sum("s").over(Window.partitionBy())
                                 ).alias("factor"))
    future = level.select("item_id", "lvl_sales", "lvl_rev",
                          F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))).alias("k")) \
        .withColumn("hour", F.lit(end) + F.col("k") * HOUR) \
        .withColumn("hod", ((F.col("hour") / HOUR) % 24).cast("int"))
    out = future.join(F.broadcast(profile), "hod", "left").fillna({"factor": 1.0})
    return out.select(
        "item_id", F.timestamp_seconds("hour").alias("hour_start"),
        (F.col("lvl_sales") * F.col("factor")).alias("forecast_sales"),
        (F.col("lvl_rev") * F.col("factor")).alias("forecast_revenue"))


def behaviour_features(views: DataFrame, carts: DataFrame, sales: DataFrame) -> DataFrame:
    """Per user: views, distinct URLs, cart adds and removes, purchases and
    revenue (zeros where a table has nothing for the user)."""
    v = views.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("views"), F.countDistinct("url").alias("urls"))
    c = carts.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.when(F.col("action") == "add", 1)).alias("adds"),
        F.count(F.when(F.col("action") == "remove", 1)).alias("removes"))
    s = sales.where(F.col("user_id").isNotNull() & F.col("amount").isNotNull()) \
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("purchases"),
                                F.sum("amount").cast("double").alias("revenue"))
    feats = v.join(c, "user_id", "full").join(s, "user_id", "full")
    cols = ["views", "urls", "adds", "removes", "purchases", "revenue"]
    return feats.fillna(0, subset=cols).select(
        "user_id", *[F.col(c).cast("double").alias(c) for c in cols])


FEATURES = ["views", "urls", "adds", "removes", "purchases", "revenue"]


def segment_users(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means segments of users on log-scaled, standardised features."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    logged = features.select(
        "user_id", *FEATURES,
        *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"__l_{c}") for c in FEATURES])
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=[f"__l_{c}" for c in FEATURES], outputCol="__raw"),
        StandardScaler(inputCol="__raw", outputCol="__x", withMean=True, withStd=True),
        KMeans(featuresCol="__x", predictionCol="segment", k=k, seed=seed, maxIter=50),
    ])
    model = pipe.fit(logged)
    return model.transform(logged).select(
        "user_id", F.col("segment").cast("int"), *FEATURES)


# Least spread of log10 amounts: a payer's payments differ by an eighth or so anyway,
# and rounding in the sums is far below it.
MIN_SPREAD = 0.05


def payment_anomalies(valid: DataFrame, min_history: int = 3, threshold: float = 3.5
                      ) -> DataFrame:
    """Score each validated payment against the payer's *other* payments.

    score = |log10(amount) - mean| / std over the payer's other payments
    (leave-one-out from per-payer sums, so no payment vouches for itself).
    Payers with fewer than ``min_history`` other payments are compared with
    all payments instead. Per-payer sums are a hash aggregate, so a very
    active payer costs one row, not one task.
    """
    x = F.log10(F.col("amount").cast("double"))
    rows = valid.where(F.col("amount") > 0).withColumn("__x", x)
    per = rows.groupBy("id").agg(F.count(F.lit(1)).alias("__n"), F.sum("__x").alias("__s"),
                                 F.sum(F.col("__x") * F.col("__x")).alias("__q"))
    glob = rows.agg(F.avg("__x").alias("m"), F.stddev_pop("__x").alias("sd")).first()
    gm = glob["m"] if glob["m"] is not None else 0.0
    gsd = glob["sd"] if glob["sd"] else 1.0
    j = rows.join(per, "id", "left")
    n_other = F.col("__n") - 1
    mean_o = F.try_divide(F.col("__s") - F.col("__x"), n_other)
    var_o = F.try_divide(F.col("__q") - F.col("__x") * F.col("__x"), n_other) - mean_o * mean_o
    sd_o = F.sqrt(F.greatest(var_o, F.lit(0.0)))
    own = F.coalesce(n_other >= min_history, F.lit(False))
    mean = F.when(own, mean_o).otherwise(F.lit(gm))
    sd = F.greatest(F.when(own, sd_o).otherwise(F.lit(gsd)), F.lit(MIN_SPREAD))
    score = F.abs(F.col("__x") - mean) / sd
    return j.select("seq", "id", "payee", "amount",
                    F.col("__n").alias("payer_payments"),
                    own.alias("payer_baseline"), score.alias("score"),
                    (score > threshold).alias("is_anomaly"))


