"""Payment queries: the validation job and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import payments as pay
from shopflow.sources.tables import read_table

_BL = "('666', '123', '234')"
_PASS = f"""(COALESCE(user_id NOT IN {_BL}, TRUE) AND COALESCE(payee NOT IN {_BL}, TRUE)
             AND amount IS NOT NULL AND amount > 0)"""


def payment_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments with a positive amount and no blacklisted party, as
    ``(seq, id, payee, amount)``."""
    payments = read_table(spark, tables_dir, "payments")
    return pay.validate(payments).select("seq", "id", "payee", "amount")


PAYMENT_VALIDATION_JOB_SQL = f"""
SELECT seq, user_id AS id, payee, amount FROM payments WHERE {_PASS}
"""


def payment_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every refused payment with the first rule it breaks."""
    payments = read_table(spark, tables_dir, "payments")
    return payments.select("seq", "user_id", "payee", "amount",
                           pay.rejection_reason().alias("reason")) \
        .where(F.col("reason").isNotNull())


PAYMENT_REJECTIONS_SQL = f"""
SELECT seq, user_id, payee, amount,
  CASE WHEN user_id IN {_BL} THEN 'blacklisted_payer'
       WHEN payee IN {_BL} THEN 'blacklisted_payee'
       WHEN amount IS NULL THEN 'null_amount'
       ELSE 'not_positive' END AS reason
FROM payments WHERE NOT {_PASS}
"""


def payee_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated payments received per payee and UTC day: count and exact sum."""
    valid = pay.validate(read_table(spark, tables_dir, "payments"))
    return valid.groupBy(F.to_date("received_at").alias("day"), "payee").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(38,18)").alias("total"))


PAYEE_DAILY_TOTALS_SQL = f"""
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, payee,
       count(*) AS payments, CAST(sum(amount) AS DECIMAL(38,18)) AS total
FROM payments WHERE {_PASS} GROUP BY 1, 2
"""


def payment_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival batch: rows, passed, failed and the value passed."""
    payments = read_table(spark, tables_dir, "payments")
    ok = pay.passes()
    return payments.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(ok, 1)).alias("passed"),
        F.coalesce(F.sum(F.when(ok, F.col("amount"))),
                   F.lit(0)).cast("decimal(38,18)").alias("passed_amount")) \
        .select("batch_id", "rows", "passed",
                (F.col("rows") - F.col("passed")).alias("failed"), "passed_amount")


PAYMENT_BATCH_SUMMARY_SQL = f"""
SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE {_PASS}) AS passed,
       count(*) - count(*) FILTER (WHERE {_PASS}) AS failed,
       CAST(COALESCE(sum(amount) FILTER (WHERE {_PASS}), 0) AS DECIMAL(38,18)) AS passed_amount
FROM payments GROUP BY batch_id
"""


def blacklist_hits_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and blacklisted id: payments it blocked as payer and as payee."""
    payments = read_table(spark, tables_dir, "payments")
    sides = F.explode(F.array(
        F.struct(F.col("user_id").alias("blocked_id"), F.lit(1).alias("payer"),
                 F.lit(0).alias("payee")),
        F.struct(F.col("payee").alias("blocked_id"), F.lit(0).alias("payer"),
                 F.lit(1).alias("payee"))))
    hits = payments.where(pay.listed("user_id") | pay.listed("payee")) \
        .select(F.to_date("received_at").alias("day"), sides.alias("s")) \
        .select("day", "s.*").where(pay.listed("blocked_id"))
    return hits.groupBy("day", "blocked_id").agg(
        F.sum("payer").cast("long").alias("as_payer"),
        F.sum("payee").cast("long").alias("as_payee"))


BLACKLIST_HITS_DAILY_SQL = f"""
WITH p AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, user_id, payee FROM payments),
h AS (SELECT day, user_id AS blocked_id, 1 AS payer, 0 AS payee FROM p WHERE user_id IN {_BL}
      UNION ALL
      SELECT day, payee, 0, 1 FROM p WHERE payee IN {_BL})
SELECT day, blocked_id, CAST(sum(payer) AS BIGINT) AS as_payer,
       CAST(sum(payee) AS BIGINT) AS as_payee
FROM h GROUP BY 1, 2
"""


def approx_payers_daily(spark: SparkSession, tables_dir: str,
                        relative_sd: float = 0.02) -> DataFrame:
    """Per UTC day: exact count of validated payments and an estimate
    (HyperLogLog++) of distinct payers, never above the count."""
    valid = pay.validate(read_table(spark, tables_dir, "payments"))
    daily = valid.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.approx_count_distinct("id", relative_sd).alias("payers"))
    return daily.select("day", "payments",
                        F.least("payers", "payments").cast("long").alias("payers"))


def payment_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users grouped into networks linked by validated payments: each user's
    component (smallest id in code point order) and the component's size."""
    from shopflow.operators.graph import connected_components
    valid = pay.validate(read_table(spark, tables_dir, "payments")).where(
        F.col("id").isNotNull() & F.col("payee").isNotNull())
    comps = connected_components(valid.select(F.col("id").alias("a"), F.col("payee").alias("b")))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("user_id"), "component", "size")
