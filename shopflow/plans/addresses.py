"""Address queries: keyed latest address, validity periods, stream join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import addresses as ad
from shopflow.sources.tables import read_table


def latest_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current address: the latest change by arrival wins."""
    return ad.latest_per_user(read_table(spark, tables_dir, "address_updates")).select(
        "user_id", "street", "seq", "received_at")


LATEST_ADDRESS_SQL = """
SELECT user_id, street, seq, received_at FROM address_updates WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1
"""


def address_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's addresses as validity periods closed by the next change."""
    return ad.validity_periods(read_table(spark, tables_dir, "address_updates"))


ADDRESS_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT seq, user_id, street, received_at FROM address_updates
           WHERE user_id IS NOT NULL)
SELECT user_id, seq, street, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY user_id ORDER BY seq) AS valid_to,
       lead(received_at) OVER (PARTITION BY user_id ORDER BY seq) IS NULL AS is_current
FROM d
"""


def stream_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address changes paired with payments of the same user on the same day."""
    return ad.same_day_pairs(read_table(spark, tables_dir, "address_updates"),
                             read_table(spark, tables_dir, "payments"))


STREAM_JOIN_SQL = """
SELECT CAST(a.received_at AT TIME ZONE 'UTC' AS DATE) AS day, a.user_id, a.seq AS address_seq,
       a.street, p.seq AS payment_seq, p.amount
FROM address_updates a JOIN payments p
  ON a.user_id = p.user_id
 AND CAST(a.received_at AT TIME ZONE 'UTC' AS DATE) = CAST(p.received_at AT TIME ZONE 'UTC' AS DATE)
"""
