"""Ingest queries: decode the raw envelope per topic, quarantine failures,
and monitor the envelope itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import ingest as ig
from shopflow.operators import monitor as mon
from shopflow.sources.tables import read_table


def _envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_messages")


def page_view_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed page views with UTC event times from the ``page_views`` topic."""
    return ig.ingest(_envelope(spark, tables_dir), "page_views")[0]


def cart_event_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed cart events from the ``cart_event`` topic."""
    return ig.ingest(_envelope(spark, tables_dir), "cart_event")[0]


def payment_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed payments with exact decimal amounts from the ``payment`` topic."""
    return ig.ingest(_envelope(spark, tables_dir), "payment")[0]


def transaction_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sales from the ``transactions`` topic."""
    return ig.ingest(_envelope(spark, tables_dir), "transactions")[0]


def user_event_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed session events from the ``user_event`` topic."""
    return ig.ingest(_envelope(spark, tables_dir), "user_event")[0]


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the five JSON topics that fails decoding, with the reason."""
    return ig.all_rejects(_envelope(spark, tables_dir))


def fleet_sensor_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fleet sensor readings from pipe-separated lines."""
    dec = ig.decode_sensor_lines(_envelope(spark, tables_dir))
    return dec.where(F.col("reject_reason").isNull()).select(
        "partition", "offset", *ig.SENSOR_COLUMNS).distinct()


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once, with the number of deliveries."""
    return mon.redeliveries(_envelope(spark, tables_dir))


def batch_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per ten-minute slice, idle slices as zero."""
    return mon.records_per_slice(_envelope(spark, tables_dir))


def stream_monitor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and offset range per ten-minute slice and topic partition."""
    return mon.offset_ranges(_envelope(spark, tables_dir))


# ------------------------------------------------------------------ SQL
# DuckDB statements of the same decoding rules, written against its JSON
# functions. ``{m}`` is the topic's messages; each field adds checks.

_ONE_OBJECT = "(json_valid(value) AND json_type(j) = 'OBJECT')"


def _guarded(topic: str) -> str:
    """The topic's messages with ``j``: the value when it is valid JSON, else null."""
    return (f"(SELECT *, CASE WHEN json_valid(value) THEN value END AS j "
            f"FROM raw_messages WHERE topic = '{topic}')")


def _present(name: str) -> str:
    return (f"(json_extract(j, '$.\"{name}\"') IS NOT NULL AND "
            f"json_type(j, '$.\"{name}\"') <> 'NULL')")


def _num_text(name: str) -> str:
    return (f"CASE WHEN json_type(j, '$.\"{name}\"') = 'VARCHAR' THEN "
            f"CASE WHEN regexp_full_match(json_extract_string(j, '$.\"{name}\"'), "
            f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN json_extract_string(j, '$.\"{name}\"') END "
            f"WHEN json_type(j, '$.\"{name}\"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN "
            f"regexp_extract(value, '\"{name}\"\\s*:\\s*(-?[0-9][0-9.eE+-]*)', 1) END")


def _fits(text: str, p: int, s: int) -> str:
    parts = "'^[+-]?([0-9]*)(?:\\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$'"
    ip = f"length(ltrim(regexp_extract({text}, {parts}, 1), '0'))"
    fp = f"length(rtrim(regexp_extract({text}, {parts}, 2), '0'))"
    ex = f"COALESCE(TRY_CAST(NULLIF(regexp_extract({text}, {parts}, 3), '') AS INTEGER), 0)"
    return (f"(regexp_matches({text}, {parts}) AND {ip} + {ex} <= {p - s} "
            f"AND {fp} - {ex} <= {s})")


def _typed(name: str, kind: str, p: int = 38, s: int = 18) -> tuple[str, str]:
    """(value expression, ok expression) of one field."""
    path = f"'$.\"{name}\"'"
    if kind == "string":
        return (f"json_extract_string(j, {path})",
                f"json_type(j, {path}) = 'VARCHAR'")
    if kind == "int64":
        v = f"TRY_CAST(json_extract_string(j, {path}) AS BIGINT)"
        return v, f"(json_type(j, {path}) IN ('BIGINT', 'UBIGINT') AND {v} IS NOT NULL)"
    if kind == "boolean":
        return (f"CAST(json_extract_string(j, {path}) AS BOOLEAN)",
                f"json_type(j, {path}) = 'BOOLEAN'")
    if kind == "instant":
        t = f"json_extract_string(j, {path})"
        v = (f"TRY_CAST(regexp_replace({t}, '\\[[^\\[\\]]+\\]$', '') AS TIMESTAMPTZ)")
        iso = ("'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?"
               "(Z|[+-][0-9]{2}:[0-9]{2})(\\[[^\\[\\]]+\\])?'")
        return v, (f"(json_type(j, {path}) = 'VARCHAR' AND regexp_full_match({t}, {iso}) "
                   f"AND {v} IS NOT NULL)")
    text = _num_text(name)
    v = f"TRY_CAST({text} AS DECIMAL({p},{s}))"
    return v, f"({text} IS NOT NULL AND {_fits(text, p, s)} AND {v} IS NOT NULL)"


def _reason(fields: list[tuple]) -> str:
    present = " AND ".join(_present(f[0]) for f in fields)
    ok = " AND ".join(_typed(*f)[1] for f in fields)
    return (f"CASE WHEN NOT {_ONE_OBJECT} THEN 'malformed' WHEN NOT ({present}) THEN 'missing' "
            f"WHEN NOT ({ok}) THEN 'type' END")


def _ingest_sql(topic: str, fields: list[tuple], columns: list[str]) -> str:
    values = ", ".join(f"{_typed(*f)[0]} AS {c}" for f, c in zip(fields, columns))
    return (f"SELECT DISTINCT partition, \"offset\", {values}, timestamp AS received_at "
            f"FROM {_guarded(topic)} WHERE ({_reason(fields)}) IS NULL")


_SPECS = {
    "page_views": ([("pageViewId", "int64"), ("userId", "string"), ("url", "string"),
                    ("eventTime", "instant")],
                   ["page_view_id", "user_id", "url", "event_time"]),
    "cart_event": ([("userId", "string"), ("action", "string")], ["user_id", "action"]),
    "payment": ([("userId", "string"), ("to", "string"), ("amount", "decimal", 38, 18)],
                ["user_id", "payee", "amount"]),
    "transactions": ([("userId", "string"), ("itemId", "string"),
                      ("amount", "decimal", 18, 2)], ["user_id", "item_id", "amount"]),
    "user_event": ([("id", "int64"), ("data", "string"), ("isLast", "boolean")],
                   ["id", "data", "is_last"]),
}

PAGE_VIEW_INGEST_SQL = _ingest_sql("page_views", *_SPECS["page_views"])
CART_EVENT_INGEST_SQL = _ingest_sql("cart_event", *_SPECS["cart_event"])
PAYMENT_INGEST_SQL = _ingest_sql("payment", *_SPECS["payment"])
TRANSACTION_INGEST_SQL = _ingest_sql("transactions", *_SPECS["transactions"])
USER_EVENT_INGEST_SQL = _ingest_sql("user_event", *_SPECS["user_event"])

MESSAGE_REJECTS_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    f"SELECT topic, partition, \"offset\", {_reason(fields)} AS reason, value "
    f"FROM {_guarded(topic)}" for topic, (fields, _) in _SPECS.items()
) + ") WHERE reason IS NOT NULL"

FLEET_SENSOR_DECODE_SQL = """
WITH p AS (SELECT partition, "offset", string_split(value, '|') AS f FROM raw_messages
           WHERE topic = 'fleet_eu_raw'),
t AS (SELECT partition, "offset",
        CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}')
             THEN TRY_CAST(f[1] || '+00:00' AS TIMESTAMPTZ) END AS reading_time,
        f[2] AS truck, f[3] AS driver, f[4] AS event_type,
        CASE WHEN regexp_full_match(f[5], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(f[5] AS DOUBLE) END AS latitude,
        CASE WHEN regexp_full_match(f[6], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(f[6] AS DOUBLE) END AS longitude,
        CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END AS speed
      FROM p WHERE len(f) = 7)
SELECT DISTINCT * FROM t WHERE reading_time IS NOT NULL AND latitude IS NOT NULL
  AND longitude IS NOT NULL AND speed IS NOT NULL
"""

REDELIVERED_MESSAGES_SQL = """
SELECT topic, partition, "offset", count(*) AS deliveries FROM raw_messages
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

BATCH_RECORD_COUNTS_SQL = """
WITH c AS (SELECT CAST(floor(epoch(timestamp) / 600) AS BIGINT) AS s, count(*) AS records
           FROM raw_messages GROUP BY 1),
r AS (SELECT unnest(range(min(s), max(s) + 1)) AS s FROM c)
SELECT to_timestamp(r.s * 600) AS window_start, COALESCE(c.records, 0) AS records
FROM r LEFT JOIN c USING (s)
"""

STREAM_MONITOR_JOB_SQL = """
SELECT to_timestamp(floor(epoch(timestamp) / 600) * 600) AS window_start, topic, partition,
       count(*) AS records, min("offset") AS from_offset, max("offset") + 1 AS until_offset
FROM raw_messages GROUP BY 1, 2, 3
"""


def topic_delivery_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: distinct messages, deliveries and messages delivered more
    than once -- how much duplicate traffic the ingest jobs absorb."""
    per_msg = _envelope(spark, tables_dir).groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"))
    return per_msg.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("n").cast("long").alias("deliveries"),
        F.count(F.when(F.col("n") > 1, 1)).alias("redelivered"))


TOPIC_DELIVERY_STATS_SQL = """
WITH m AS (SELECT topic, partition, "offset", count(*) AS n FROM raw_messages GROUP BY 1, 2, 3)
SELECT topic, count(*) AS messages, CAST(sum(n) AS BIGINT) AS deliveries,
       count(*) FILTER (WHERE n > 1) AS redelivered
FROM m GROUP BY topic
"""
