"""Session queries: the session job, open sessions, store state and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import sessions as ss
from shopflow.sources.tables import read_table


def _sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.sessions(read_table(spark, tables_dir, "user_events"),
                       read_table(spark, tables_dir, "session_seeds"))


def user_session_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every closed session: id, number, closing seq and its elements."""
    return ss.closed_sessions(_sessions(spark, tables_dir)).select(
        "id", "session_no", "last_seq", "user_events")


_SESS = """
ev AS (SELECT e.id, e.seq, e.data, e.is_last, s.data AS seed_data, s.is_last AS seed_is_last,
              s.id IS NOT NULL AS has_seed,
              (COALESCE(e.is_last, false) OR COALESCE(s.is_last, false)) AS closes
       FROM user_events e LEFT JOIN session_seeds s ON s.id = e.id),
idx AS (SELECT *, COALESCE(sum(CAST(closes AS BIGINT)) OVER (PARTITION BY id ORDER BY seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS session_idx FROM ev),
g AS (SELECT id, session_idx, bool_or(closes) AS closed, max(seq) AS last_seq,
             min(seq) AS first_seq, count(*) AS n,
             list({'id': id, 'data': data, 'is_last': is_last} ORDER BY seq DESC) AS evs,
             arg_min({'id': id, 'data': data, 'is_last': is_last}, seq) AS oldest,
             any_value(has_seed) AS has_seed, any_value(seed_data) AS seed_data,
             any_value(seed_is_last) AS seed_is_last
      FROM idx GROUP BY 1, 2),
s AS (SELECT *, CASE WHEN has_seed THEN list_append(evs,
                  {'id': id, 'data': seed_data, 'is_last': seed_is_last}) ELSE evs END AS elements
      FROM g)
"""

USER_SESSION_JOB_SQL = "WITH " + _SESS + """
SELECT id, CAST(session_idx + 1 AS INTEGER) AS session_no, last_seq, elements AS user_events
FROM s WHERE closed
"""


def open_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions started but not closed after all input, one per id."""
    return ss.open_sessions(_sessions(spark, tables_dir)).select(
        "id", "first_seq", "user_events")


OPEN_SESSIONS_SQL = "WITH " + _SESS + """
SELECT id, first_seq, elements AS user_events FROM s WHERE NOT closed
"""


def session_store_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final keyed session store after closed sessions overwrite the seeds."""
    seeds = read_table(spark, tables_dir, "session_seeds")
    sess = ss.sessions(read_table(spark, tables_dir, "user_events"), seeds)
    return ss.store_state(sess, seeds)


SESSION_STORE_STATE_SQL = "WITH " + _SESS + """
SELECT id, data, is_last FROM session_seeds
UNION ALL
SELECT id, arg_max(oldest, session_idx).data, arg_max(oldest, session_idx).is_last
FROM s WHERE closed AND NOT has_seed GROUP BY id
"""


def session_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed sessions flattened: one row per element, newest at position 1."""
    closed = ss.closed_sessions(_sessions(spark, tables_dir))
    flat = closed.select("id", "session_no", "has_seed", F.size("user_events").alias("n"),
                         F.posexplode("user_events").alias("pos", "e"))
    return flat.select(
        "id", "session_no", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("e.data").alias("data"), F.col("e.is_last").alias("is_last"),
        (F.col("has_seed") & (F.col("pos") == F.col("n") - 1)).alias("is_seed"))


SESSION_HISTORY_SQL = "WITH " + _SESS + """
, c AS (SELECT id, CAST(session_idx + 1 AS INTEGER) AS session_no, has_seed, elements FROM s WHERE closed)
SELECT id, session_no, CAST(p AS INTEGER) AS position, elements[p].data AS data,
       elements[p].is_last AS is_last, has_seed AND p = len(elements) AS is_seed
FROM c, LATERAL (SELECT unnest(range(1, len(elements) + 1)) AS p)
"""


def session_stats_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id: events, closed sessions, mean closed-session size, open or not."""
    sess = _sessions(spark, tables_dir)
    size = F.col("n_events") + F.col("has_seed").cast("long")
    return sess.groupBy("id").agg(
        F.sum("n_events").cast("long").alias("events"),
        F.count(F.when(F.col("closed"), 1)).alias("closed_sessions"),
        F.avg(F.when(F.col("closed"), size)).cast("double").alias("mean_size"),
        F.max(~F.col("closed")).alias("has_open"))


SESSION_STATS_BY_USER_SQL = "WITH " + _SESS + """
SELECT id, CAST(sum(n) AS BIGINT) AS events, count(*) FILTER (WHERE closed) AS closed_sessions,
       avg(n + CAST(has_seed AS BIGINT)) FILTER (WHERE closed) AS mean_size,
       bool_or(NOT closed) AS has_open
FROM s GROUP BY id
"""
