"""Page-view queries: the filter job and the reports built on its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.operators import pageviews as pv
from shopflow.operators.ordered import ROWS_PER_TASK
from shopflow.session import setting
from shopflow.sources.tables import intermediate_table, read_table, table_rows

# ---------------------------------------------------------------- the job


def clean_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the page-view filter job keeps, with ``views_counter`` attached.

    The first-delivery and filter steps are written once as
    an intermediate table: the running counter reads them three times (hot
    URLs, the scan inside buckets, the bucket totals), and re-reading a
    written table is much cheaper than repeating the first-delivery shuffle.
    """
    views = read_table(spark, tables_dir, "page_views")
    kept = intermediate_table(pv.drop_bots(pv.first_delivery(views)), "clean_page_views")
    return pv.running_url_count(kept)


def page_view_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page view once, no crawler or incomplete views, tagged with its
    URL's running view count, shaped as the Avro export record."""
    return pv.export_record(clean_page_views(spark, tables_dir))


# Shared by the SQL below: first delivery per id in arrival order O.
_FIRST_SQL = """
o AS (SELECT *, COALESCE(CAST(floor(epoch_us(event_time) / 1000) AS BIGINT), -9223372036854775807) AS ms FROM page_views),
first AS (SELECT * FROM o QUALIFY row_number() OVER (
            PARTITION BY page_view_id ORDER BY batch_id, ms, seq) = 1),
kept AS (SELECT * FROM first WHERE url IS NOT NULL AND user_id IS NOT NULL
         AND event_time IS NOT NULL AND NOT contains(url, 'bot')),
clean AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY batch_id, ms, seq)
          AS views_counter FROM kept)
"""

PAGE_VIEW_FILTER_JOB_SQL = "WITH " + _FIRST_SQL + """
SELECT CAST(page_view_id AS INTEGER) AS page_view_id, user_id, url,
       CAST(floor(epoch(event_time)) AS DOUBLE) AS event_timestamp,
       CAST(views_counter AS INTEGER) AS views_counter
FROM clean
"""

# ---------------------------------------------------------------- ordering


def dedup_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First delivery of every page view id; nothing else is filtered."""
    return pv.first_delivery(read_table(spark, tables_dir, "page_views"))


DEDUP_FIRST_SQL = "WITH " + _FIRST_SQL + """
SELECT seq, batch_id, page_view_id, user_id, url, event_time, received_at FROM first
"""


def drop_out_of_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, views strictly later than every earlier-arriving view."""
    views = read_table(spark, tables_dir, "page_views")
    return pv.in_order_views(views).select(
        "seq", "page_view_id", "user_id", "url", "event_time")


IN_ORDER_SQL = """
in_order AS (
  SELECT * FROM (
    SELECT *, max(event_time) OVER (PARTITION BY user_id ORDER BY seq
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
    FROM page_views WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
  WHERE prev_max IS NULL OR event_time > prev_max)
"""

DROP_OUT_OF_ORDER_SQL = "WITH " + IN_ORDER_SQL + """
SELECT seq, page_view_id, user_id, url, event_time FROM in_order
"""


def out_of_order_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: views, views the ordering rule keeps, and views it drops."""
    views = read_table(spark, tables_dir, "page_views") \
        .where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    totals = views.groupBy("user_id").agg(F.count(F.lit(1)).alias("views"))
    kept = pv.in_order_views(views) \
        .groupBy("user_id").agg(
        F.count(F.lit(1)).alias("kept"))
    return totals.join(kept, "user_id", "left").select(
        "user_id", "views", F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
        (F.col("views") - F.coalesce("kept", F.lit(0))).cast("long").alias("dropped"))


OUT_OF_ORDER_BY_USER_SQL = "WITH " + IN_ORDER_SQL + """
, totals AS (SELECT user_id, count(*) AS views FROM page_views
             WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1),
kept AS (SELECT user_id, count(*) AS kept FROM in_order GROUP BY 1)
SELECT t.user_id, t.views, COALESCE(k.kept, 0) AS kept,
       t.views - COALESCE(k.kept, 0) AS dropped
FROM totals t LEFT JOIN kept k USING (user_id)
"""


def event_time_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of each view within its arrival batch by event time (ms), then seq."""
    views = read_table(spark, tables_dir, "page_views")
    return pv.batch_positions(views).select(
        "batch_id", F.col("position").cast("long"), "seq", "page_view_id", "event_time")


EVENT_TIME_SORT_SQL = """
SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY
         COALESCE(CAST(floor(epoch_us(event_time) / 1000) AS BIGINT), -9223372036854775807), seq) AS position,
       seq, page_view_id, event_time
FROM page_views
"""

# ---------------------------------------------------------------- reports


def url_view_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean unique views and distinct users per URL."""
    clean = pv.drop_bots(pv.first_delivery(read_table(spark, tables_dir, "page_views")))
    return clean.groupBy("url").agg(F.count(F.lit(1)).alias("views"),
                                    F.countDistinct("user_id").alias("users"))


URL_VIEW_TOTALS_SQL = "WITH " + _FIRST_SQL + """
SELECT url, count(*) AS views, count(DISTINCT user_id) AS users FROM kept GROUP BY url
"""


def page_view_quality_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival batch: rows, and how many were duplicates, incomplete,
    crawler views or exported."""
    views = read_table(spark, tables_dir, "page_views")
    rows = views.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    first = pv.first_delivery(views)
    complete = pv.is_complete()
    flags = first.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("kept"),
        F.count(F.when(~complete, 1)).alias("incomplete"),
        F.count(F.when(complete & pv.is_bot(), 1)).alias("bots"),
        F.count(F.when(complete & ~pv.is_bot(), 1)).alias("exported"))
    z = F.lit(0).cast("long")
    return rows.join(flags, "batch_id", "left").select(
        "batch_id", "rows",
        (F.col("rows") - F.coalesce("kept", z)).alias("duplicates"),
        F.coalesce("incomplete", z).alias("incomplete"),
        F.coalesce("bots", z).alias("bots"),
        F.coalesce("exported", z).alias("exported"))


PAGE_VIEW_QUALITY_BY_BATCH_SQL = "WITH " + _FIRST_SQL + """
, r AS (SELECT batch_id, count(*) AS rows FROM page_views GROUP BY 1),
f AS (SELECT batch_id, count(*) AS kept,
        count(*) FILTER (WHERE url IS NULL OR user_id IS NULL OR event_time IS NULL) AS incomplete,
        count(*) FILTER (WHERE url IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL
                         AND contains(url, 'bot')) AS bots,
        count(*) FILTER (WHERE url IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL
                         AND NOT contains(url, 'bot')) AS exported
      FROM first GROUP BY 1)
SELECT r.batch_id, r.rows, r.rows - COALESCE(f.kept, 0) AS duplicates,
       COALESCE(f.incomplete, 0) AS incomplete, COALESCE(f.bots, 0) AS bots,
       COALESCE(f.exported, 0) AS exported
FROM r LEFT JOIN f USING (batch_id)
"""


def _clean_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filter job's rows without the counter (reports do not need it)."""
    return pv.drop_bots(pv.first_delivery(read_table(spark, tables_dir, "page_views")))


def _partitions(spark: SparkSession, tables_dir: str) -> str:
    """As many shuffle partitions as the stored page views need, at least the session's."""
    return str(max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                   table_rows(spark, tables_dir, "page_views") // ROWS_PER_TASK))


def hourly_url_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean unique views and distinct users per URL and event-time hour."""
    clean = _clean_unique(spark, tables_dir)
    return clean.groupBy(F.window("event_time", "1 hour").start.alias("hour_start"), "url") \
        .agg(F.count(F.lit(1)).alias("views"), F.countDistinct("user_id").alias("users"))


HOURLY_URL_VIEWS_SQL = "WITH " + _FIRST_SQL + """
SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour_start, url,
       count(*) AS views, count(DISTINCT user_id) AS users
FROM kept GROUP BY 1, 2
"""


def top_urls_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed URLs of each UTC day."""
    clean = _clean_unique(spark, tables_dir)
    daily = clean.groupBy(F.to_date("event_time").alias("day"), "url") \
        .agg(F.count(F.lit(1)).alias("views"))
    w = Window.partitionBy("day").orderBy(F.col("views").desc(), F.col("url").asc())
    return daily.withColumn("rank", F.row_number().over(w).cast("int")) \
        .where(F.col("rank") <= k).select("day", "rank", "url", "views")


TOP_URLS_DAILY_SQL = "WITH " + _FIRST_SQL + """
, d AS (SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, url, count(*) AS views
        FROM kept GROUP BY 1, 2)
SELECT day, CAST(rank AS INTEGER) AS rank, url, views FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY views DESC, url) AS rank FROM d)
WHERE rank <= 10
"""


def user_daily_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and UTC day: clean unique views and distinct URLs."""
    clean = _clean_unique(spark, tables_dir)
    return clean.groupBy(F.to_date("event_time").alias("day"), "user_id") \
        .agg(F.count(F.lit(1)).alias("views"), F.countDistinct("url").alias("urls"))


USER_DAILY_VIEWS_SQL = "WITH " + _FIRST_SQL + """
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, user_id,
       count(*) AS views, count(DISTINCT url) AS urls
FROM kept GROUP BY 1, 2
"""


def daily_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: distinct visitors and clean unique views."""
    clean = _clean_unique(spark, tables_dir)
    return clean.groupBy(F.to_date("event_time").alias("day")) \
        .agg(F.countDistinct("user_id").alias("visitors"),
             F.count(F.lit(1)).alias("views"))


DAILY_UNIQUE_VISITORS_SQL = "WITH " + _FIRST_SQL + """
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT user_id) AS visitors, count(*) AS views
FROM kept GROUP BY 1
"""


# ---------------------------------------------------------------- approximate


def approx_url_visitors_daily(spark: SparkSession, tables_dir: str,
                              relative_sd: float = 0.02) -> DataFrame:
    """Per URL and UTC day: exact clean views and a HyperLogLog++ estimate of
    distinct visitors, kept within ``[1, views]``."""
    clean = _clean_unique(spark, tables_dir)
    daily = clean.groupBy(F.to_date("event_time").alias("day"), "url").agg(
        F.count(F.lit(1)).alias("views"),
        F.approx_count_distinct("user_id", relative_sd).alias("est"))
    return daily.select("day", "url", "views",
                        F.least(F.greatest("est", F.lit(1)), "views").cast("long")
                        .alias("visitors"))


def approx_top_urls(spark: SparkSession, tables_dir: str, min_share: float = 0.01
                    ) -> DataFrame:
    """URLs holding at least ``min_share`` of all clean unique views.

    Counts come from a hash aggregate with map-side combining, so the hot
    home page is summed locally before the shuffle; only the total view
    count (one number) is brought to the driver to set the cut-off.
    """
    clean = _clean_unique(spark, tables_dir).select("url")
    counts = clean.groupBy("url").agg(F.count(F.lit(1)).alias("views"))
    total = counts.agg(F.sum("views")).first()[0] or 0
    return counts.where(F.col("views") >= F.lit(min_share * total))


def approx_lateness_quantiles(spark: SparkSession, tables_dir: str,
                              accuracy: int = 10_000) -> DataFrame:
    """Per arrival hour: rows and approximate 50/90/99th percentiles of how
    late views arrive (seconds; negative under clock skew)."""
    views = read_table(spark, tables_dir, "page_views").where(F.col("event_time").isNotNull())
    late = views.select(
        F.window("received_at", "1 hour").start.alias("hour_start"),
        ((F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1e6))
        .cast("double").alias("lateness"))
    q = F.percentile_approx("lateness", [0.5, 0.9, 0.99], accuracy)
    return late.groupBy("hour_start").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")) \
        .select("hour_start", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))


# ---------------------------------------------------------------- graph


def url_transitions(clean: DataFrame) -> DataFrame:
    """Weighted moves ``(src, dst, w)`` between consecutive clean views of a
    user (in order ``O``) whose URLs differ."""
    moves = pv.previous_url(clean).where(
        F.col("prev_url").isNotNull() & (F.col("prev_url") != F.col("url")))
    return moves.groupBy(F.col("prev_url").alias("src"), F.col("url").alias("dst")) \
        .agg(F.count(F.lit(1)).cast("double").alias("w"))


def url_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often users move from one URL to a different one between
    consecutive clean page views: the weighted graph behind the URL rank.

    The clean views are written once as an intermediate table, as the
    previous-URL scan reads them in several passes."""
    with setting(spark, "spark.sql.shuffle.partitions", _partitions(spark, tables_dir)):
        clean = intermediate_table(_clean_unique(spark, tables_dir), "clean_page_views")
    moves = url_transitions(clean)
    return moves.select(F.col("src").alias("from_url"), F.col("dst").alias("to_url"),
                        F.col("w").cast("long").alias("moves"))


URL_MOVES_SQL = "WITH " + _FIRST_SQL + """
, seqd AS (SELECT user_id, url, lag(url) OVER (PARTITION BY user_id ORDER BY batch_id, ms, seq)
                  AS prev FROM kept)
SELECT prev AS from_url, url AS to_url, count(*) AS moves FROM seqd
WHERE prev IS NOT NULL AND prev <> url GROUP BY 1, 2
"""


def url_transition_rank(spark: SparkSession, tables_dir: str, damping: float = 0.85,
                        tol: float = 1e-10) -> DataFrame:
    """Stationary importance (PageRank) of URLs in the graph of users' moves.

    Tasks sort views by id and moves by URL, so the number of partitions follows the
    number of views; Spark merges partitions that turn out small."""
    from shopflow.operators.graph import stationary_rank
    with setting(spark, "spark.sql.shuffle.partitions", _partitions(spark, tables_dir)):
        clean = intermediate_table(_clean_unique(spark, tables_dir), "clean_page_views")
        nodes = clean.select(F.col("url").alias("node")).distinct()
        ranks = stationary_rank(nodes, url_transitions(clean),
                                damping=damping, tol=tol)
    return ranks.select(F.col("node").alias("url"), "rank")


# ---------------------------------------------------------------- export


def export_page_views(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Run the filter job over the stored page views and write the export
    records as Avro (five non-null fields) into ``out_dir``."""
    from shopflow.schemas import PAGE_VIEW_EXPORT_AVRO
    from shopflow.sources.avro import write_avro
    write_avro(page_view_filter_job(spark, tables_dir), out_dir, PAGE_VIEW_EXPORT_AVRO)
    return out_dir


def page_view_export_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the page-view export into a fresh run folder under the checkpoint
    root and read it back with the five-field reader schema."""
    from shopflow.schemas import PAGE_VIEW_EXPORT_AVRO
    from shopflow.session import new_run_dir
    from shopflow.sources.avro import read_avro
    out = export_page_views(spark, tables_dir, new_run_dir(spark, "page_view_export"))
    return read_avro(spark, out, PAGE_VIEW_EXPORT_AVRO)


PAGE_VIEW_EXPORT_SCAN_SQL = PAGE_VIEW_FILTER_JOB_SQL


# ---------------------------------------------------------------- traffic mix


def crawler_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of event time: complete first deliveries, how many came
    from crawlers, and the crawler share -- how much traffic the bot filter
    removes."""
    first = pv.first_delivery(read_table(spark, tables_dir, "page_views")).where(pv.is_complete())
    daily = first.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("views"), F.count(F.when(pv.is_bot(), 1)).alias("crawler_views"))
    return daily.withColumn("crawler_share", F.col("crawler_views") / F.col("views"))


CRAWLER_SHARE_DAILY_SQL = "WITH " + _FIRST_SQL + """
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS views,
       count(*) FILTER (WHERE contains(url, 'bot')) AS crawler_views,
       count(*) FILTER (WHERE contains(url, 'bot')) / count(*) AS crawler_share
FROM first WHERE url IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1
"""


def daily_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: users who browsed (clean views, by event time), users who
    added to a cart and users who bought (by arrival time), and the share of
    browsers who bought."""
    views = _clean_unique(spark, tables_dir).select(
        F.to_date("event_time").alias("day"), "user_id", F.lit(1).alias("b"),
        F.lit(0).alias("c"), F.lit(0).alias("p"))
    adds = read_table(spark, tables_dir, "cart_events").where(
        (F.col("action") == "add") & F.col("user_id").isNotNull()).select(
        F.to_date("received_at").alias("day"), "user_id", F.lit(0).alias("b"),
        F.lit(1).alias("c"), F.lit(0).alias("p"))
    buys = read_table(spark, tables_dir, "transactions").where(
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
        & (F.col("amount") > 0)).select(
        F.to_date("received_at").alias("day"), "user_id", F.lit(0).alias("b"),
        F.lit(0).alias("c"), F.lit(1).alias("p"))
    per_user = views.unionByName(adds).unionByName(buys).groupBy("day", "user_id").agg(
        F.max("b").alias("b"), F.max("c").alias("c"), F.max("p").alias("p"))
    daily = per_user.groupBy("day").agg(
        F.sum("b").cast("long").alias("browsers"), F.sum("c").cast("long").alias("cart_users"),
        F.sum("p").cast("long").alias("buyers"),
        F.count(F.when((F.col("b") == 1) & (F.col("p") == 1), 1)).alias("browsing_buyers"))
    return daily.withColumn("conversion", F.try_divide(F.col("browsing_buyers"),
                                                       F.col("browsers")))


DAILY_CONVERSION_SQL = "WITH " + _FIRST_SQL + """
, u AS (
  SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, user_id, 1 AS b, 0 AS c, 0 AS p FROM kept
  UNION ALL
  SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE), user_id, 0, 1, 0 FROM cart_events
  WHERE action = 'add' AND user_id IS NOT NULL
  UNION ALL
  SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE), user_id, 0, 0, 1 FROM transactions
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND amount > 0),
pu AS (SELECT day, user_id, max(b) AS b, max(c) AS c, max(p) AS p FROM u GROUP BY 1, 2),
d AS (SELECT day, CAST(sum(b) AS BIGINT) AS browsers, CAST(sum(c) AS BIGINT) AS cart_users,
             CAST(sum(p) AS BIGINT) AS buyers,
             count(*) FILTER (WHERE b = 1 AND p = 1) AS browsing_buyers FROM pu GROUP BY 1)
SELECT *, CASE WHEN browsers > 0 THEN browsing_buyers / browsers END AS conversion FROM d
"""
