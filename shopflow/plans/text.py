"""Text queries: word counts and frequent phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import text as tx
from shopflow.sources.tables import read_table


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every space-split word over all documents."""
    return tx.word_counts(read_table(spark, tables_dir, "documents"), "text")


WORD_COUNT_SQL = """
WITH t AS (SELECT text, rtrim(text, ' ') AS r FROM documents WHERE text IS NOT NULL),
w AS (SELECT unnest(string_split(r, ' ')) AS word FROM t
      WHERE NOT (length(text) > 0 AND length(r) = 0))
SELECT word, count(*) AS count FROM w GROUP BY word
"""


def batch_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-split word counts of user-event texts, per arrival batch."""
    return tx.word_counts(read_table(spark, tables_dir, "user_events"), "data", ["batch_id"])


BATCH_WORD_COUNT_SQL = """
WITH t AS (SELECT batch_id, data, rtrim(data, ' ') AS r FROM user_events WHERE data IS NOT NULL),
w AS (SELECT batch_id, unnest(string_split(r, ' ')) AS word FROM t
      WHERE NOT (length(data) > 0 AND length(r) = 0))
SELECT batch_id, word, count(*) AS count FROM w GROUP BY 1, 2
"""


def top_phrases(spark: SparkSession, tables_dir: str, n: int = 2, k: int = 20) -> DataFrame:
    """The ``k`` most frequent ``n``-word phrases across all documents."""
    return tx.top_phrases(read_table(spark, tables_dir, "documents"), "text", n, k, "phrase")


_TOKENS = """
tok AS (SELECT doc_id, list_filter(regexp_split_to_array(text, '[ \\t\\n\\x0B\\f\\r]+'),
                                   lambda x: x <> '') AS t
        FROM documents WHERE text IS NOT NULL)
"""

TOP_PHRASES_SQL = "WITH " + _TOKENS + """
, p AS (SELECT t[i] || ' ' || t[i + 1] AS phrase
        FROM tok, LATERAL (SELECT unnest(range(1, len(t))) AS i)),
c AS (SELECT phrase, count(*) AS count FROM p GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, phrase) AS INTEGER) AS rank, phrase, count
FROM c ORDER BY count DESC, phrase LIMIT 20
"""


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent whitespace-separated words across all documents."""
    return tx.top_phrases(read_table(spark, tables_dir, "documents"), "text", 1, k, "word")


TOP_WORDS_SQL = "WITH " + _TOKENS + """
, c AS (SELECT unnest(t) AS word FROM tok),
d AS (SELECT word, count(*) AS count FROM c GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM d ORDER BY count DESC, word LIMIT 20
"""


def windowed_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-split word counts of user-event texts in each second of arrival."""
    return tx.windowed_word_counts(read_table(spark, tables_dir, "user_events"), "data",
                                   "received_at")


WINDOWED_WORD_COUNT_SQL = """
WITH t AS (SELECT date_trunc('second', received_at) AS s, data, rtrim(data, ' ') AS r
           FROM user_events WHERE data IS NOT NULL),
w AS (SELECT s, unnest(string_split(r, ' ')) AS word FROM t
      WHERE NOT (length(data) > 0 AND length(r) = 0))
SELECT s AS window_start, s + INTERVAL 1 SECOND AS window_end, word, count(*) AS count
FROM w GROUP BY ALL
"""
