"""Word and phrase counts over text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.text import (ngram_parts, ngram_text, space_split_tokens,
                                     whitespace_tokens)

# Text whose phrases one task counts at a time.
PIECE_BYTES = 8 << 20


def word_counts(df: DataFrame, text_col: str, scope: list[str] | None = None) -> DataFrame:
    """Occurrences of every space-split word, per ``scope`` columns if given.

    The count is a hash aggregate with map-side combining, so very common
    words (and empty tokens) are summed locally before the shuffle.
    """
    scope = scope or []
    words = df.select(*scope, F.explode(space_split_tokens(F.col(text_col))).alias("word"))
    return words.groupBy(*scope, "word").agg(F.count(F.lit(1)).alias("count"))


def windowed_word_counts(df: DataFrame, text_col: str, time_col: str,
                         length: str = "1 second") -> DataFrame:
    """Space-split word counts per tumbling window of ``time_col``; on a
    stream, put a watermark on ``time_col`` first so windows can close."""
    words = df.select(F.window(time_col, length).alias("w"),
                      F.explode(space_split_tokens(F.col(text_col))).alias("word"))
    return words.groupBy("w", "word").agg(F.count(F.lit(1)).alias("count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "word", "count")


def _phrase_counts(texts: DataFrame, n: int, label: str) -> DataFrame:
    """Occurrences of every phrase in the column ``__text``.

    Nearly all phrases may differ, so a task's memory follows the text it counts. Texts
    are dealt in pieces of a fixed size, whatever the size of the files or the session's
    number of partitions. A phrase leaves a piece as one row, however common it is.
    """
    size = texts.agg(F.sum(F.octet_length("__text"))).first()[0] or 0
    pieces = max(texts.sparkSession.sparkContext.defaultParallelism, size // PIECE_BYTES)
    piece = F.pmod(F.monotonically_increasing_id(), F.lit(pieces)).cast("int")
    dealt = texts.withColumn("__piece", piece).repartitionById(pieces, "__piece")
    # Tokens become a column of their own first, so the shifted views read
    # the array instead of re-tokenising the text for each of them.
    toks = dealt.select("__piece", whitespace_tokens(F.col("__text")).alias("__toks"))
    if n == 1:
        phrases = toks.select("__piece", F.explode("__toks").alias(label))
    else:
        parts = toks.select("__piece", F.explode(ngram_parts(F.col("__toks"), n)).alias("__g"))
        phrases = parts.select("__piece", ngram_text(F.col("__g"), n).alias(label))
    found = phrases.groupBy("__piece", label).agg(F.count(F.lit(1)).alias("__n"))
    return found.repartition(pieces, label).groupBy(label).agg(F.sum("__n").alias("count"))


def top_phrases(df: DataFrame, text_col: str, n: int = 2, k: int = 20,
                label: str = "phrase") -> DataFrame:
    """The ``k`` most frequent ``n``-token phrases (whitespace tokens), ranked
    by count descending, ties by phrase in code point order."""
    counts = _phrase_counts(df.select(F.col(text_col).alias("__text")), n, label)
    top = counts.orderBy(F.col("count").desc(), F.col(label).asc()).limit(k)
    return rank_rows(top, [F.col("count").desc(), F.col(label).asc()]) \
        .select("rank", label, "count")


def rank_rows(df: DataFrame, order: list[Column]) -> DataFrame:
    """Number the rows of a small, already limited result 1..n in ``order``."""
    from pyspark.sql import Window
    w = Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int"))
