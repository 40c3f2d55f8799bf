"""Plain text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """All lines of the text files under one or more paths, as the column ``line``.

    A line ends at a line feed, a carriage return, or the two in that order. Large
    files are split over tasks.
    """
    return spark.read.text(list(paths)).withColumnRenamed("value", "line")
