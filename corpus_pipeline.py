"""From raw documents to token ids: each stage works on what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import bpe, decontaminate, line_dedup, near_copies, quality, queries
from shopflow.sources.tables import intermediate_table, table_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labels, accepts."""
    return quality.keep_good(docs, queries.quality_model(spark, sf_dir),
                             metadata=queries.QUALITY_METADATA)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the lines that many pages of their source share."""
    cleaned = line_dedup.drop_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.one_of_each_group(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_test_items(docs, queries.test_items(spark, sf_dir))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's ids in the byte-level vocabulary."""
    return bpe.encode_texts(docs, queries.tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [("quality", good_documents), ("lines", without_boilerplate),
          ("near_copies", without_near_copies), ("test_items", without_test_items),
          ("tokens", tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = intermediate_table(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
