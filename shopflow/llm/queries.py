"""Named queries over the stored tables, each ``fn(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import (alignment, bpe, decontaminate, language_model, line_dedup, quality,
                          secrets, token_files, warc, whitening)
from shopflow.llm.near_copies import near_copy_groups
from shopflow.llm.neighbours import nearest_neighbours
from shopflow.session import new_run_dir
from shopflow.sources.tables import table_path

QUALITY_METADATA = ["n_chars"]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _fold(key: str, folds: int) -> Column:
    return F.crc32(F.col(key).cast("string")) % folds


def byte_bpe_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return bpe.encode_texts(_table(spark, tables_dir, "documents"), ranks, decoded=True).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def boilerplate_free_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the boilerplate lines of their source."""
    return line_dedup.drop_boilerplate(_table(spark, tables_dir, "documents"),
                                       dropped="dropped_lines")


def quality_model(spark: SparkSession, tables_dir: str) -> quality.Machine:
    """Learned from labelled documents outside the held-out third."""
    labels = _table(spark, tables_dir, "labels").where(_fold("doc_id", 3) != 1)
    return quality.train_quality(_table(spark, tables_dir, "documents"), labels, "quality",
                                 metadata=QUALITY_METADATA)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, with the third that the model never saw marked."""
    scores = quality.score_quality(_table(spark, tables_dir, "documents"),
                                   quality_model(spark, tables_dir), metadata=QUALITY_METADATA)
    return scores.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as files of token sequences and list what they hold."""
    files = token_files.write_token_files(
        _table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json").decode(),
        new_run_dir(spark, "token_files"), end_id=1)
    return token_files.read_token_files(files).withColumnRenamed("key", "doc_id")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list their captures."""
    files = warc.write_archives(_table(spark, tables_dir, "pages"), new_run_dir(spark, "warc"))
    return warc.assemble_captures(warc.read_records(files)).select(
        F.col("metadata.page_id").cast("long").alias("page_id"), "response.payload_bytes",
        F.col("response.digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.col("metadata.refers_to").cast("long").alias("refers_to"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all documents; a seventh of them is not learned from."""
    scores = language_model.score_texts(_table(spark, tables_dir, "documents"),
                                        "crc32(cast(doc_id as string)) % 7 <> 2")
    return scores.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of shingles and group of near copies."""
    return near_copy_groups(_table(spark, tables_dir, "documents"))


def test_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items as question and answer: the last sentence is the answer."""
    last = F.regexp_extract("text", r"(?s)^.*[.!?]\s+([^.!?]*[.!?]*\s*)$", 1)
    return _table(spark, tables_dir, "benchmark").select(
        "item_id", F.expr("text").substr(F.lit(1), F.length("text") - F.length(last))
        .alias("question"), F.nullif(last, F.lit("")).alias("answer"))


def leaked_test_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return decontaminate.find_test_items(_table(spark, tables_dir, "documents"),
                                         test_items(spark, tables_dir))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one, by inner product."""
    return nearest_neighbours(_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut all documents, and how usual the links
    between their tokens are."""
    aligned = alignment.align_texts(
        _table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json").decode(),
        tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups")) \
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                "groups_sha256")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings in their 32 strongest components, scaled to variance 1."""
    vectors = _table(spark, tables_dir, "embeddings")
    model = whitening.fit_whitening(vectors)
    return whitening.whiten(vectors, model).select(
        "vec_id", "component", F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
        "explained", F.lit(whitening.identity_error(vectors, model)).alias("identity_error"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: numbers by kind, and where they stand."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    known = F.filter("spans", lambda s: s["kind"] != secrets.RANDOM)
    return secrets.find_secrets(_table(spark, tables_dir, "documents")).select(
        "doc_id", *[of_kind(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
