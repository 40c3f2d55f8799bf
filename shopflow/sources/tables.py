"""Stored tables, read with the fixed schemas of :mod:`shopflow.schemas`.

A table ``name`` lives at ``<tables_dir>/<name>.parquet`` (a file or a
folder of part files). Reading with a fixed schema keeps column types stable
whatever the writer did, and lets Catalyst prune columns and push filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one stored table.

    Calendar days and hours in this package are UTC, so the session time zone
    is pinned to UTC here as well as in :func:`shopflow.session.build_session`.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def table_rows(spark: SparkSession, tables_dir: str, name: str) -> int:
    """Row count of a stored table (answered from Parquet footers). Used as
    an upper bound on the rows of any query over the table."""
    return read_table(spark, tables_dir, name).count()


def intermediate_table(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet into a fresh folder under the shared
    checkpoint root and return a reader of it.

    Used where several passes over an expensive intermediate result would
    otherwise recompute it (and its shuffles) each time; the written table
    also cuts lineage, so a lost executor does not send the job back to the
    raw input.
    """
    from shopflow.session import new_run_dir
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
