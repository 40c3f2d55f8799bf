"""The command line lists and runs table queries."""

from __future__ import annotations

import uuid

from shopflow.__main__ import main
from shopflow.catalog import table_queries
from shopflow.session import checkpoint_root


def test_catalog_lists_the_table_queries():
    names = table_queries()
    assert {"page_view_filter_job", "top_seller_job", "word_count", "message_rejects"} <= set(names)


def test_run_writes_parquet(spark, sf_dir, capsys):
    assert main(["list"]) == 0
    assert "top_seller_job" in capsys.readouterr().out
    out = f"{checkpoint_root(spark)}/cli/{uuid.uuid4().hex}"
    assert main(["run", "payment_validation_job", "--tables", sf_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_stream_command_publishes_messages(spark):
    import datetime as dt
    from decimal import Decimal

    from shopflow import schemas
    root = f"{checkpoint_root(spark)}/cli/{uuid.uuid4().hex}"
    t0 = dt.datetime(2026, 3, 2)
    rows = [(1, 0, "1", "2", Decimal("5"), t0), (2, 0, "666", "2", Decimal("5"), t0)]
    spark.createDataFrame(rows, schemas.PAYMENTS).write.parquet(f"{root}/landing/b0")
    assert main(["stream", "payment_validation", "--landing", f"{root}/landing",
                 "--out", f"{root}/out", "--checkpoint", f"{root}/ck", "--recursive"]) == 0
    got = spark.read.schema("key string, value string").json(f"{root}/out").collect()
    assert [r.key for r in got] == ["1"]
