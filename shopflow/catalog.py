"""Names of the table queries, for the command line."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_MODULES = ["pageviews", "payments", "carts", "sales", "sessions", "addresses", "text",
            "ingest", "customers", "learn"]


def table_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public ``fn(spark, tables_dir)`` of :mod:`shopflow.plans`."""
    found = {}
    for name in _MODULES:
        mod = importlib.import_module(f"shopflow.plans.{name}")
        for fname, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not fname.startswith("_") \
                    and params[:2] == ["spark", "tables_dir"] \
                    and all(p.default is not inspect.Parameter.empty
                            for p in list(inspect.signature(fn).parameters.values())[2:]):
                found[fname] = fn
    return dict(sorted(found.items()))
