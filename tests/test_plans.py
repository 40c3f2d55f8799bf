"""Table forms run entirely in the JVM: no Python UDF and no cartesian
product anywhere in their physical plans."""

from __future__ import annotations

import importlib
import inspect

import pytest

MODULES = ["pageviews", "payments", "carts", "sales", "sessions", "addresses", "text",
           "ingest"]
# Iterative jobs execute while planning; they are checked by their own tests.
EAGER = {"url_transition_rank", "payment_components", "page_view_export_scan",
         "approx_top_urls", "export_page_views"}
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"]


def _queries():
    for mod_name in MODULES:
        mod = importlib.import_module(f"shopflow.plans.{mod_name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") \
                    and params[:2] == ["spark", "tables_dir"] and name not in EAGER:
                yield pytest.param(fn, id=name)


@pytest.mark.parametrize("fn", list(_queries()))
def test_plan_stays_in_the_jvm(spark, sf_dir, fn):
    plan = fn(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, op
