"""Every query that has SQL beside it must return the same rows as that SQL
run by DuckDB over the same tables (sf0.01)."""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import assert_same, duck

MODULES = ["pageviews", "payments", "carts", "sales", "sessions", "addresses", "text",
           "ingest", "customers"]


def _pairs():
    for mod_name in MODULES:
        mod = importlib.import_module(f"shopflow.plans.{mod_name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    yield pytest.param(fn, getattr(mod, attr), id=attr[:-4].lower())


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize("fn,sql", list(_pairs()))
def test_query_matches_sql(spark, sf_dir, con, fn, sql):
    assert_same(fn(spark, sf_dir), con, sql)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("fn,sql", list(_pairs()))
def test_query_matches_sql_on_odd_rows(spark, odd_dir, odd_con, fn, sql):
    assert_same(fn(spark, odd_dir), odd_con, sql)
