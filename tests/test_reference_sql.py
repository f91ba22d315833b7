"""Each query that has reference SQL returns the same rows as DuckDB running it.

Queries and their SQL are found by name: a module-level ``<NAME>_SQL`` string
next to a function ``<name>(spark, base)``.
"""

from __future__ import annotations

import importlib
import os

import pytest

from oracle import assert_same, duck

MODULES = (
    "ledgerloom.plans.revenue", "ledgerloom.plans.orders", "ledgerloom.plans.accounts",
    "ledgerloom.plans.catalog", "ledgerloom.plans.changes", "ledgerloom.plans.warehouse",
    "ledgerloom.plans.mart", "ledgerloom.plans.months", "ledgerloom.plans.upkeep",
    "ledgerloom.plans.lookups", "ledgerloom.plans.campaigns", "ledgerloom.plans.streams", "ledgerloom.sources.tables",
)


def _pairs():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for attr in dir(mod):
            if attr.endswith("_SQL"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn) and fn.__module__ == mod.__name__:
                    out.append(pytest.param(fn, getattr(mod, attr), id=attr[:-4].lower()))
    return out


@pytest.fixture(scope="module")
def con(sf):
    return duck(sf)


@pytest.mark.parametrize("query,sql", _pairs())
def test_matches_reference_sql(spark, sf, con, query, sql):
    assert_same(query(spark, sf), con, sql, rel=1e-6)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("query,sql", _pairs())
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_con, query, sql):
    assert_same(query(spark, odd_dir), odd_con, sql, rel=1e-6)
