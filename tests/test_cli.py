"""The command-line runner resolves jobs by module path and writes their result."""

from __future__ import annotations

import pytest

from ledgerloom.__main__ import main, resolve
from ledgerloom.plans import revenue
from ledgerloom.session import new_run_dir


def test_resolve_names_a_job_by_module_and_function():
    assert resolve("plans.revenue:monthly_revenue_by_region") is revenue.monthly_revenue_by_region
    with pytest.raises(ValueError):
        resolve("plans.revenue")
    with pytest.raises(ValueError):
        resolve("plans.revenue:no_such_job")


def test_main_writes_the_result(spark, tiny):
    out = f"{new_run_dir(spark, 'test-cli')}/report"
    main(["plans.revenue:store_daily_totals", "--base", tiny, "--out", out])
    assert spark.read.parquet(out).count() == revenue.store_daily_totals(spark, tiny).count()
