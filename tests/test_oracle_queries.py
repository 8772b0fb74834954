"""Queries against their DuckDB statements over the shared small tables."""

from __future__ import annotations

import os

import pytest

from salesengine import jobs
from salesengine.operators import customers, filters, forecast, metrics
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_metrics_report_matches_duckdb(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(jobs.metrics_report(spark, data_dir).drop("report_time"), duck(data_dir), metrics.METRICS_REPORT_SQL)


def test_daily_customer_estimates_are_close(spark, sf_mid):
    exact = {r["date"]: r["customer_id_nunique"] for r in jobs.daily_features(spark, sf_mid).collect()}
    estimates = {r["date"]: r["customers_estimate"] for r in jobs.approx_unique_customers_daily(spark, sf_mid).collect()}
    assert exact.keys() == estimates.keys()
    assert all(abs(estimates[d] - n) <= max(2, 0.05 * n) for d, n in exact.items())
