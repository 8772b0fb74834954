"""Whole report jobs: they follow the ledger's files within a session, and their sections agree with each other."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salesengine import jobs


@pytest.fixture
def growing(spark, sf_small, tmp_path):
    """A folder whose ledger holds a tenth of the sales, and a function that lands the rest as more files."""
    sales = spark.read.parquet(os.path.join(sf_small, "transactions.parquet"))
    early = F.pmod(F.xxhash64("txn_id"), F.lit(10)) == 0
    path = str(tmp_path / "transactions.parquet")
    sales.where(early).write.parquet(path)
    return str(tmp_path), lambda: sales.where(~early).write.mode("append").parquet(path)


def test_reports_see_sales_that_land_later(spark, sf_small, growing):
    folder, land = growing

    def counts(data: str) -> dict:
        return {
            "dashboard": jobs.dashboard(spark, data).first()["metrics"]["total_transactions"],
            "metrics": jobs.key_metrics(spark, data).first()["total_transactions"],
            "lifetime": jobs.customer_lifetime_value(spark, data).count(),
            "products": int(jobs.product_summary(spark, data).where("measure = 'units'").first()["count"]),
            "days": jobs.anomaly_scores(spark, data).count(),
            "clustered": jobs.cluster_customers(spark, data).count(),
        }

    before = counts(folder)
    land()
    after, want = counts(folder), counts(sf_small)
    assert after == want and all(before[name] < want[name] for name in want)


def test_dashboard_agrees_with_the_single_reports(spark, sf_small):
    board = jobs.dashboard(spark, sf_small).first()
    metrics = jobs.metrics_report(spark, sf_small).first()
    assert {k: v for k, v in board["metrics"].asDict().items() if k != "report_time"} == pytest.approx(
        {k: v for k, v in metrics.asDict().items() if k != "report_time"}
    )
    top = jobs.top_revenue_products(spark, sf_small).orderBy("rank").limit(5).collect()
    assert [p["product_id"] for p in board["top_products"]] == [r["product_id"] for r in top]
    segments = jobs.segment_report(spark, sf_small)
    counted = {r["segment_name"]: r["customers"] for r in segments.where("section = 'distribution'").collect()}
    assert board["customer_segments"] == counted
    messages = [(r["rank"], r["message"]) for r in jobs.insights(spark, sf_small).orderBy("rank").collect()]
    assert [i["message"] for i in board["insights"]] == [m for _, m in messages]
    days = [a["date"] for a in board["recent_anomalies"]]
    assert days == sorted(days) and len(days) <= 5


def test_segment_report_covers_every_customer_once(spark, sf_small):
    report = jobs.segment_report(spark, sf_small).collect()
    people = [r for r in report if r["section"] == "customers"]
    want = {r["customer_id"]: r["predicted_clv"] for r in jobs.customer_clv(spark, sf_small).collect()}
    assert len(people) == len({r["customer_id"] for r in people}) and {r["customer_id"] for r in people} <= set(want)
    assert all(r["clv_prediction"] == pytest.approx(want[r["customer_id"]]) for r in people if r["clv_prediction"] is not None)
    counted = {r["segment_name"]: r["customers"] for r in report if r["section"] == "distribution"}
    names = [r["segment_name"] for r in people]
    assert counted == {name: names.count(name) for name in set(names)}
