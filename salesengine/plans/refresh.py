"""Nightly refresh: merge the newly landed ledger rows, then rebuild every report.

Each report is one commit of its table, so a reader never sees a half-written one, and the previous run's stays until the
new one is complete. A run that comes again, because it stopped or nothing new landed, writes only the reports that
it has not committed yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesengine.operators import customers, forecast, metrics, products, timeseries
from salesengine.plans import reports
from salesengine.session import cut_lineage, save
from salesengine.sources.ledger import prepare_sales
from salesengine.sources.sinks import commit, commits, read_commits
from salesengine.streaming import incremental, state


def daily_refresh(ledger: DataFrame, root: str, seed: int = 42) -> DataFrame:
    """Merge, rebuild, and return (output, rows) for every table written."""
    spark = ledger.sparkSession
    run_id, changes = incremental.merge_new_rows(ledger, root)
    if changes is not None:
        incremental.finish_run(spark, root, run_id)
    sales, _ = save(prepare_sales(state.read_current(spark, root)), "current-sales")
    product_table = cut_lineage(products.product_ratios(sales))
    tables = {
        "metrics_report": lambda: metrics.metrics_report(sales),
        "product_performance": lambda: products.product_performance(product_table),
        "product_summary": lambda: products.product_summary(product_table),
        "time_series_patterns": lambda: timeseries.time_series_patterns(sales),
        "customer_lifetime_value": lambda: customers.customer_lifetime_value(sales),
        "forecast_report": lambda: forecast.forecast_report(sales),
        "segment_report": lambda: reports.segment_report(sales, 4, seed).customers,
        "anomaly_report": lambda: reports.anomaly_report(sales, seed=seed),
    }
    counts = [("current_transactions", sales.count())]
    for name, table in tables.items():
        if f"run-{run_id}" not in commits(spark, f"{root}/reports/{name}"):
            commit(table(), f"{root}/reports/{name}", f"run-{run_id}")
        counts.append((name, read_commits(spark, f"{root}/reports/{name}", [f"run-{run_id}"]).count()))
    return spark.createDataFrame(counts, "output string, rows bigint")


def latest_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The report table of the last run that committed it."""
    table = f"{root}/reports/{name}"
    last = max(commits(spark, table), key=lambda run: int(run.rsplit("-", 1)[1]))
    return read_commits(spark, table, [last])
