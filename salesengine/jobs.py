"""Jobs over a folder of Parquet tables.

Each job takes a SparkSession and the folder holding ``transactions.parquet``,
``transaction_posts.parquet``, ``export_lines.parquet`` and
``report_requests.parquet``, runs one operator or report with its default
parameters and returns the result DataFrame. Jobs that also write (ledger
appends, quarantines, report tables) write below ``salesengine.output.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesengine.functions.calendar import calendar_columns
from salesengine.operators import (
    anomalies,
    baskets,
    churn,
    cube,
    customers,
    demand,
    forecast,
    journeys,
    metrics,
    pricing,
    products,
    recommendations,
    retention,
    segments,
    stock,
    timeseries,
)
from salesengine.operators import filters as flt
from salesengine.operators import validation
from salesengine.plans import refresh, reports
from salesengine.plans import requests as request_plans
from salesengine.session import dataset_dir, fresh_dir, save
from salesengine.sources import csv_export, ledger, posts, sinks, unified
from salesengine.streaming import incremental


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.load_sales(spark, table_path(data_dir, "transactions"))


# Ledger ---------------------------------------------------------------------


def prepare_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales(spark, data_dir)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    s = sales(spark, data_dir)
    return s.select("txn_id", "date", *[c.alias(n) for n, c in calendar_columns("date").items()])


def filter_date_range(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    return flt.filter_date_range(sales(spark, data_dir), start_date, end_date)


def filter_lookback(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    return flt.filter_lookback(sales(spark, data_dir), days)


def filter_product(spark: SparkSession, data_dir: str, product_id: str = "SKU-000001") -> DataFrame:
    return flt.filter_product(sales(spark, data_dir), product_id)


# Metrics --------------------------------------------------------------------


def key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.key_metrics(sales(spark, data_dir))


def revenue_growth_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.revenue_growth_30d(sales(spark, data_dir))


def metrics_report(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    return metrics.metrics_report(sales(spark, data_dir), start_date, end_date)


# Customers ------------------------------------------------------------------


def rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm(sales(spark, data_dir))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_history(sales(spark, data_dir))


def customer_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_clv(sales(spark, data_dir))


def clv_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.clv_tiers(customers.customer_clv(sales(spark, data_dir))).select(
        "customer_id", "predicted_clv", "clv_segment"
    )


def approx_clv_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.approx_clv_tiers(customers.customer_clv(sales(spark, data_dir))).select(
        "customer_id", "predicted_clv", "clv_segment"
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_lifetime_value(sales(spark, data_dir))


def scale_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.scale_rfm(customers.rfm(sales(spark, data_dir)))


# Products -------------------------------------------------------------------


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_stats(sales(spark, data_dir))


def product_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_ratios(sales(spark, data_dir))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_summary(products.product_ratios(sales(spark, data_dir)))


def approx_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_summary(products.product_ratios(sales(spark, data_dir)), exact=False)


def top_revenue_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_revenue_products(products.product_ratios(sales(spark, data_dir)))


def top_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_selling_products(products.product_ratios(sales(spark, data_dir)))


def fastest_moving_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.fastest_moving_products(products.product_ratios(sales(spark, data_dir)))


def top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_performers(products.product_stats(sales(spark, data_dir)))


# Time series ----------------------------------------------------------------


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.daily_revenue(sales(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.moving_averages(timeseries.daily_revenue(sales(spark, data_dir)))


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.daily_features(sales(spark, data_dir))


def approx_unique_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.approx_unique_customers_daily(sales(spark, data_dir))


def weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.weekday_pattern(sales(spark, data_dir))


def monthly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.monthly_pattern(sales(spark, data_dir))


def peak_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.peak_periods(sales(spark, data_dir))


def time_series_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.time_series_patterns(sales(spark, data_dir))


# Forecast -------------------------------------------------------------------


def product_forecast(spark: SparkSession, data_dir: str, days_ahead: int = 30) -> DataFrame:
    return forecast.product_forecast(sales(spark, data_dir), days_ahead)


def product_weekly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.product_weekly_pattern(sales(spark, data_dir))


def forecast_report(spark: SparkSession, data_dir: str, days_ahead: int = 30, product_id: str | None = None) -> DataFrame:
    return forecast.forecast_report(sales(spark, data_dir), days_ahead, product_id)


# Segments, anomalies and reports ----------------------------------------------


def cluster_customers(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    s = sales(spark, data_dir)
    return segments.cluster_customers(customers.scale_rfm(customers.rfm(s)), k)


def segment_report(spark: SparkSession, data_dir: str, n_segments: int = 4) -> DataFrame:
    return reports.segment_report(sales(spark, data_dir), n_segments).to_long()


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    days = timeseries.daily_features(sales(spark, data_dir))
    return anomalies.isolation_forest_scores(days).select("date", "anomaly_score")


def anomaly_report(spark: SparkSession, data_dir: str, lookback_days: int = 90, sensitivity: float = 0.05) -> DataFrame:
    return reports.anomaly_report(sales(spark, data_dir), lookback_days, sensitivity)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    path = dataset_dir(spark, data_dir, "product_summary")
    return reports.product_performance(sales(spark, data_dir), 10, summary_path=path)


def insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.insights(sales(spark, data_dir))


def dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dashboard(sales(spark, data_dir))


# Analyses -------------------------------------------------------------------


def cross_sell_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.cross_sell_pairs(sales(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.customer_retention(sales(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.price_elasticity(sales(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return cube.sales_cube(ledger.current_transactions(_ledger(spark, data_dir)))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast; its accuracy per horizon is committed to ``demand_accuracy``."""
    found, _ = save(demand.demand_forecast(sales(spark, data_dir)), "demand-forecast")
    sinks.commit(demand.forecast_accuracy(found), dataset_dir(spark, data_dir, "demand_accuracy"))
    return found.drop("plain_units")


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checked predictions; those from now on are committed to ``churn_scores``."""
    checked, now = churn.churn_prediction(sales(spark, data_dir))
    sinks.commit(now, dataset_dir(spark, data_dir, "churn_scores"))
    return checked


def stock_levels(spark: SparkSession, data_dir: str, lead_days: int = 7, service_percent: float = 95) -> DataFrame:
    return stock.stock_levels(sales(spark, data_dir), lead_days, service_percent)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checked recommendations; those from now on are committed to ``recommendations``."""
    checked, now = recommendations.product_recommendations(sales(spark, data_dir))
    sinks.commit(now, dataset_dir(spark, data_dir, "recommendations"))
    return checked


def customer_journeys(spark: SparkSession, data_dir: str, max_gap: str = journeys.MAX_GAP) -> DataFrame:
    """The journeys; the share with a purchase per day is committed to ``journey_conversion``."""
    found, _ = save(journeys.customer_journeys(spark.read.parquet(table_path(data_dir, "events")), max_gap), "journeys")
    sinks.commit(journeys.conversion_by_day(found), dataset_dir(spark, data_dir, "journey_conversion"))
    return found


# Ingestion and requests -----------------------------------------------------


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "report_requests"))


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.read_ledger(spark, table_path(data_dir, "transactions"))


def read_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_export.read_csv_export(spark.read.parquet(table_path(data_dir, "export_lines")))


def csv_export_import(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = spark.read.parquet(table_path(data_dir, "export_lines"))
    return csv_export.import_csv_exports(
        lines, dataset_dir(spark, data_dir, "export_sales"), dataset_dir(spark, data_dir, "export_quarantine")
    )


def unified_sales_ledger(spark: SparkSession, data_dir: str, export_folder: str | None = None) -> DataFrame:
    """Import the sales of all origins into one ledger and return it; ``export_folder`` may hold more till exports, as files."""
    lines = spark.read.parquet(table_path(data_dir, "export_lines"))
    if export_folder:
        lines = lines.select("file_name", "line_no", "line").unionByName(csv_export.read_export_folder(spark, export_folder))
    table = dataset_dir(spark, data_dir, "unified_ledger")
    messages = spark.read.parquet(table_path(data_dir, "transaction_posts"))
    unified.import_sales(table, dataset_dir(spark, data_dir, "unified_quarantine"), _ledger(spark, data_dir), messages, lines)
    return unified.read_sales(spark, table)


def posted_transaction_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    posts_df = spark.read.parquet(table_path(data_dir, "transaction_posts"))
    return posts.ingest_posts(
        posts_df, dataset_dir(spark, data_dir, "posted_sales"), dataset_dir(spark, data_dir, "posted_quarantine")
    )


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.ingest_quality_report(posts.parse_posts(spark.read.parquet(table_path(data_dir, "transaction_posts"))))


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = _ledger(spark, data_dir)
    validation.quarantine_invalid(lg, dataset_dir(spark, data_dir, "ledger_quarantine"))
    return validation.validate_transactions(lg)


def append_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    current = ledger.current_transactions(_ledger(spark, data_dir))
    kept = ledger.with_transaction_ids(validation.valid_current(current))
    sinks.append_new(kept, dataset_dir(spark, data_dir, "sales_table"), ["transaction_id"], ["year", "month"])
    return kept


def export_metrics_json(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_dir(spark, "key_metrics_json")
    result = metrics.key_metrics(sales(spark, data_dir))
    sinks.export_json(result, path)
    return spark.read.schema(result.schema).json(path)


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.request_validation(_requests(spark, data_dir), sales(spark, data_dir))


def request_forecast_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.request_forecast_batch(_requests(spark, data_dir), sales(spark, data_dir))


def request_metrics_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_plans.request_metrics_batch(_requests(spark, data_dir), sales(spark, data_dir))


# Incremental runs -----------------------------------------------------------


def current_transactions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental.upsert_current(_ledger(spark, data_dir), dataset_dir(spark, data_dir, "current_ledger"))


def incremental_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    root = dataset_dir(spark, data_dir, "customer_history")
    return incremental.incremental_customer_history(_ledger(spark, data_dir), root)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.daily_refresh(_ledger(spark, data_dir), dataset_dir(spark, data_dir, "nightly"))


def segment_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_requests_batch(_requests(spark, data_dir), sales(spark, data_dir))


def anomaly_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.anomaly_requests_batch(_requests(spark, data_dir), sales(spark, data_dir))
