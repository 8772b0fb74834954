"""Headline KPIs and 30-day revenue growth.

Both are single global aggregates: partial sums per task, one small exchange,
one final row. Distinct counts are exact; Spark first de-duplicates (key, id)
pairs across the cluster, so no single task sees all ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesengine.functions.columns import ratio, sum_or_zero
from salesengine.operators.filters import _date, filter_date_range, latest_date
from salesengine.sources.ledger import CURRENT_SALES_SQL

KEY_METRIC_COLUMNS = (
    "total_revenue",
    "total_transactions",
    "average_order_value",
    "unique_customers",
    "unique_products",
    "revenue_per_customer",
)


def _key_metric_aggs() -> list[Column]:
    return [
        sum_or_zero("total_amount").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products"),
    ]


def _key_metric_columns() -> list[Column]:
    return [
        F.col("total_revenue"),
        F.col("total_transactions"),
        ratio("total_revenue", "total_transactions").alias("average_order_value"),
        F.col("unique_customers"),
        F.col("unique_products"),
        ratio("total_revenue", "unique_customers").alias("revenue_per_customer"),
    ]


def key_metrics(sales: DataFrame) -> DataFrame:
    """Revenue, transactions, mean order value, distinct customers and products,
    revenue per customer. A zero denominator gives NULL."""
    return sales.agg(*_key_metric_aggs()).select(*_key_metric_columns())


def _growth_aggs(anchor: Column, with_rows: bool = True) -> list[Column]:
    d, amt = F.col("date"), F.col("total_amount")
    current = d > F.date_sub(anchor, 30)
    previous = (d > F.date_sub(anchor, 60)) & (d <= F.date_sub(anchor, 30))
    aggs = [
        sum_or_zero(F.when(current, amt)).alias("current_revenue"),
        sum_or_zero(F.when(previous, amt)).alias("previous_revenue"),
    ]
    return aggs + [F.count(F.lit(1)).alias("_rows")] if with_rows else aggs


def _growth_column(rows: str = "_rows") -> Column:
    cur, prev = F.col("current_revenue"), F.col("previous_revenue")
    return F.when((F.col(rows) > 30) & (prev != 0), F.lit(100.0) * (cur - prev) / prev)


def revenue_growth_30d(sales: DataFrame, as_of=None) -> DataFrame:
    """Revenue of ``date > as_of - 30`` against ``as_of - 60 < date <= as_of - 30``.

    ``as_of`` defaults to the latest sale date. Growth is NULL with 30 rows or
    fewer, or when the previous window's revenue is 0.
    """
    anchor = _date(as_of) if as_of is not None else latest_date(sales)
    return sales.agg(*_growth_aggs(anchor)).select(
        anchor.cast("date").alias("as_of"),
        "current_revenue",
        "previous_revenue",
        _growth_column().alias("revenue_growth_30d"),
    )


def metrics_report(sales: DataFrame, start_date=None, end_date=None, with_time: bool = True) -> DataFrame:
    """Key metrics and growth over an optional inclusive date range.

    Growth is anchored on the latest date the range keeps. All figures come out
    of one aggregate pass over the kept rows.
    """
    kept = filter_date_range(sales, start_date, end_date)
    anchor = latest_date(kept)
    aggs = _key_metric_aggs() + _growth_aggs(anchor, with_rows=False)
    out = kept.agg(*aggs).select(
        *_key_metric_columns(), _growth_column("total_transactions").alias("revenue_growth_30d")
    )
    if with_time:
        out = out.withColumn("report_time", F.current_timestamp())
    return out


# DuckDB statements of the same results, over a ``transactions`` view.
KEY_METRICS_SQL = f"""WITH {CURRENT_SALES_SQL}
SELECT coalesce(sum(total_amount), 0)::DOUBLE AS total_revenue,
       count(*)::BIGINT AS total_transactions,
       coalesce(sum(total_amount), 0) / nullif(count(*), 0) AS average_order_value,
       count(DISTINCT customer_id)::BIGINT AS unique_customers,
       count(DISTINCT product_id)::BIGINT AS unique_products,
       coalesce(sum(total_amount), 0) / nullif(count(DISTINCT customer_id), 0) AS revenue_per_customer
FROM current_sales"""

REVENUE_GROWTH_30D_SQL = f"""WITH {CURRENT_SALES_SQL},
anchor AS (SELECT max(date) AS as_of FROM current_sales),
w AS (
  SELECT any_value(a.as_of) AS as_of, count(*) AS n,
         coalesce(sum(total_amount) FILTER (WHERE date > a.as_of - 30), 0)::DOUBLE AS cur,
         coalesce(sum(total_amount) FILTER (WHERE date > a.as_of - 60 AND date <= a.as_of - 30), 0)::DOUBLE AS prev
  FROM current_sales, anchor a)
SELECT as_of, cur AS current_revenue, prev AS previous_revenue,
       CASE WHEN n > 30 AND prev <> 0 THEN 100 * (cur - prev) / prev END AS revenue_growth_30d
FROM w"""

METRICS_REPORT_SQL = f"""WITH {CURRENT_SALES_SQL},
anchor AS (SELECT max(date) AS as_of FROM current_sales),
w AS (
  SELECT coalesce(sum(total_amount), 0)::DOUBLE AS total_revenue, count(*)::BIGINT AS n,
         count(DISTINCT customer_id)::BIGINT AS uc, count(DISTINCT product_id)::BIGINT AS up,
         coalesce(sum(total_amount) FILTER (WHERE date > a.as_of - 30), 0)::DOUBLE AS cur,
         coalesce(sum(total_amount) FILTER (WHERE date > a.as_of - 60 AND date <= a.as_of - 30), 0)::DOUBLE AS prev
  FROM current_sales, anchor a)
SELECT total_revenue, n AS total_transactions, total_revenue / nullif(n, 0) AS average_order_value,
       uc AS unique_customers, up AS unique_products, total_revenue / nullif(uc, 0) AS revenue_per_customer,
       CASE WHEN n > 30 AND prev <> 0 THEN 100 * (cur - prev) / prev END AS revenue_growth_30d
FROM w"""
