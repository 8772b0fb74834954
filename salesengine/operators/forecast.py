"""Run-rate demand forecast per product.

The forecast is a run rate: mean units per day *on days the product sold*,
times the horizon, with a fixed +/-20% band. It ignores trend and zero-sale days
on purpose; it is a stock-planning heuristic, not a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesengine.functions.calendar import day_of_week
from salesengine.functions.columns import ratio, truncate_to_long
from salesengine.sources.ledger import CURRENT_SALES_SQL

MAINTAIN = "Maintain current inventory levels"
PROMOTE = "Consider promotion"


def check_days_ahead(days_ahead: int) -> int:
    if not 7 <= int(days_ahead) <= 90:
        raise ValueError(f"days_ahead must lie in 7..90, got {days_ahead}")
    return int(days_ahead)


def _product_days(sales: DataFrame) -> DataFrame:
    """Units per (product, day) for dated rows of known products."""
    return (
        sales.where(F.col("product_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("product_id", "date")
        .agg(F.sum("quantity").alias("q_sum"), F.count("quantity").alias("q_count"))
    )


def run_rate_columns(daily_avg: str, days_ahead) -> list:
    """Prediction, band and recommendation from a daily average; ``days_ahead``
    may be a number or a column."""
    horizon = F.lit(days_ahead) if isinstance(days_ahead, int) else days_ahead
    base = F.col(daily_avg) * horizon
    return [
        truncate_to_long(base).alias("predicted_units"),
        truncate_to_long(base * 0.8).alias("lower"),
        truncate_to_long(base * 1.2).alias("upper"),
        F.when(F.col(daily_avg) > 5, MAINTAIN).otherwise(PROMOTE).alias("recommendation"),
    ]


def product_daily_average(sales: DataFrame) -> DataFrame:
    """Mean units per selling day per product."""
    return _product_days(sales).groupBy("product_id").agg(
        F.avg(F.coalesce(F.col("q_sum"), F.lit(0))).alias("daily_avg")
    )


def product_forecast(sales: DataFrame, days_ahead: int = 30) -> DataFrame:
    """Units over the next ``days_ahead`` days at the product's run rate."""
    days_ahead = check_days_ahead(days_ahead)
    avg = product_daily_average(sales)
    return avg.select("product_id", "daily_avg", *run_rate_columns("daily_avg", days_ahead))


def product_weekly_pattern(sales: DataFrame) -> DataFrame:
    """Mean quantity per sale line for each product and weekday (0 = Monday)."""
    return (
        sales.where(F.col("product_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("product_id", day_of_week("date").alias("day_of_week"))
        .agg(F.avg("quantity").alias("mean_quantity"))
    )


def forecast_report(sales: DataFrame, days_ahead: int = 30, product_id: str | None = None) -> DataFrame:
    """Forecast, band, weekday pattern and recommendation per product.

    Built from one (product, day) aggregate: a second aggregate per (product,
    weekday) and a third per product, so there is no join and the weekday map
    holds at most seven entries.
    """
    days_ahead = check_days_ahead(days_ahead)
    if product_id is not None:
        sales = sales.where(F.col("product_id") == F.lit(product_id))
    per_weekday = (
        _product_days(sales)
        .groupBy("product_id", day_of_week("date").alias("dow"))
        .agg(
            F.sum(F.coalesce(F.col("q_sum"), F.lit(0))).alias("units"),
            F.count(F.lit(1)).alias("days"),
            F.sum("q_sum").alias("q_sum"),
            F.sum("q_count").alias("q_count"),
        )
    )
    per_product = per_weekday.groupBy("product_id").agg(
        ratio(F.sum("units"), F.sum("days")).alias("daily_avg"),
        F.map_from_entries(
            F.sort_array(F.collect_list(F.struct(F.col("dow"), ratio("q_sum", "q_count"))))
        ).alias("weekly_pattern"),
    )
    return per_product.select(
        "product_id",
        F.lit(f"{days_ahead} days").alias("forecast_period"),
        *run_rate_columns("daily_avg", days_ahead)[:3],
        "weekly_pattern",
        run_rate_columns("daily_avg", days_ahead)[3],
    )


# DuckDB statements of the same results, over a ``transactions`` view.
PRODUCT_FORECAST_SQL = f"""WITH {CURRENT_SALES_SQL},
d AS (SELECT product_id, date, coalesce(sum(quantity), 0) AS q FROM current_sales
      WHERE product_id IS NOT NULL AND date IS NOT NULL GROUP BY product_id, date),
a AS (SELECT product_id, avg(q) AS daily_avg FROM d GROUP BY product_id)
SELECT product_id, daily_avg, trunc(daily_avg * 30)::BIGINT AS predicted_units,
       trunc(daily_avg * 30 * 0.8)::BIGINT AS lower, trunc(daily_avg * 30 * 1.2)::BIGINT AS upper,
       CASE WHEN daily_avg > 5 THEN '{MAINTAIN}' ELSE '{PROMOTE}' END AS recommendation
FROM a"""

PRODUCT_WEEKLY_PATTERN_SQL = f"""WITH {CURRENT_SALES_SQL}
SELECT product_id, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, avg(quantity) AS mean_quantity
FROM current_sales WHERE product_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2"""
