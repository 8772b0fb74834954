"""Daily series, moving averages and weekday / month patterns.

The per-day table has one row per calendar day with sales, so it stays small
however many transactions there are; the only un-partitioned window in the
library (the moving averages) runs over it and nothing larger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesengine.functions.calendar import day_of_week
from salesengine.functions.columns import sum_or_zero
from salesengine.sources.ledger import CURRENT_SALES_SQL


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per dated day with rows; days without rows are absent."""
    return (
        sales.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(sum_or_zero("total_amount").alias("revenue"))
    )


def moving_averages(daily: DataFrame, windows=(7, 30), value: str = "revenue") -> DataFrame:
    """Trailing means over the last ``n`` daily *rows* (days without sales are
    skipped), NULL until the frame is full."""
    out = daily
    for n in windows:
        w = Window.orderBy("date").rowsBetween(1 - n, 0)
        out = out.withColumn(f"ma_{n}", F.when(F.count(F.lit(1)).over(w) == n, F.avg(value).over(w)))
    return out


def daily_features(sales: DataFrame) -> DataFrame:
    """The seven per-day features of anomaly detection; empty statistics are 0."""
    amt = F.col("total_amount")
    return (
        sales.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            sum_or_zero(amt).alias("total_amount_sum"),
            F.coalesce(F.avg(amt), F.lit(0.0)).alias("total_amount_mean"),
            F.coalesce(F.stddev_samp(amt), F.lit(0.0)).alias("total_amount_std"),
            F.count(amt).alias("total_amount_count"),
            sum_or_zero("quantity").alias("quantity_sum"),
            F.coalesce(F.avg("quantity"), F.lit(0.0)).alias("quantity_mean"),
            F.count_distinct("customer_id").alias("customer_id_nunique"),
        )
    )


def approx_unique_customers_daily(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per day: a fixed-size sketch
    per day instead of a shuffle of every (day, customer) pair."""
    return (
        sales.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.approx_count_distinct("customer_id", rsd).alias("customers_estimate"))
    )


def weekday_pattern(sales: DataFrame) -> DataFrame:
    """Mean sale-line amount per weekday, 0 = Monday."""
    return (
        sales.where(F.col("date").isNotNull())
        .groupBy(day_of_week("date").alias("day_of_week"))
        .agg(F.avg("total_amount").alias("mean_amount"))
    )


def monthly_pattern(sales: DataFrame) -> DataFrame:
    """Mean sale-line amount per calendar month, years pooled."""
    return (
        sales.where(F.col("date").isNotNull())
        .groupBy(F.month("date").cast("int").alias("month"))
        .agg(F.avg("total_amount").alias("mean_amount"))
    )


def _patterns_long(sales: DataFrame) -> DataFrame:
    """Weekday and month means in one pass: (kind, key, value)."""
    dated = sales.where(F.col("date").isNotNull())
    keyed = dated.select(
        F.explode(
            F.array(
                F.struct(F.lit("weekday").alias("kind"), day_of_week("date").alias("key")),
                F.struct(F.lit("month").alias("kind"), F.month("date").cast("int").alias("key")),
            )
        ).alias("k"),
        "total_amount",
    )
    return keyed.groupBy("k.kind", "k.key").agg(F.avg("total_amount").alias("value"))


def _peaks(patterns: DataFrame) -> DataFrame:
    """Argmax per kind over non-null means, ties to the lower key."""
    return (
        patterns.where(F.col("value").isNotNull())
        .groupBy("kind")
        .agg(F.max_by(F.struct("key", "value"), F.struct("value", -F.col("key"))).alias("p"))
        .select("kind", "p.key", "p.value")
    )


def peak_periods(sales: DataFrame) -> DataFrame:
    """The weekday and the month with the highest mean sale-line amount."""
    peaks = _peaks(_patterns_long(sales))
    return peaks.agg(
        F.max(F.when(F.col("kind") == "weekday", F.col("key"))).alias("peak_day"),
        F.max(F.when(F.col("kind") == "month", F.col("key"))).alias("peak_month"),
    )


def time_series_patterns(sales: DataFrame) -> DataFrame:
    """Daily trend with moving averages, weekday and month means and both peaks,
    as one long table with a ``section`` column."""
    daily = moving_averages(daily_revenue(sales))
    daily_part = daily.select(
        F.lit("daily").alias("section"),
        "date",
        F.lit(None).cast("int").alias("key"),
        F.col("revenue").alias("value"),
        "ma_7",
        "ma_30",
    )
    patterns = _patterns_long(sales)
    pattern_part = patterns.select(
        "kind", F.lit(None).cast("date").alias("date"), "key", "value"
    ).withColumnRenamed("kind", "section")
    peak_part = _peaks(patterns).select(
        F.concat(F.lit("peak_"), F.when(F.col("kind") == "weekday", "day").otherwise("month")).alias("section"),
        F.lit(None).cast("date").alias("date"),
        "key",
        "value",
    )
    none = [F.lit(None).cast("double").alias("ma_7"), F.lit(None).cast("double").alias("ma_30")]
    return daily_part.unionByName(pattern_part.select("*", *none)).unionByName(peak_part.select("*", *none))


# DuckDB statements of the same results, over a ``transactions`` view.
DAILY_REVENUE_SQL = f"""WITH {CURRENT_SALES_SQL}
SELECT date, coalesce(sum(total_amount), 0)::DOUBLE AS revenue
FROM current_sales WHERE date IS NOT NULL GROUP BY date"""

MOVING_AVERAGES_SQL = f"""WITH d AS ({DAILY_REVENUE_SQL})
SELECT date, revenue,
  CASE WHEN count(*) OVER w7 = 7 THEN avg(revenue) OVER w7 END AS ma_7,
  CASE WHEN count(*) OVER w30 = 30 THEN avg(revenue) OVER w30 END AS ma_30
FROM d
WINDOW w7 AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"""

DAILY_FEATURES_SQL = f"""WITH {CURRENT_SALES_SQL}
SELECT date,
  coalesce(sum(total_amount), 0)::DOUBLE AS total_amount_sum,
  coalesce(avg(total_amount), 0)::DOUBLE AS total_amount_mean,
  coalesce(stddev_samp(total_amount), 0)::DOUBLE AS total_amount_std,
  count(total_amount)::BIGINT AS total_amount_count,
  coalesce(sum(quantity), 0)::DOUBLE AS quantity_sum,
  coalesce(avg(quantity), 0)::DOUBLE AS quantity_mean,
  count(DISTINCT customer_id)::BIGINT AS customer_id_nunique
FROM current_sales WHERE date IS NOT NULL GROUP BY date"""

WEEKDAY_PATTERN_SQL = f"""WITH {CURRENT_SALES_SQL}
SELECT CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, avg(total_amount) AS mean_amount
FROM current_sales WHERE date IS NOT NULL GROUP BY 1"""

MONTHLY_PATTERN_SQL = f"""WITH {CURRENT_SALES_SQL}
SELECT CAST(month(date) AS INTEGER) AS month, avg(total_amount) AS mean_amount
FROM current_sales WHERE date IS NOT NULL GROUP BY 1"""

PEAK_PERIODS_SQL = f"""WITH w AS ({WEEKDAY_PATTERN_SQL}), m AS ({MONTHLY_PATTERN_SQL})
SELECT (SELECT day_of_week FROM w WHERE mean_amount IS NOT NULL ORDER BY mean_amount DESC, day_of_week LIMIT 1)
         AS peak_day,
       (SELECT month FROM m WHERE mean_amount IS NOT NULL ORDER BY mean_amount DESC, month LIMIT 1) AS peak_month"""

TIME_SERIES_PATTERNS_SQL = f"""WITH ma AS ({MOVING_AVERAGES_SQL}), w AS ({WEEKDAY_PATTERN_SQL}),
m AS ({MONTHLY_PATTERN_SQL})
SELECT 'daily' AS section, date, NULL::INTEGER AS key, revenue AS value, ma_7, ma_30 FROM ma
UNION ALL SELECT 'weekday', NULL, day_of_week, mean_amount, NULL, NULL FROM w
UNION ALL SELECT 'month', NULL, month, mean_amount, NULL, NULL FROM m
UNION ALL (SELECT 'peak_day', NULL, day_of_week, mean_amount, NULL, NULL FROM w WHERE mean_amount IS NOT NULL
           ORDER BY mean_amount DESC, day_of_week LIMIT 1)
UNION ALL (SELECT 'peak_month', NULL, month, mean_amount, NULL, NULL FROM m WHERE mean_amount IS NOT NULL
           ORDER BY mean_amount DESC, month LIMIT 1)"""
