"""Row rules of the ledger and the requests made to the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesengine.functions.columns import col_
from salesengine.operators.forecast import run_rate_columns
from salesengine.schema import SALE_COLUMNS


def transaction_reasons() -> Column:
    """Fields a ledger row breaks, in column order: NULL fields, quantity not
    above 0, unit_price NaN or not above 0, total_amount NaN."""
    checks = []
    for c in SALE_COLUMNS:
        v = F.col(c)
        bad = v.isNull()
        if c == "quantity":
            bad = bad | (v <= 0)
        elif c == "unit_price":
            bad = bad | F.isnan(v) | (v <= 0)
        elif c == "total_amount":
            bad = bad | F.isnan(v)
        checks.append(F.when(bad, F.lit(c)))
    return F.array_compact(F.array(*checks))


def validate_transactions(ledger: DataFrame) -> DataFrame:
    """Every (txn_id, revision) of the ledger with ``valid`` and ``reasons``;
    identical copies count once."""
    rows = ledger.select("txn_id", "revision", transaction_reasons().alias("reasons")).distinct()
    return rows.select("txn_id", "revision", (F.size("reasons") == 0).alias("valid"), "reasons")


def quarantine_invalid(ledger: DataFrame, path: str) -> None:
    """Write the invalid ledger rows, with their reasons, to ``path``."""
    rows = ledger.distinct().withColumn("reasons", transaction_reasons())
    rows.where(F.size("reasons") > 0).write.mode("overwrite").parquet(path)


def valid_current(current: DataFrame) -> DataFrame:
    """Current transactions that pass every rule (NaN still present on input)."""
    return current.where(F.size(transaction_reasons()) == 0)


def _between(c: str | Column, lo, hi) -> Column:
    v = col_(c)
    return (v >= F.lit(lo)) & (v <= F.lit(hi))


def request_validation(requests: DataFrame, sales: DataFrame) -> DataFrame:
    """Status of every report request before any report runs.

    NULL parameters take their defaults. A forecast for a product that matches
    no current sale, exactly, is 'not_found'. Known products come from one
    distinct projection of the sales, joined on ``product_id``.
    """
    n = F.coalesce(F.col("n_segments"), F.lit(4))
    sens = F.coalesce(F.col("sensitivity"), F.lit(0.05))
    days = F.coalesce(F.col("days_ahead"), F.lit(30))
    route = F.col("route")
    known = sales.where(F.col("product_id").isNotNull()).select("product_id").distinct().withColumn("known", F.lit(True))
    joined = requests.join(known, "product_id", "left")
    reason = (
        F.when((route == "segments") & ~_between(n, 2, 10), "n_segments")
        .when((route == "anomalies") & ~_between(sens, 0.01, 0.2), "sensitivity")
        .when((route == "forecast") & F.col("product_id").isNull(), "product_id")
        .when((route == "forecast") & ~_between(days, 7, 90), "days_ahead")
    )
    not_found = (route == "forecast") & F.col("known").isNull()
    return joined.select(
        "request_id",
        "route",
        F.when(reason.isNotNull(), "invalid").when(not_found, "not_found").otherwise("ok").alias("status"),
        F.coalesce(reason, F.when(not_found, F.lit("product_id"))).alias("reason"),
    )


def request_forecast_batch(requests: DataFrame, sales: DataFrame) -> DataFrame:
    """Run-rate forecast for every valid forecast request; products share one
    daily average however many requests name them. Products that only have sales
    without a date get an answer without numbers."""
    days = F.coalesce(F.col("days_ahead"), F.lit(30)).cast("int")
    wanted = requests.where(
        (F.col("route") == "forecast") & F.col("product_id").isNotNull() & _between(days, 7, 90)
    ).select("request_id", "product_id", days.alias("days_ahead"))
    days = sales.where("product_id is not null").groupBy("product_id", "date").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    known = days.groupBy("product_id").agg(F.avg(F.when(F.col("date").isNotNull(), F.col("units"))).alias("daily_avg"))
    joined = wanted.join(known, "product_id")
    return joined.select("request_id", "product_id", "days_ahead", *run_rate_columns("daily_avg", F.col("days_ahead")))


# DuckDB statements of the same results.
VALIDATE_TRANSACTIONS_SQL = """WITH d AS (SELECT DISTINCT txn_id, revision,
  list_filter([CASE WHEN date IS NULL THEN 'date' END, CASE WHEN product_id IS NULL THEN 'product_id' END,
               CASE WHEN customer_id IS NULL THEN 'customer_id' END,
               CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity' END,
               CASE WHEN unit_price IS NULL OR isnan(unit_price) OR unit_price <= 0 THEN 'unit_price' END,
               CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 'total_amount' END,
               CASE WHEN category IS NULL THEN 'category' END], lambda x: x IS NOT NULL) AS reasons
  FROM transactions)
SELECT txn_id, revision, len(reasons) = 0 AS valid, reasons FROM d"""

REQUEST_VALIDATION_SQL = """WITH known AS (
  SELECT DISTINCT product_id FROM (
    SELECT product_id, row_number() OVER (PARTITION BY txn_id ORDER BY revision DESC) AS rn FROM transactions)
  WHERE rn = 1 AND product_id IS NOT NULL),
r AS (SELECT q.*, k.product_id IS NOT NULL AS known FROM report_requests q LEFT JOIN known k USING (product_id)),
c AS (SELECT request_id, route, known, product_id,
  CASE WHEN route = 'segments' AND NOT (coalesce(n_segments, 4) BETWEEN 2 AND 10) THEN 'n_segments'
       WHEN route = 'anomalies' AND NOT (coalesce(sensitivity, 0.05) BETWEEN 0.01 AND 0.2) THEN 'sensitivity'
       WHEN route = 'forecast' AND product_id IS NULL THEN 'product_id'
       WHEN route = 'forecast' AND NOT (coalesce(days_ahead, 30) BETWEEN 7 AND 90) THEN 'days_ahead' END AS bad
  FROM r)
SELECT request_id, route,
       CASE WHEN bad IS NOT NULL THEN 'invalid' WHEN route = 'forecast' AND NOT known THEN 'not_found' ELSE 'ok' END
         AS status,
       coalesce(bad, CASE WHEN route = 'forecast' AND NOT known THEN 'product_id' END) AS reason
FROM c"""

REQUEST_FORECAST_BATCH_SQL = """WITH cs AS (
  SELECT date, product_id, quantity FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY revision DESC) AS rn FROM transactions) WHERE rn = 1),
d AS (SELECT product_id, date, coalesce(sum(quantity), 0) AS q FROM cs WHERE product_id IS NOT NULL GROUP BY 1, 2),
a AS (SELECT product_id, avg(q) FILTER (date IS NOT NULL) AS daily_avg FROM d GROUP BY 1),
r AS (SELECT request_id, product_id, coalesce(days_ahead, 30)::INTEGER AS days_ahead FROM report_requests
      WHERE route = 'forecast' AND product_id IS NOT NULL AND coalesce(days_ahead, 30) BETWEEN 7 AND 90)
SELECT request_id, product_id, days_ahead, trunc(daily_avg * days_ahead)::BIGINT AS predicted_units,
       trunc(daily_avg * days_ahead * 0.8)::BIGINT AS lower, trunc(daily_avg * days_ahead * 1.2)::BIGINT AS upper,
       CASE WHEN daily_avg > 5 THEN 'Maintain current inventory levels' ELSE 'Consider promotion' END
         AS recommendation
FROM r JOIN a USING (product_id)"""
