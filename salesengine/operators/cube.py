"""Sales by month, category and source, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesengine.functions.columns import nan_to_null, sum_or_zero
from salesengine.session import parts_for, save

UNKNOWN = "unknown"
KEYS = ("month", "category", "source")
_BLANK_ENDS = r"^\s+|\s+$"


def sales_cube(current: DataFrame) -> DataFrame:
    """Transactions, units, revenue and distinct customers for all combinations of month, category and source.

    ``current`` holds current ledger rows, with their source. A null in one of the three columns means all its
    values. Categories are compared without case and outer blanks; those missing are ``UNKNOWN``.
    """
    category = F.lower(F.regexp_replace("category", _BLANK_ENDS, ""))
    category = F.when(F.coalesce(category, F.lit("")) == "", UNKNOWN).otherwise(category)
    rows = current.where("date is not null").select(
        F.trunc("date", "month").alias("month"), category.alias("category"), "source", "quantity", nan_to_null("total_amount").alias("total_amount"), "customer_id"
    )
    rows, _ = save(rows, "sales-to-cube")
    parts = parts_for(rows)
    cells = rows.repartition(parts, *KEYS, "customer_id").groupBy(*KEYS, "customer_id").agg(
        F.count("*").alias("transactions"), F.sum("quantity").alias("units"), F.sum("total_amount").alias("revenue")
    )
    # All of a customer's cells meet in one partition, so each subtotal counts the customer once without another exchange.
    kept = [F.struct(F.lit(level).alias("level"), *[(F.col(k) if level >> i & 1 else F.lit(None)).alias(k) for i, k in enumerate(KEYS)]) for level in range(8)]
    measures = ["transactions", "units", "revenue"]
    split = cells.repartition(parts, "customer_id").select("customer_id", *measures, F.explode(F.array(*kept)).alias("cell"))
    split = split.select("customer_id", *measures, "cell.*")
    by_customer = split.groupBy("customer_id", "level", *KEYS).agg(*[F.sum(m).alias(m) for m in measures])
    return by_customer.groupBy("level", *KEYS).agg(
        F.sum("transactions").alias("transactions"), sum_or_zero("units", "bigint").alias("units"),
        sum_or_zero("revenue").alias("revenue"), F.count("customer_id").alias("customers"),
    ).drop("level")


SALES_CUBE_SQL = r"""WITH current_rows AS (
  SELECT date_trunc('month', date)::DATE AS month, source, quantity, customer_id,
         coalesce(nullif(lower(regexp_replace(category, '^\s+|\s+$', '', 'g')), ''), 'unknown') AS category,
         CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount
  FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY revision DESC) AS rn FROM transactions)
  WHERE rn = 1 AND date IS NOT NULL)
SELECT month, category, source, count(*) AS transactions, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(total_amount), 0)::DOUBLE AS revenue, count(DISTINCT customer_id) AS customers
FROM current_rows GROUP BY CUBE (month, category, source)"""
