"""How many new customers of each month buy again in the months after it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesengine.functions.columns import ratio
from salesengine.sources.ledger import CURRENT_SALES_SQL


def _months_after(later: Column, earlier: Column) -> Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def customer_retention(sales: DataFrame) -> DataFrame:
    """The share of each monthly cohort that is active again, for every month up to the ledger's latest.

    A cohort is all customers whose first sale is in its month. Months without activity have a row too.
    """
    latest = F.trunc(sales.agg(F.max("date")).scalar(), "month")
    active = sales.where("customer_id is not null and date is not null")
    active = active.select("customer_id", F.trunc("date", "month").alias("month")).distinct()
    joined = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"), F.collect_list("month").alias("months"))
    # a customer has at most one entry for each month of the calendar
    since = joined.select("cohort_month", F.explode("months").alias("month"))
    since = since.select("cohort_month", _months_after(F.col("month"), F.col("cohort_month")).alias("months_since"))
    counts = since.groupBy("cohort_month", "months_since").agg(F.count("*").alias("active_customers"))
    cohorts = counts.where("months_since = 0").select("cohort_month", F.col("active_customers").alias("customers"))
    months = F.explode(F.sequence(F.lit(0), _months_after(latest, F.col("cohort_month"))))
    grid = cohorts.select("cohort_month", months.alias("months_since"), "customers")
    found = grid.join(counts, ["cohort_month", "months_since"], "left")
    returned = F.coalesce("active_customers", F.lit(0)).cast("bigint")
    return found.select("cohort_month", "months_since", "customers", returned.alias("active_customers"), ratio(returned, "customers").alias("retention"))


CUSTOMER_RETENTION_SQL = f"""WITH {CURRENT_SALES_SQL},
active AS (SELECT DISTINCT customer_id, date_trunc('month', date)::DATE AS month FROM current_sales
           WHERE customer_id IS NOT NULL AND date IS NOT NULL),
cohort AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
grid AS (SELECT cohort_month, count(*) AS customers,
                unnest(range(0, date_diff('month', cohort_month, (SELECT max(date) FROM current_sales)) + 1)) AS months_since
         FROM cohort GROUP BY cohort_month),
seen AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(*) AS n
         FROM active JOIN cohort USING (customer_id) GROUP BY ALL)
SELECT cohort_month, months_since::INTEGER AS months_since, customers, coalesce(n, 0) AS active_customers,
       coalesce(n, 0) / customers AS retention
FROM grid LEFT JOIN seen USING (cohort_month, months_since)"""
