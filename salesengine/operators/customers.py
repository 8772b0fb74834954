"""Per-customer aggregates: RFM, purchase history, lifetime value and tiers.

One aggregate per customer feeds RFM, history and CLV alike, so joining them
later (``segments_with_clv``) meets two inputs already partitioned by
``customer_id`` and needs no further exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesengine.functions.columns import ratio
from salesengine.functions.quantiles import exact_percentiles
from salesengine.operators.filters import latest_date
from salesengine.session import save
from salesengine.sources.ledger import CURRENT_SALES_SQL

CLV_TIERS = ("Low", "Medium", "High", "VIP")


def customer_profile(sales: DataFrame) -> DataFrame:
    """Everything later steps need per non-null customer, in one pass."""
    return (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("frequency"),
            F.sum("total_amount").alias("amount_sum"),
            F.count("total_amount").alias("order_count"),
            F.min("date").alias("first_purchase"),
            F.max("date").alias("last_purchase"),
        )
    )


def rfm(sales: DataFrame) -> DataFrame:
    """Recency (days to the ledger's latest sale date), frequency (rows) and
    monetary value (sum of amounts, 0 if none) per customer."""
    latest = latest_date(sales)
    return customer_profile(sales).select(
        "customer_id",
        F.datediff(latest, F.col("last_purchase")).cast("bigint").alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.coalesce(F.col("amount_sum"), F.lit(0.0)).alias("monetary"),
    )


def customer_history(sales: DataFrame) -> DataFrame:
    """Revenue (0 if none), mean order value, order count, first and last purchase."""
    return customer_profile(sales).select(
        "customer_id",
        F.coalesce(F.col("amount_sum"), F.lit(0.0)).alias("total_revenue"),
        ratio("amount_sum", "order_count").alias("avg_order_value"),
        F.col("order_count").cast("bigint").alias("order_count"),
        "first_purchase",
        "last_purchase",
    )


def clv_from_profile(profile: DataFrame, time_period_days: int = 365) -> DataFrame:
    age = (F.datediff("last_purchase", "first_purchase") + 1).cast("bigint")
    avg_value = ratio("amount_sum", "order_count")
    frequency = ratio("order_count", age)
    return profile.select(
        "customer_id",
        F.col("amount_sum").alias("total_revenue"),
        avg_value.alias("avg_order_value"),
        F.col("order_count").cast("bigint").alias("order_count"),
        "first_purchase",
        "last_purchase",
        age.alias("customer_age_days"),
        frequency.alias("purchase_frequency"),
        (avg_value * frequency * F.lit(float(time_period_days))).alias("predicted_clv"),
    )


def customer_clv(sales: DataFrame, time_period_days: int = 365) -> DataFrame:
    """Age, purchase frequency and predicted lifetime value per customer.

    ``predicted_clv = avg_order_value * purchase_frequency * time_period_days``.
    A customer seen on one day has age 1, so their prediction is large by design.
    """
    return clv_from_profile(customer_profile(sales), time_period_days)


def tier_column(value: Column, edges) -> Column:
    """Low up to q25, Medium up to q50, High up to q75, VIP above; equal edges
    send a value to the lowest matching tier."""
    q25, q50, q75 = edges
    if q25 is None:
        return F.lit(None).cast("string")
    return (
        F.when(value.isNull(), F.lit(None))
        .when(value <= F.lit(q25), "Low")
        .when(value <= F.lit(q50), "Medium")
        .when(value <= F.lit(q75), "High")
        .otherwise("VIP")
    )


def clv_tiers(clv: DataFrame, edges=None) -> DataFrame:
    """Quartile tier of ``predicted_clv`` with exact, interpolated quartiles.

    The per-customer table is written before the edges are found, so the ledger
    step runs once for the edges and the tiers together.
    """
    if edges is None:
        clv, _ = save(clv, "customer-values")
        edges = exact_percentiles(clv, "predicted_clv", (0.25, 0.5, 0.75))[None]
    return clv.withColumn("clv_segment", tier_column(F.col("predicted_clv"), edges))


def approx_clv_tiers(clv: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartile tiers from ``percentile_approx`` edges: one bounded sketch, rank
    error at most ``1 / accuracy`` of the customer count."""
    q = clv.agg(
        F.percentile_approx(F.col("predicted_clv"), [0.25, 0.5, 0.75], accuracy).alias("q")
    ).scalar()
    v = F.col("predicted_clv")
    tier = (
        F.when(v.isNull(), F.lit(None))
        .when(v <= q[0], "Low")
        .when(v <= q[1], "Medium")
        .when(v <= q[2], "High")
        .otherwise("VIP")
    )
    return clv.withColumn("clv_segment", tier)


def customer_lifetime_value(sales: DataFrame, time_period_days: int = 365) -> DataFrame:
    """CLV per customer with its quartile tier."""
    return clv_tiers(customer_clv(sales, time_period_days))


def scale_rfm(rfm_df: DataFrame) -> DataFrame:
    """z-scores of recency, frequency and monetary across all customers, by the
    population deviation; a constant measure gives 0 and a NULL value NULL."""
    measures = ("recency", "frequency", "monetary")
    stats = rfm_df.agg(
        F.struct(*[x for m in measures for x in (F.avg(m).alias(f"{m}_mu"), F.stddev_pop(m).alias(f"{m}_sd"))])
    ).scalar()
    cols = []
    for m in measures:
        mu, sd = stats[f"{m}_mu"], stats[f"{m}_sd"]
        v = F.col(m).cast("double")
        z = F.when(v.isNull(), F.lit(None)).when(sd == 0, F.lit(0.0)).otherwise((v - mu) / sd)
        cols.append(z.cast("double").alias(f"{m}_z"))
    return rfm_df.select("customer_id", *cols)


def segments_with_clv(segments: DataFrame, clv: DataFrame) -> DataFrame:
    """Each customer's segment next to their predicted CLV (inner join, one row
    per customer present in both)."""
    return segments.join(
        clv.select("customer_id", F.col("predicted_clv").alias("clv_prediction")), "customer_id", "inner"
    )


def segment_stats(segments: DataFrame) -> DataFrame:
    """Mean recency, frequency and monetary per segment, 2 decimals, halves to even."""
    return segments.groupBy("segment_name").agg(
        *[F.bround(F.avg(m), 2).alias(m) for m in ("recency", "frequency", "monetary")]
    )


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Customers per segment, ranked largest first (ties to the lower name).

    The ranking window runs over one row per segment, a handful of rows.
    """
    counts = segments.groupBy("segment_name").agg(F.count(F.lit(1)).alias("customers"))
    w = Window.orderBy(F.desc("customers"), F.asc("segment_name"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def at_risk_share(segments: DataFrame) -> DataFrame:
    """Count and share of 'At Risk' customers and whether it passes 20%."""
    out = segments.agg(
        F.count_if(F.col("segment_name") == "At Risk").alias("at_risk_customers"),
        F.count(F.lit(1)).alias("customers"),
    )
    return out.select(
        "at_risk_customers",
        "customers",
        ratio(F.col("at_risk_customers") * 100.0, "customers").alias("at_risk_pct"),
        (F.col("at_risk_customers") > F.col("customers") * 0.2).alias("alert"),
    )


def customer_page(customers: DataFrame, limit: int = 100) -> DataFrame:
    """The first ``limit`` customers in string order of id, ranked from 1."""
    top = customers.orderBy("customer_id").limit(int(limit))
    return top.withColumn("rank", F.row_number().over(Window.orderBy("customer_id")).cast("int"))


# DuckDB statements of the same results, over a ``transactions`` view.
_PROFILE_SQL = f"""WITH {CURRENT_SALES_SQL},
profile AS (
  SELECT customer_id, count(*) AS frequency, sum(total_amount) AS amount_sum,
         count(total_amount) AS order_count, min(date) AS first_purchase, max(date) AS last_purchase
  FROM current_sales WHERE customer_id IS NOT NULL GROUP BY customer_id)"""

RFM_SQL = f"""{_PROFILE_SQL}
SELECT customer_id, (SELECT max(date) FROM current_sales) - last_purchase AS recency,
       frequency::BIGINT AS frequency, coalesce(amount_sum, 0)::DOUBLE AS monetary
FROM profile"""

CUSTOMER_HISTORY_SQL = f"""{_PROFILE_SQL}
SELECT customer_id, coalesce(amount_sum, 0)::DOUBLE AS total_revenue,
       amount_sum / nullif(order_count, 0) AS avg_order_value, order_count::BIGINT AS order_count,
       first_purchase, last_purchase
FROM profile"""

CUSTOMER_CLV_SQL = f"""{_PROFILE_SQL},
clv AS (
  SELECT customer_id, amount_sum AS total_revenue, amount_sum / nullif(order_count, 0) AS avg_order_value,
         order_count::BIGINT AS order_count, first_purchase, last_purchase,
         (last_purchase - first_purchase + 1)::BIGINT AS customer_age_days
  FROM profile)
SELECT *, order_count / customer_age_days AS purchase_frequency,
       avg_order_value * (order_count / customer_age_days) * 365.0 AS predicted_clv
FROM clv"""

CLV_TIERS_SQL = f"""WITH c AS ({CUSTOMER_CLV_SQL}),
q AS (SELECT quantile_cont(predicted_clv, 0.25) AS q25, quantile_cont(predicted_clv, 0.5) AS q50,
             quantile_cont(predicted_clv, 0.75) AS q75 FROM c)
SELECT customer_id, predicted_clv,
       CASE WHEN predicted_clv IS NULL THEN NULL WHEN predicted_clv <= q25 THEN 'Low'
            WHEN predicted_clv <= q50 THEN 'Medium' WHEN predicted_clv <= q75 THEN 'High' ELSE 'VIP' END
         AS clv_segment
FROM c, q"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""WITH c AS ({CUSTOMER_CLV_SQL}),
q AS (SELECT quantile_cont(predicted_clv, 0.25) AS q25, quantile_cont(predicted_clv, 0.5) AS q50,
             quantile_cont(predicted_clv, 0.75) AS q75 FROM c)
SELECT c.*,
       CASE WHEN predicted_clv IS NULL THEN NULL WHEN predicted_clv <= q25 THEN 'Low'
            WHEN predicted_clv <= q50 THEN 'Medium' WHEN predicted_clv <= q75 THEN 'High' ELSE 'VIP' END
         AS clv_segment
FROM c, q"""

SCALE_RFM_SQL = f"""WITH r AS ({RFM_SQL}),
s AS (SELECT avg(recency) AS mr, stddev_pop(recency) AS sr, avg(frequency) AS mf, stddev_pop(frequency) AS sf,
             avg(monetary) AS mm, stddev_pop(monetary) AS sm FROM r)
SELECT customer_id,
       CASE WHEN recency IS NULL THEN NULL WHEN sr = 0 THEN 0.0 ELSE (recency - mr) / sr END AS recency_z,
       CASE WHEN frequency IS NULL THEN NULL WHEN sf = 0 THEN 0.0 ELSE (frequency - mf) / sf END AS frequency_z,
       CASE WHEN monetary IS NULL THEN NULL WHEN sm = 0 THEN 0.0 ELSE (monetary - mm) / sm END AS monetary_z
FROM r, s"""
