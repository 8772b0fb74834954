"""How much stock covers demand until the next delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesengine.functions.columns import ratio
from salesengine.session import save
from salesengine.sources.ledger import CURRENT_SALES_SQL


def stock_levels(sales: DataFrame, lead_days: int = 7, service_percent: float = 95) -> DataFrame:
    """The stock per product that is enough in ``service_percent`` of all periods of ``lead_days`` days.

    A period begins on every day from the product's first sale on, as long as it ends by the latest date of all sales.
    Demand only differs between neighbouring periods where a day with sales enters or leaves, so equal neighbours are
    kept as one row with their number. Products whose first sale is too recent for a period have no stock level.
    """
    if lead_days < 1 or not 0 < service_percent <= 100:
        raise ValueError("lead_days must be at least 1, and service_percent above 0 and at most 100")
    days = sales.where("product_id is not null and date is not null").groupBy("product_id", "date")
    days, _ = save(days.agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")), "daily-units")
    last_start = F.date_sub(days.agg(F.max("date")).scalar(), lead_days - 1)
    products = days.groupBy("product_id").agg(F.min("date").alias("first"))
    products = products.select("product_id", "first", F.greatest(F.datediff(last_start, "first") + 1, F.lit(0)).cast("bigint").alias("windows"))

    enters = F.struct(F.greatest("first", F.date_sub("date", lead_days - 1)).alias("start"), F.col("units").alias("change"))
    leaves = F.struct(F.date_add("date", 1).alias("start"), (-F.col("units")).alias("change"))
    changes = days.join(products, "product_id").select("product_id", F.explode(F.array(enters, leaves)).alias("c"))
    changes = changes.groupBy("product_id", "c.start").agg(F.sum("c.change").alias("change")).where(F.col("start") <= last_start)
    by_start = Window.partitionBy("product_id").orderBy("start")
    periods = F.datediff(F.coalesce(F.lead("start").over(by_start), F.date_add(last_start, 1)), "start")
    runs = changes.select("product_id", F.sum("change").over(by_start).alias("demand"), periods.alias("periods"))

    counted = runs.groupBy("product_id", "demand").agg(F.sum("periods").alias("periods"))
    covered = F.sum("periods").over(Window.partitionBy("product_id").orderBy("demand"))
    every = F.sum("periods").over(Window.partitionBy("product_id"))
    counted = counted.withColumn("enough", 100 * covered >= service_percent * every)
    levels = counted.groupBy("product_id").agg(
        ratio(F.sum(F.col("demand") * F.col("periods")), F.sum("periods")).alias("mean_demand"),
        F.max("demand").alias("peak_demand"),
        F.greatest(F.min(F.when(F.col("enough"), F.col("demand"))), F.lit(0)).alias("stock_level"),
    )
    return products.drop("first").join(levels, "product_id", "left")


STOCK_LEVELS_SQL = f"""WITH {CURRENT_SALES_SQL},
days AS (SELECT product_id, date, coalesce(sum(quantity), 0) AS units FROM current_sales
         WHERE product_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL),
products AS (SELECT product_id, min(date) AS first, (SELECT max(date) FROM days) AS latest FROM days GROUP BY ALL),
starts AS (SELECT product_id, unnest(generate_series(first, latest - 6, INTERVAL 1 DAY))::DATE AS start FROM products),
demands AS (SELECT s.product_id, s.start, coalesce(sum(units), 0)::BIGINT AS demand FROM starts s
            LEFT JOIN days d ON d.product_id = s.product_id AND d.date BETWEEN s.start AND s.start + 6 GROUP BY ALL)
SELECT product_id, count(demand) AS windows, avg(demand) AS mean_demand, max(demand) AS peak_demand,
       greatest(quantile_disc(demand, 0.95), CASE WHEN count(demand) > 0 THEN 0 END) AS stock_level
FROM products LEFT JOIN demands USING (product_id) GROUP BY product_id"""
