"""How strongly the units sold of each product follow its price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesengine.sources.ledger import CURRENT_SALES_SQL

MIN_OBSERVATIONS = 3
#: The highest price must be above the lowest by this factor, or the slope says nothing.
MIN_SPREAD = 1.01


def price_elasticity(sales: DataFrame) -> DataFrame:
    """The least-squares slope of log units on log price, over the days on which a product was sold.

    -2 means that a price 1 % higher goes with about 2 % fewer units. It is null with too few days or too
    little change in price, and 0 if the units never vary.
    """
    used = sales.where("product_id is not null and date is not null and quantity > 0 and unit_price > 0 and not isnan(unit_price)")
    days = used.groupBy("product_id", "date").agg(F.sum("quantity").alias("units"), F.avg("unit_price").alias("price"))
    found = days.groupBy("product_id").agg(
        F.count("*").alias("observations"), F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.regr_slope(F.log("units"), F.log("price")).alias("slope"), (F.min("units") == F.max("units")).alias("steady"),
    )
    enough = (F.col("observations") >= MIN_OBSERVATIONS) & (F.col("max_price") > MIN_SPREAD * F.col("min_price"))
    slope = F.when(enough, F.when(F.col("steady"), 0.0).otherwise(F.col("slope")))
    return found.select("product_id", "observations", "min_price", "max_price", slope.alias("elasticity"))


PRICE_ELASTICITY_SQL = f"""WITH {CURRENT_SALES_SQL},
days AS (SELECT product_id, date, sum(quantity) AS units, avg(unit_price) AS price FROM current_sales
         WHERE product_id IS NOT NULL AND date IS NOT NULL AND quantity > 0 AND unit_price > 0 GROUP BY ALL)
SELECT product_id, count(*) AS observations, min(price) AS min_price, max(price) AS max_price,
       CASE WHEN count(*) < 3 OR max(price) <= 1.01 * min(price) THEN NULL WHEN min(units) = max(units) THEN 0
            ELSE regr_slope(ln(units), ln(price)) END AS elasticity
FROM days GROUP BY product_id"""
