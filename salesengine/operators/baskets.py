"""Products that customers buy together.

A basket is what one customer buys on one day. The pairs of a large basket are dealt out over several tasks, as
their number grows with the square of its size; equal pairs are counted before they are exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesengine.functions.columns import ratio
from salesengine.session import save
from salesengine.sources.ledger import CURRENT_SALES_SQL

#: One task pairs at most so many products of a basket with the whole basket.
PART = 256


def cross_sell_pairs(sales: DataFrame) -> DataFrame:
    """Every pair of products that share a basket, how often, and how much more than by chance.

    ``confidence_a_to_b`` is the share of baskets with ``product_a`` that hold ``product_b`` too. ``lift`` is above 1
    if the two are bought together more often than they would be if customers chose each on its own.
    """
    used = sales.where("customer_id is not null and product_id is not null and date is not null")
    items, _ = save(used.select("customer_id", "date", "product_id").distinct(), "basket-items")
    sizes = items.groupBy("customer_id", "date").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    sold = items.groupBy("product_id").agg(F.count("*").alias("baskets"))
    total = sizes.agg(F.count("*")).scalar()

    placed = items.join(sizes, ["customer_id", "date"])
    part = F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int")
    first = placed.select("customer_id", "date", part.alias("part"), F.col("product_id").alias("product_a"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    second = placed.select("customer_id", "date", every, F.col("product_id").alias("product_b"))
    pairs = first.join(second, ["customer_id", "date", "part"]).where("product_a < product_b")
    counted = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("baskets_together"))
    counted = counted.join(sold.toDF("product_a", "baskets_a"), "product_a").join(sold.toDF("product_b", "baskets_b"), "product_b")
    together = F.col("baskets_together").cast("double")
    return counted.select(
        "product_a", "product_b", "baskets_together",
        ratio(together, "baskets_a").alias("confidence_a_to_b"),
        ratio(together, "baskets_b").alias("confidence_b_to_a"),
        (together * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"),
    )


CROSS_SELL_PAIRS_SQL = f"""WITH {CURRENT_SALES_SQL},
items AS (SELECT DISTINCT customer_id, date, product_id FROM current_sales
          WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL),
sold AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
          FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.date = b.date AND a.product_id < b.product_id
          GROUP BY ALL)
SELECT product_a, product_b, p.n AS baskets_together, p.n / a.n AS confidence_a_to_b, p.n / b.n AS confidence_b_to_a,
       p.n * (SELECT count(*) FROM (SELECT DISTINCT customer_id, date FROM items)) / (a.n * b.n) AS lift
FROM pairs p JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b"""
