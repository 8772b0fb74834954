"""Customers' events grouped into journeys, and how far each got from viewing to buying."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesengine.functions.columns import ratio

MAX_GAP = "24 hours"


def customer_journeys(events: DataFrame, max_gap: str = MAX_GAP) -> DataFrame:
    """A row for each longest run of a user's ``events`` in which none comes more than ``max_gap`` after the one before.

    ``steps`` tells how far the journey got: 1 with a view, 2 with a later click, 3 with a purchase after that.
    Identical rows count once; those without a user or a time are left out.
    """
    used = events.distinct().where("user_id is not null and ts is not null")
    in_order = Window.partitionBy("user_id").orderBy("ts")
    starts = F.coalesce(F.col("ts") > F.lag("ts").over(in_order) + F.expr(f"interval {max_gap}"), F.lit(True))
    # the events of one moment stand in any order, but only the first can begin a journey
    numbered = used.withColumn("starts", starts.cast("int")).withColumn("journey", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))

    journey = Window.partitionBy("user_id", "journey")
    for name, kind, after in (("viewed", "view", None), ("clicked", "click", "viewed"), ("bought", "purchase", "clicked")):
        fits = F.col("event_type") == kind
        fits = fits if after is None else fits & (F.col("ts") > F.col(after))
        numbered = numbered.withColumn(name, F.min(F.when(fits, F.col("ts"))).over(journey))
    purchase = F.col("event_type") == "purchase"
    steps = F.when(F.col("bought").isNotNull(), 3).when(F.col("clicked").isNotNull(), 2).when(F.col("viewed").isNotNull(), 1).otherwise(0)
    value = F.when(purchase & ~F.isnan("value"), F.col("value"))
    return numbered.groupBy("user_id", "journey").agg(
        F.min("ts").alias("journey_start"), F.max("ts").alias("journey_end"), F.count("*").alias("events"),
        F.max(steps).cast("int").alias("steps"), F.count_if(purchase).alias("purchases"), F.coalesce(F.sum(value), F.lit(0.0)).alias("revenue"),
    ).drop("journey")


def conversion_by_day(journeys: DataFrame) -> DataFrame:
    """The share of journeys with a purchase, by the day on which they began."""
    found = journeys.groupBy(F.to_date("journey_start").alias("start_day")).agg(
        F.count("*").alias("journeys"), F.count_if(F.col("purchases") > 0).alias("with_purchase")
    )
    return found.withColumn("conversion", ratio("with_purchase", "journeys"))
