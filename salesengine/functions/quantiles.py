"""Quantiles of a column across a whole table, exact or approximate.

Spark's exact ``percentile`` aggregate merges every distinct value of a group in
one task. ``exact_percentiles`` instead counts each distinct value, sorts the counts
into ranges, one for each partition, and adds up the ranges before each one. Every partition then
knows the ranks of its own values, and only those at the wanted ranks are returned:
one row for each group reaches the driver, however large the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesengine.session import cut_lineage


def exact_percentiles(df: DataFrame, value: str, probs, group: str | None = None) -> dict:
    """Linearly interpolated quantiles of ``value`` (NULL and NaN skipped).

    Returns ``{group_value: [q for q in probs]}``; without ``group`` the only key is
    ``None``, with a list of ``None`` if there are no values. A group without values has no key.
    """
    g = F.col(group) if group else F.lit(None).cast("string")
    values = df.select(g.alias("g"), F.col(value).cast("double").alias("x")).where("x is not null and not isnan(x)")
    counts = values.groupBy("g", "x").agg(F.count("*").alias("n"))
    # written once, so that a value keeps its range if a task runs again
    ranged = cut_lineage(counts.repartitionByRange("g", "x").withColumn("part", F.spark_partition_id()))

    in_group = Window.partitionBy("g")
    up_to_here = in_group.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = ranged.groupBy("g", "part").agg(F.sum("n").alias("rows")).select(
        F.col("g").alias("of_g"),
        F.col("part").alias("of_part"),
        (F.sum("rows").over(up_to_here) - F.col("rows")).alias("before"),
        F.sum("rows").over(in_group).alias("total"),
    )
    ranked = ranged.join(ranges, F.col("g").eqNullSafe(F.col("of_g")) & (F.col("part") == F.col("of_part")))
    up_to_value = Window.partitionBy("g", "part").orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranked.withColumn("end", F.col("before") + F.sum("n").over(up_to_value))

    wanted = []
    for i, p in enumerate(probs):
        position = F.lit(float(p)) * (F.col("total") - 1)
        for name, rank in ((f"low_{i}", F.floor(position)), (f"high_{i}", F.ceil(position))):
            here = (F.col("end") - F.col("n") <= rank) & (rank < F.col("end"))
            wanted.append(F.max(F.when(here, F.col("x"))).alias(name))
    result = {}
    for row in ranked.groupBy("g").agg(F.first("total").alias("total"), *wanted).collect():
        result[row["g"]] = []
        for i, p in enumerate(probs):
            low, high = row[f"low_{i}"], row[f"high_{i}"]
            share = float(p) * (row["total"] - 1) % 1
            result[row["g"]].append(low if low == high else low + (high - low) * share)
    if not result and group is None:
        result[None] = [None for _ in probs]
    return result


def approx_percentiles(df: DataFrame, value: str, probs, group: str | None = None, accuracy: int = 10_000) -> DataFrame:
    """``percentile_approx`` per group: one bounded sketch per group, rank error
    at most ``1 / accuracy`` of the group size."""
    x = F.col(value).cast("double")
    agg = F.percentile_approx(F.when(~F.isnan(x), x), list(probs), accuracy).alias("q")
    return df.groupBy(group).agg(agg) if group else df.agg(agg)
