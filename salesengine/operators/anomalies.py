"""Anomalous sale days: isolation-forest scores, contamination threshold, severity.

The forest follows Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008): 100 trees,
each grown on ``min(256, days)`` days drawn without replacement, to depth
``ceil(log2(sample))``. Spark draws every tree's sample at once (a hash per
(tree, day) and a top-k per tree), grows each tree in its own task with
``applyInPandas`` on at most 256 rows, and scores the days with
``mapInPandas`` against the broadcast forest, whose size is bounded by
``trees * (2 * sample - 1)`` nodes whatever the data size.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from salesengine.functions.quantiles import exact_percentiles
from salesengine.session import cut_lineage

FEATURES = (
    "total_amount_sum",
    "total_amount_mean",
    "total_amount_std",
    "total_amount_count",
    "quantity_sum",
    "quantity_mean",
    "customer_id_nunique",
)
EULER_GAMMA = 0.5772156649
# the functions below travel to the executors, which need no copy of this package for them
cloudpickle.register_pickle_by_value(sys.modules[__name__])
DESCRIPTION = "Unusual sales pattern detected"

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
    ]
)


def average_path_length(n):
    """c(n): mean path length of an unsuccessful search in a binary tree of n points."""
    n = np.asarray(n, dtype="float64")
    out = np.zeros_like(n)
    out[n == 2] = 1.0
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    return out


def check_contamination(value: float) -> float:
    if not 0.01 <= float(value) <= 0.2:
        raise ValueError(f"contamination must lie in 0.01..0.2, got {value}")
    return float(value)


def _max_depth(sample: int) -> int:
    return max(1, math.ceil(math.log2(sample))) if sample > 1 else 0


def _grow(features: tuple[str, ...], seed: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        max_depth = _max_depth(len(pdf))
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, tree])
        x = pdf[list(features)].to_numpy(dtype="float64")
        rows = []

        def build(idx: np.ndarray, depth: int) -> int:
            node = len(rows)
            rows.append(None)
            sub = x[idx]
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            usable = np.flatnonzero(hi > lo)
            if depth >= max_depth or len(idx) <= 1 or usable.size == 0:
                rows[node] = (tree, node, -1, 0.0, -1, -1, len(idx), depth)
                return node
            f = int(rng.choice(usable))
            thr = float(rng.uniform(lo[f], hi[f]))
            go_left = sub[:, f] < thr
            left = build(idx[go_left], depth + 1)
            right = build(idx[~go_left], depth + 1)
            rows[node] = (tree, node, f, thr, left, right, len(idx), depth)
            return node

        build(np.arange(len(x)), 0)
        return pd.DataFrame(rows, columns=[f.name for f in NODE_SCHEMA.fields])

    return grow


def _trees(nodes: pd.DataFrame) -> list[tuple[np.ndarray, ...]]:
    """Each tree's nodes as arrays: feature, threshold, left, right, path length of a day that ends there."""
    return [
        (
            t["feature"].to_numpy(),
            t["threshold"].to_numpy(),
            t["left"].to_numpy(),
            t["right"].to_numpy(),
            t["depth"].to_numpy() + average_path_length(t["size"].to_numpy()),
        )
        for _, t in nodes.sort_values(["tree", "node"]).groupby("tree")
    ]


def _scores(x: np.ndarray, trees: list[tuple[np.ndarray, ...]], sample: int) -> np.ndarray:
    usual = float(average_path_length([sample])[0])
    if usual <= 0:
        return np.full(len(x), -1.0)
    total, rows = np.zeros(len(x)), np.arange(len(x))
    for feature, threshold, left, right, path in trees:
        node = np.zeros(len(x), dtype=np.int64)
        for _ in range(_max_depth(sample)):
            inner = feature[node] >= 0
            below = x[rows, np.where(inner, feature[node], 0)] < threshold[node]
            node = np.where(inner, np.where(below, left[node], right[node]), node)
        total += path[node]
    return -np.power(2.0, -(total / len(trees)) / usual)


def isolation_forest_scores(
    days: DataFrame,
    features: tuple[str, ...] = FEATURES,
    key: str = "date",
    n_trees: int = 100,
    sample_size: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Add ``anomaly_score`` = -2^(-E[h] / c(sample)); lower is stranger."""
    days = cut_lineage(days)
    n = days.count()
    if n == 0:
        return days.withColumn("anomaly_score", F.lit(None).cast("double"))
    s = min(sample_size, n)
    feats = days.select(key, *[F.col(c).cast("double").alias(c) for c in features])
    draws = feats.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree"))
    draws = draws.withColumn("h", F.xxhash64(F.lit(seed), F.col("tree"), F.col(key)))
    pick = Window.partitionBy("tree").orderBy("h", key)
    sample = draws.withColumn("r", F.row_number().over(pick)).where(F.col("r") <= s).drop("r", "h")
    nodes = sample.groupBy("tree").applyInPandas(_grow(tuple(features), seed), NODE_SCHEMA)
    forest_bc = days.sparkSession.sparkContext.broadcast(_trees(nodes.toPandas()))
    out_schema = T.StructType(feats.schema.fields + [T.StructField("anomaly_score", T.DoubleType())])

    def score(batches):
        for pdf in batches:
            yield pdf.assign(anomaly_score=_scores(pdf[list(features)].to_numpy(dtype="float64"), forest_bc.value, s))

    scored = feats.mapInPandas(score, out_schema).select(key, "anomaly_score")
    return days.join(scored, key, "inner")


def window_scores(
    days: DataFrame, window: str, features: tuple[str, ...] = FEATURES, n_trees: int = 100, sample_size: int = 256, seed: int = 42
) -> DataFrame:
    """``window``, ``date`` and ``anomaly_score`` of each day within each window, every window with a forest of its own.

    ``days`` has a row for each window and day in it, so a window is never longer than the calendar. The scores are
    those of ``isolation_forest_scores`` for the window's days alone.
    """
    feats = days.select(window, "date", *[F.col(c).cast("double").alias(c) for c in features])
    draws = feats.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree"))
    pick = Window.partitionBy(window, "tree").orderBy(F.xxhash64(F.lit(seed), F.col("tree"), F.col("date")), "date")
    sample = draws.withColumn("r", F.row_number().over(pick)).where(F.col("r") <= sample_size).drop("r")
    grow, of_window = _grow(tuple(features), seed), feats.schema[window]

    def grow_tree(pdf: pd.DataFrame) -> pd.DataFrame:
        nodes = grow(pdf)
        nodes.insert(0, window, pdf[window].iloc[0])
        return nodes

    def score(pdf: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        x = pdf[list(features)].to_numpy(dtype="float64")
        return pdf[[window, "date"]].assign(anomaly_score=_scores(x, _trees(nodes), min(sample_size, len(x))))

    nodes = sample.groupBy(window, "tree").applyInPandas(grow_tree, T.StructType([of_window, *NODE_SCHEMA.fields]))
    out = T.StructType([of_window, feats.schema["date"], T.StructField("anomaly_score", T.DoubleType())])
    return feats.groupBy(window).cogroup(nodes.groupBy(window)).applyInPandas(score, out)


def flag_anomalies(scored: DataFrame, contamination: float = 0.05, score: str = "anomaly_score") -> DataFrame:
    """Rows scoring strictly below the interpolated ``contamination`` quantile."""
    contamination = check_contamination(contamination)
    (threshold,) = exact_percentiles(scored, score, (contamination,))[None]
    if threshold is None:
        return scored.limit(0)
    return scored.where(F.col(score) < F.lit(threshold))


def anomaly_severity(scored: DataFrame, score: str = "anomaly_score") -> DataFrame:
    """'high' when the score is below -0.5, else 'medium'."""
    return scored.withColumn("severity", F.when(F.col(score) < -0.5, "high").otherwise("medium"))


def recent_anomalies(flagged: DataFrame, n: int = 5, revenue: str = "total_amount_sum") -> DataFrame:
    """The ``n`` latest flagged days, oldest first, with revenue and severity."""
    latest = anomaly_severity(flagged).orderBy(F.desc("date")).limit(int(n))
    return latest.select(
        F.row_number().over(Window.orderBy("date")).cast("int").alias("rank"),
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        F.col(revenue).alias("revenue"),
        "severity",
    )
