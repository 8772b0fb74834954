"""Customer segmentation: k-means on RFM z-scores, then names from centroids.

The points are written once. A bounded sample settles the starting centres on the driver; every pass over
all points then adds up the members of each current centre where the points are read, for all wanted numbers of
clusters at once, so no join, broadcast or growing lineage is involved.
"""

from __future__ import annotations

import decimal
import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesengine.session import save

Z_COLUMNS = ("recency_z", "frequency_z", "monetary_z")
#: About so many customers settle the starting centres.
SAMPLE = 50_000
SAMPLE_PASSES = 500
#: Centres that move by less than this have settled.
STILL = 1e-9
#: Sums of z-scores are kept in two parts, this many low bits apart.
LOW_BITS = 24
SUMS = ("n", *(f"{z}_high" for z in Z_COLUMNS), *(f"{z}_low" for z in Z_COLUMNS))
CENTROID_COLUMNS = ("centroid_recency", "centroid_frequency", "centroid_monetary")

# Functions for the workers travel whole, as those may not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def check_segments(k: int) -> int:
    if not 2 <= int(k) <= 10:
        raise ValueError(f"n_segments must lie in 2..10, got {k}")
    return int(k)


def _nearest(centers: list[tuple[float, ...]]) -> Column:
    """``d`` and ``i``: squared distance and id of the nearest centre, ties to the lower id."""
    distances = [" + ".join(f"power({z} - ({v!r}D), 2)" for z, v in zip(Z_COLUMNS, c)) for c in centers]
    structs = [f"struct({d} AS d, {i} AS i)" for i, d in enumerate(distances)]
    return F.expr(f"least({', '.join(structs)})" if len(structs) > 1 else structs[0])


def _start(sample: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++ centres: each next one is drawn with a chance that grows with the squared distance from the others."""
    centers = sample[[rng.integers(len(sample))]]
    while len(centers) < k:
        away = ((sample[:, None] - centers) ** 2).sum(axis=2).min(axis=1)
        drawn = rng.choice(len(sample), p=away / away.sum()) if away.any() else 0
        centers = np.vstack([centers, sample[drawn]])
    return centers


def _settled_sample(sample: np.ndarray, centers: np.ndarray) -> tuple[float, np.ndarray]:
    """The sum of squared distances, and the centres, once they have stopped moving on the sample."""
    for _ in range(SAMPLE_PASSES):
        away = ((sample[:, None] - centers) ** 2).sum(axis=2)
        nearest = away.argmin(axis=1)
        size = np.bincount(nearest, minlength=len(centers))[:, None]
        sums = np.stack([np.bincount(nearest, column, minlength=len(centers)) for column in sample.T], axis=1)
        moved = np.where(size > 0, sums / np.maximum(size, 1), centers)
        if np.allclose(moved, centers, rtol=0, atol=1e-12):
            break
        centers = moved
    return float(away.min(axis=1).sum()), centers


def _sums_by_centre(points: Iterable[pa.RecordBatch], sets: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """For each set of centres and each of them, its members' number and sums, in steps of 1e-12.

    A sum is kept as two integers, so it is exact and the same in whatever order rows are added up.
    """
    sums = {k: np.zeros((k, 1 + 2 * len(Z_COLUMNS)), dtype=np.int64) for k in sets}
    for batch in points:
        at = np.stack([batch.column(z).to_numpy() for z in Z_COLUMNS], axis=1)
        steps = np.rint(at * 1e12).astype(np.int64)
        parts = np.concatenate([np.ones((len(at), 1), dtype=np.int64), steps >> LOW_BITS, steps & ((1 << LOW_BITS) - 1)], axis=1)
        for k, centers in sets.items():
            away = np.stack([(at[:, 0] - c[0]) ** 2 + (at[:, 1] - c[1]) ** 2 + (at[:, 2] - c[2]) ** 2 for c in centers])
            nearest = away.argmin(axis=0)
            for i in range(k):
                sums[k][i] += parts[nearest == i].sum(axis=0)
    rows = [(k, i, *map(int, row)) for k, table in sums.items() for i, row in enumerate(table) if row[0]]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=["k", "i", *SUMS])


def _mean(high: int, low: int, n: int) -> float:
    with decimal.localcontext(prec=60):
        mean = decimal.Decimal((high << LOW_BITS) + low).scaleb(-12) / n
        return float(mean.quantize(decimal.Decimal("1e-16"), decimal.ROUND_HALF_UP))


def _settle(points: DataFrame, sets: dict[int, np.ndarray]) -> dict[int, list[tuple[float, ...]]]:
    """Move the centres of each set to their members' means until none of the set moves by more than ``STILL``.

    A pass over the points serves all sets that still move.
    """
    moving = {k: np.array(centers, dtype=float) for k, centers in sets.items()}
    settled = {}
    while moving:
        now = dict(moving)
        partial = points.select(*Z_COLUMNS).mapInArrow(lambda batches: _sums_by_centre(batches, now), ", ".join(f"{c} long" for c in ("k", "i", *SUMS)))
        moved = {k: centers.copy() for k, centers in moving.items()}
        for k, i, n, *sums in partial.groupBy("k", "i").agg(*[F.sum(c) for c in SUMS]).collect():
            moved[k][i] = [_mean(high, low, n) for high, low in zip(sums[: len(Z_COLUMNS)], sums[len(Z_COLUMNS) :], strict=True)]
        for k, centers in moved.items():
            if np.abs(centers - moving[k]).max() <= STILL:
                settled[k] = [tuple(map(float, c)) for c in centers]
        moving = {k: centers for k, centers in moved.items() if k not in settled}
    return settled


def customer_points(scaled: DataFrame, *others: str) -> DataFrame:
    """Customers with three z-scores, these to 12 digits, and the columns ``others``.

    Written once: every pass reads the same points, and a lost executor costs no recomputation.
    """
    known = scaled.where(" and ".join(f"{z} is not null" for z in Z_COLUMNS))
    rounded = [F.round(F.col(z).cast("double"), 12).alias(z) for z in Z_COLUMNS]
    return save(known.select("customer_id", *rounded, *others), "customer-points")[0]


def settled_centres(points: DataFrame, ks: Iterable[int], seed: int = 42, starts: int = 4) -> dict[int, list[tuple[float, ...]]]:
    """The centres of ``k`` clusters of ``points``, for each k in ``ks``; empty if there are no points.

    k-means in two steps: ``starts`` sets of centres settle on a sample of about ``SAMPLE`` customers, drawn by a hash of
    their id, and the one with the smallest squared distances then settles on all of them. Every
    centroid is the mean of its members, and no member is nearer to another centroid. The same customers and ``seed``
    give the same centres, however the rows are partitioned and whatever else is in ``ks``.
    """
    n = points.count()
    if not n:
        return {}
    drawn = F.pmod(F.xxhash64(F.lit(seed), "customer_id"), F.lit(math.ceil(n / SAMPLE))) == 0
    sample = np.array(sorted(points.where(drawn).select(*Z_COLUMNS).collect()) or [points.select(*Z_COLUMNS).first()])
    best = {}
    for k in ks:
        rng = np.random.default_rng(seed)
        best[k] = min((_settled_sample(sample, _start(sample, k, rng)) for _ in range(starts)), key=lambda found: found[0])[1]
    return _settle(points, best)


def nearest_centre(centers: list[tuple[float, ...]]) -> Column:
    """The id of the centre nearest to a point, ties to the lower id."""
    return _nearest(centers)["i"].cast("int")


def cluster_customers(scaled: DataFrame, k: int = 4, seed: int = 42, starts: int = 4) -> DataFrame:
    """Assign each customer with three non-null z-scores to one of ``k`` clusters, with the centres of ``settled_centres``.

    Cluster ids are 0..k-1 in seeding order.
    """
    k = check_segments(k)
    points = customer_points(scaled)
    centers = settled_centres(points, [k], seed, starts).get(k)
    if centers is None:
        return points.select(
            "customer_id", F.lit(0).alias("cluster"), *[F.lit(0.0).alias(c) for c in CENTROID_COLUMNS]
        ).limit(0)
    cluster = nearest_centre(centers)
    centroid = F.element_at(
        F.array(*[F.struct(*[F.lit(float(v)).alias(n) for n, v in zip(CENTROID_COLUMNS, c)]) for c in centers]),
        cluster + 1,
    )
    return points.select("customer_id", cluster.alias("cluster"), centroid.alias("_c")).select(
        "customer_id", "cluster", *[F.col("_c")[n].alias(n) for n in CENTROID_COLUMNS]
    )


def segment_names(centroids: dict[int, tuple]) -> dict[int, str]:
    """Names for non-empty clusters from their (recency, frequency, monetary)
    centroid means.

    value = frequency + monetary - recency. In turn, among unnamed clusters and
    ties to the lower id: Champions = highest value; At Risk = highest recency
    (k >= 3); New Customers = lowest frequency (k >= 4); Loyal Customers =
    highest value; the rest Segment 5, 6, ... by falling value.
    """
    def num(x):
        return -math.inf if x is None else x

    value = {
        c: (None if None in (r, f, m) else f + m - r) for c, (r, f, m) in centroids.items()
    }
    left = sorted(centroids)
    names: dict[int, str] = {}

    def take(name, key):
        best = min(left, key=lambda c: (key(c), c))
        names[best] = name
        left.remove(best)

    k = len(left)
    if left:
        take("Champions", lambda c: -num(value[c]))
    if k >= 3 and left:
        take("At Risk", lambda c: -num(centroids[c][0]))
    if k >= 4 and left:
        take("New Customers", lambda c: (math.inf if centroids[c][1] is None else centroids[c][1]))
    if left:
        take("Loyal Customers", lambda c: -num(value[c]))
    n = 5
    while left:
        take(f"Segment {n}", lambda c: -num(value[c]))
        n += 1
    return names


def name_segments(clustered: DataFrame) -> DataFrame:
    """Add ``segment_name`` to customers carrying ``cluster`` and their z-scores.

    Centroids are member means with NULLs skipped; only one row per cluster is
    collected, and the names go back as a literal lookup.
    """
    rows = clustered.groupBy("cluster").agg(*[F.avg(z).alias(z) for z in Z_COLUMNS]).collect()
    names = segment_names({r["cluster"]: tuple(r[z] for z in Z_COLUMNS) for r in rows})
    lookup = F.create_map(*[x for c, n in sorted(names.items()) for x in (F.lit(c), F.lit(n))]) if names else None
    name = F.element_at(lookup, F.col("cluster")) if lookup is not None else F.lit(None).cast("string")
    return clustered.withColumn("segment_name", name)
