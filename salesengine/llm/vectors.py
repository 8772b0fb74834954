"""Near-duplicate vectors: spherical k-means cells and blocked cosine products.

Labels of more than ``CELL`` vectors are divided into cells: centroids are fitted on a sample of at most
``SAMPLE`` vectors, and every vector is assigned to its nearest one. Vectors near a border also visit the cells
beyond it, so pairs across a border meet as well. Within a cell, tiles of about ``TILE`` vectors are multiplied
with each other, so no task holds more than two of them, however large a cell is. A task returns one row for
each of its vectors, however many links it finds.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesengine.llm.components import with_components
from salesengine.session import save

MIN_COSINE = 0.93
SAMPLE = 20_000
CELL = 16_384
MAX_CELLS = 1024
TILE = 8192  # vectors of up to 64 components; fewer of longer ones
BLOCK = 512  # vectors that a task handles at once
PASSES = 10

PLACES = "label long, cell int, home boolean, id long, copies long, unit array<double>"


def spherical_kmeans(vectors: np.ndarray, k: int) -> np.ndarray:
    """Unit centroids of unit vectors; starts from evenly spaced rows."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, k).astype(int)]
    for _ in range(PASSES):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centroids)
    return np.unique(centroids, axis=0)


def visited_cells(vectors: np.ndarray, centroids: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and which later cells it visits.

    A vector visits a cell if its angle to the plane between both centroids is small enough for a
    vector of the wanted cosine to lie on the other side, whatever the direction. So no pair is missed.
    """
    products = vectors @ centroids.T
    own = products.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 1e-12))
    turn = math.sqrt(1 - min(max(min_cosine, 0.0), 1.0) ** 2) + 1e-6  # for rounding
    near = products[np.arange(len(own)), own][:, None] - products <= turn * apart[own]
    return own, near & (np.arange(len(centroids)) > own[:, None])


def _least_linked(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """For each row the least of its own value and those of the columns linked with it."""
    least = rows.copy()
    for at in range(0, len(rows), BLOCK):
        held = np.where(linked[at : at + BLOCK], columns, np.iinfo(np.int64).max)
        least[at : at + BLOCK] = np.minimum(rows[at : at + BLOCK], held.min(axis=1, initial=np.iinfo(np.int64).max))
    return least


def _count_linked(linked: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """For each row the sum of ``copies`` over the columns linked with it."""
    counts = [linked[at : at + BLOCK] @ copies for at in range(0, len(linked), BLOCK)]
    return np.concatenate([np.zeros(0, dtype="int64"), *counts])


def _link_tiles(group: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links within a tile or between two: their number for each vector, and the smallest vector they lead to."""
    within = group["row"].iat[0] == group["column"].iat[0]
    second = group["second"].to_numpy()
    one, other = (group, group) if within else (group[~second], group[second])
    if one.empty or other.empty:
        return pd.DataFrame({"id": [], "links": [], "least": []}, dtype="int64")
    columns = np.stack(other["unit"].to_numpy())
    linked = np.empty((len(one), len(other)), dtype=bool)
    for at in range(0, len(one), BLOCK):
        linked[at : at + BLOCK] = np.stack(one["unit"].iloc[at : at + BLOCK].to_numpy()) @ columns.T >= min_cosine
    if within:
        linked |= linked.T  # products may differ in their last digit
        np.fill_diagonal(linked, False)
    busy, met = linked.any(axis=1), linked.any(axis=0)
    linked, one, other = linked[busy][:, met], one[busy], other[met]
    ids, met_ids = one["id"].to_numpy(), other["id"].to_numpy()
    least, met_least, changed = ids, met_ids, True
    while changed:
        before = least, met_least
        least = _least_linked(linked, least, met_least)
        met_least = least if within else _least_linked(linked.T, met_least, least)
        changed = (least != before[0]).any() or (met_least != before[1]).any()
    found = pd.DataFrame({"id": ids, "links": _count_linked(linked, other["copies"].to_numpy()), "least": least})
    if within:
        return found
    met_links = _count_linked(linked.T, one["copies"].to_numpy())
    return pd.concat([found, pd.DataFrame({"id": met_ids, "links": met_links, "least": met_least})])


def _fit_cells(classes: DataFrame) -> dict[tuple[int, int], np.ndarray]:
    """Centroids for the vectors of each length in every label that needs more than one cell."""
    sizes = classes.groupBy("label").agg(F.count("*").alias("size")).where(F.col("size") > CELL)
    sizes = {r["label"]: r["size"] for r in sizes.collect()}
    if not sizes:
        return {}
    share = max(1, math.ceil(2 * sum(sizes.values()) / SAMPLE))
    sample = classes.where(F.col("label").isin(list(sizes)) & (F.pmod(F.xxhash64("id"), F.lit(share)) == 0))
    sample = sample.select("label", "unit").limit(SAMPLE).toArrow().to_pandas()
    return {
        (label, length): spherical_kmeans(np.stack(group["unit"].to_numpy()), min(MAX_CELLS, math.ceil(sizes[label] / CELL), len(group)))
        for (label, length), group in sample.groupby(["label", sample["unit"].map(len)])
    }


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``min_cosine``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; returned are ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (the smallest vec_id that links lead to) and ``kept``.

    Vectors that are null, zero, or hold null or non-finite components link with nothing, nor do those without
    a label or vec_id; vectors of different lengths never link. Rows that share a vec_id count as vectors of
    their own and belong to one component. An empty table gives an empty one.
    """
    values = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), values.alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (length > 0), F.lit(False))
    rows = rows.withColumn("unit", F.when(usable, F.transform("embedding", lambda x: x / length)))
    key = [F.when(usable, F.xxhash64(F.lit(seed), "label", "embedding")).alias(f"key_{seed}") for seed in (1, 2)]
    rows, _ = save(rows.select("vec_id", "label", "unit", *key), "vectors")

    same = rows.where("unit is not null").groupBy("key_1", "key_2")
    classes = same.agg(F.min(F.struct("vec_id", "label", "unit")).alias("v"), F.count("*").alias("copies"))
    classes, _ = save(classes.select("key_1", "key_2", F.col("v.vec_id").alias("id"), "v.label", "v.unit", "copies"), "vector-classes")
    shared = vectors.sparkSession.sparkContext.broadcast(_fit_cells(classes))

    def place(batches):
        for batch in batches:
            for (label, size), group in batch.groupby(["label", batch["unit"].map(len)]):
                cells = shared.value.get((label, size), np.eye(1, size))
                for at in range(0, len(group), BLOCK):
                    some = group.iloc[at : at + BLOCK]
                    own, visits = visited_cells(np.stack(some["unit"].to_numpy()), cells, min_cosine)
                    row, cell = np.nonzero(visits)
                    row, cell = np.concatenate([np.arange(len(own)), row]), np.concatenate([own, cell])
                    out = some.iloc[row].assign(cell=cell + size * MAX_CELLS, home=np.arange(len(row)) < len(own))
                    for start in range(0, len(out), TILE):
                        yield out[["label", "cell", "home", "id", "copies", "unit"]].iloc[start : start + TILE]

    placed, _ = save(classes.select("label", "id", "copies", "unit").mapInPandas(place, PLACES), "vector-cells")
    # Tiles of the vectors at home in a cell come first, then those of its visitors, who needn't meet each other.
    scale = F.greatest(F.lit(1.0), F.max(F.size("unit")) / 64) / TILE
    tiles = placed.groupBy("label", "cell").agg(
        F.ceil(F.count_if("home") * scale).cast("int").alias("homes"), F.ceil(F.count_if(~F.col("home")) * scale).cast("int").alias("visitors")
    )
    tiles = tiles.where("homes > 0")
    tile = F.when(F.col("home"), F.pmod(F.xxhash64("id"), "homes")).otherwise(F.col("homes") + F.pmod(F.xxhash64("id"), "visitors"))
    dealt = placed.join(tiles, ["label", "cell"]).withColumn("tile", tile.cast("int"))
    met = F.col("homes") + F.when(F.col("home"), F.col("visitors")).otherwise(0)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
    dealt = dealt.withColumn("row", F.least("tile", "other")).withColumn("column", F.greatest("tile", "other"))
    dealt = dealt.withColumn("second", F.col("tile") > F.col("other"))
    dealt = dealt.select("label", "cell", "row", "column", "second", "id", "copies", "unit")
    found = dealt.groupBy("label", "cell", "row", "column").applyInPandas(
        lambda group: _link_tiles(group, min_cosine), "id long, links long, least long"
    )
    found, _ = save(found, "vector-links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    counted = classes.join(links, "id", "left").select(
        "key_1", "key_2", "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    counted, _ = save(rows.select("vec_id", "key_1", "key_2").join(counted, ["key_1", "key_2"], "left"), "linked-vectors")
    edges = found.select(F.col("id").alias("a"), F.col("least").alias("b")).union(counted.select("vec_id", "id"))
    return with_components(counted.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links")), edges, "vec_id")


def grouped_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every vector."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
