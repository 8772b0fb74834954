"""Passages that documents share, found wherever they stand in a text.

Documents share a passage if ``RUN`` words in a row are the same. That also finds passages that are merely
alike: a word changed, added or left out costs two texts at least 9 shingles of 5 words, so where the sets of
shingles have a Jaccard similarity of 0.8, at least 36 common ones stand beside each such change, and 18 of
them, or ``RUN`` words, in a row.

Every run of ``RUN`` words belongs to the smallest hash among its shingles. Neighbouring runs mostly have the same one,
and together they are a piece. Equal pieces are put together by their hash, and pieces that
differ at an end by the runs that they still have in common. No two texts are compared with each other, so a
passage that most documents hold costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesengine.llm.components import components
from salesengine.llm.words import Words, chunks, hash_words, mix, text_bytes
from salesengine.session import save

RUN = 22
SHINGLE = 5

_WEIGHTS = mix(np.arange(101, 101 + RUN, dtype=np.uint64)) | np.uint64(1)


def _hashes(words: Words, size: int) -> np.ndarray:
    """A hash of ``size`` words for every place, also across texts."""
    n = len(words.hashes) - size + 1
    return mix(sum(words.hashes[i : n + i] * _WEIGHTS[i] for i in range(size)))


class Pieces(NamedTuple):
    """Pieces of many texts: ``first[i]`` to ``first[i + 1]`` are the runs of piece i."""

    pieces: np.ndarray
    anchors: np.ndarray  # the smallest shingle of each
    text: np.ndarray
    place: np.ndarray
    runs: np.ndarray
    first: np.ndarray


def _pieces(texts: pa.Array) -> Pieces | None:
    words = hash_words(*text_bytes(texts))
    if len(words.hashes) < RUN:
        return None
    shingles, runs = _hashes(words, SHINGLE), _hashes(words, RUN)
    anchors = sliding_window_view(shingles, RUN - SHINGLE + 1).argmin(axis=1) + np.arange(len(runs))
    text = np.searchsorted(words.first, np.arange(len(runs)), side="right") - 1
    inside = np.arange(len(runs)) + RUN <= words.first[text + 1]
    runs, anchors, text = runs[inside], anchors[inside], text[inside]
    if not len(runs):
        return None
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    anchors, text = anchors[first], text[first]
    pieces = mix(np.add.reduceat(mix(runs), first))
    return Pieces(pieces, shingles[anchors], text, anchors - words.first[text], runs, np.append(first, len(runs)))


def _pieces_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(iter(batches), "text"):
        if found := _pieces(batch.column("text")):
            docs = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)[found.text]
            columns = [found.pieces.view(np.int64), found.anchors.view(np.int64), docs, found.place.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["piece", "anchor", "doc_id", "place"])


def _runs_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of the pieces at each text's ``places``."""
    for batch in chunks(iter(batches), "text"):
        if found := _pieces(batch.column("text")):
            places = batch.column("places")
            wanted = pc.list_parent_indices(places).to_numpy().astype(np.int64) << 32 | pc.list_flatten(places).to_numpy()
            counts = np.diff(found.first) * np.isin(found.text << 32 | found.place, wanted)
            runs = found.runs[np.repeat(counts > 0, np.diff(found.first))]
            columns = [np.repeat(found.pieces, counts).view(np.int64), runs.view(np.int64)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["piece", "run"])


def shared_passages(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) that other documents have too.

    Returns ``doc_id``, ``place`` (a word of the piece, from 0, that begins its smallest shingle), ``first_doc`` (the
    smallest doc_id of its group) and ``removed``: whether it is not the group's first one. A group holds every
    place where a document has the piece, also several in one document. Pieces are in one group if they have ``RUN``
    words in a row in common, or are linked by others that do. Words stand between blanks, in either ASCII case.

    Null, empty and short texts have no pieces. Rows that share a doc_id are one document, and what only one
    document repeats is not shared; rows without a doc_id are left out. An empty table gives an empty one.
    """
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    found = docs.mapInArrow(_pieces_task, "piece long, anchor long, doc_id long, place int")
    ends = [f(c).alias(f"{f.__name__}_{c}") for c in ("doc_id", "piece") for f in (F.min, F.max)]
    anchors = found.groupBy("anchor").agg(*ends).where("min_doc_id < max_doc_id")
    anchors, _ = save(anchors.select("anchor", (F.col("min_piece") != F.col("max_piece")).alias("forked")), "passage-anchors")
    pieces, _ = save(found.join(anchors, "anchor").select("piece", "doc_id", "place", "forked"), "passage-pieces")

    # equal runs have the same smallest shingle, so only pieces that differ around one need a look at their runs
    forked = pieces.where("forked").groupBy("piece").agg(F.min(F.struct("doc_id", "place")).alias("at"))
    needed = forked.groupBy(F.col("at.doc_id").alias("doc_id")).agg(F.collect_list("at.place").alias("places"))
    runs = docs.join(needed, "doc_id").select("text", "places").mapInArrow(_runs_task, "piece long, run long")
    runs, _ = save(runs.distinct(), "passage-runs")
    least = runs.groupBy("run").agg(F.min("piece").alias("least"), F.max("piece").alias("most")).where("least <> most")
    groups = components(runs.join(least, "run").select(F.col("piece").alias("a"), F.col("least").alias("b")))

    held = pieces.groupBy("piece").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    held = held.join(groups, F.col("piece") == F.col("node"), "left").withColumn("group", F.coalesce("component", "piece"))
    held, _ = save(held.select("piece", "group", "first_doc", "last_doc"), "passage-groups")
    shared = held.groupBy("group").agg(F.min("first_doc").alias("first_doc"), F.max("last_doc").alias("last_doc"))
    shared = held.select("piece", "group").join(shared.where("first_doc < last_doc"), "group")
    placed = pieces.select("piece", "doc_id", "place").join(shared, "piece")
    placed, _ = save(placed.select("group", "doc_id", "place", "first_doc").distinct(), "shared-passages")
    first = placed.where("doc_id = first_doc").groupBy("group").agg(F.min("place").alias("first_place"))
    removed = (F.col("doc_id") != F.col("first_doc")) | (F.col("place") != F.col("first_place"))
    return placed.join(first, "group").select("doc_id", "place", "first_doc", removed.alias("removed"))


def documents_with_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that shares passages with others: how many pieces, how many of them go, and whose they repeat."""
    shared = shared_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return shared.groupBy("doc_id").agg(
        F.count("*").alias("n_shared"),
        F.sum(F.col("removed").cast("long")).alias("n_removed"),
        F.array_sort(F.collect_set("first_doc")).alias("first_docs"),
    )
