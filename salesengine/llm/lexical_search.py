"""Ranked search for many queries at once, with exact integer scores.

Documents are kept as counts of the terms that the queries use, in blocks of ``BLOCK`` rows. Terms belong to
``OWNERS``: the first owner holds the rarest ones, the last owner those that most documents have. A bundle of
queries passes from owner to owner. For each query and block it carries a sparse accumulator, to which an
owner adds its terms' contributions (a cogroup by block). On the way, documents go that can't reach
a query's best ``k`` any more, whatever the later owners add; so the frequent terms meet few of them.

The idea of passing accumulators along follows Moffat, Webber, Zobel and Baeza-Yates, "A pipelined
architecture for distributed text query evaluation" (2007).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesengine.llm.words import ALPHANUMERIC, chunks, hash_words, text_bytes
from salesengine.session import save

BEST = 20
OWNERS = 4
BLOCK_BITS = 14
BLOCK = 1 << BLOCK_BITS
#: Queries with more text than this are answered in several bundles.
BUNDLE_BYTES = 1 << 22

COUNTS = "row long, doc_id long, n_terms long, terms array<int>, counts array<int>"
POSTINGS = "owner int, block long, places array<int>, terms array<int>, gains array<long>"
ACCUMULATORS = "block long, query int, places array<int>, scores array<long>, best array<long>"
FOUND = "query int, doc_id long, score long"


def _lists(first: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, kind))


def _counts_task(batches: Iterable[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many terms each text has, and how often those of the vocabulary."""
    for batch in chunks(iter(batches), "text"):
        words = hash_words(*text_bytes(batch.column("text")), ALPHANUMERIC)
        totals = np.diff(words.first)
        codes = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
        known = vocabulary[codes] == words.hashes
        text = np.repeat(np.arange(len(totals)), totals)
        keys, counts = np.unique(text[known] << 32 | codes[known], return_counts=True)
        first = np.searchsorted(keys, np.arange(len(totals) + 1) << 32)
        columns = [batch.column("row"), batch.column("doc_id"), pa.array(totals, pa.int64())]
        columns += [_lists(first, keys & 0xFFFFFFFF, pa.int32()), _lists(first, counts, pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "n_terms", "terms", "counts"])


class Collection(NamedTuple):
    """The number of documents that have terms, and the number of all their terms."""

    documents: int
    terms: int

    def gains(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The place in the batch, the term and the gain (without the term's weight) of every count."""
        counts, terms = (batch.column(c) for c in ("counts", "terms"))
        place = np.repeat(np.arange(batch.num_rows), np.diff(counts.offsets.to_numpy()))
        length = 75 + 25 * batch.column("n_terms").to_numpy() * self.documents // self.terms
        tf = counts.flatten().to_numpy().astype(np.int64)
        return place, terms.flatten().to_numpy(), 1_000_000_000 * tf // (1000 * tf + 12 * length[place])

    def weight(self, holding: int) -> int:
        """The weight of a term that so many documents hold."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holding + 1)))


def _terms_task(batches: Iterable[pa.RecordBatch], collection: Collection, size: int) -> Iterator[pa.RecordBatch]:
    """In how many of these documents each term stands, and its highest gain."""
    holding, highest = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
    for batch in batches:
        _, terms, gains = collection.gains(batch)
        holding += np.bincount(terms, minlength=size)
        np.maximum.at(highest, terms, gains)
    used = np.flatnonzero(holding)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(holding[used]), pa.array(highest[used])], names=["term", "holding", "highest"])


def _postings_task(batches: Iterable[pa.RecordBatch], collection: Collection, weights: np.ndarray, owners: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Postings by owner and block, each with the term's contribution to a document's score."""
    for batch in batches:
        place, terms, gains = collection.gains(batch)
        rows = batch.column("row").to_numpy()[place]
        key = (rows >> BLOCK_BITS) * OWNERS + owners[terms]
        order = np.argsort(key, kind="stable")
        key, places, terms, gains = key[order], (rows & (BLOCK - 1))[order], terms[order], (gains * weights[terms])[order]
        first = np.append(np.flatnonzero(np.diff(key, prepend=-1)), len(key))
        key = key[first[:-1]]
        columns = [pa.array(key % OWNERS, pa.int32()), pa.array(key // OWNERS)]
        columns += [_lists(first, places, pa.int32()), _lists(first, terms, pa.int32()), _lists(first, gains, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["owner", "block", "places", "terms", "gains"])


class Bundle(NamedTuple):
    """Queries on their way: the terms that one owner holds, and what later owners can add at most."""

    first: np.ndarray  # where each query's terms begin
    terms: np.ndarray
    repeats: np.ndarray
    later: np.ndarray
    least: np.ndarray  # a score that k documents of any block are known to reach


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return table.column(column).combine_chunks().flatten().to_numpy()


def _accumulators(carried: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The places and scores that each query carries."""
    first = np.concatenate([[0], np.cumsum(carried.column("places").combine_chunks().value_lengths().to_numpy(zero_copy_only=False))])
    places, scores = _flat(carried, "places"), _flat(carried, "scores")
    return {q: (places[a:b], scores[a:b]) for q, a, b in zip(carried.column("query").to_pylist(), first[:-1], first[1:], strict=True)}


def _visit(block: int, carried: pa.Table, postings: pa.Table, bundle: Bundle, k: int) -> pa.Table:
    """Add an owner's contributions to the accumulators of a block, and drop documents without a chance."""
    terms = _flat(postings, "terms")
    order = np.argsort(terms, kind="stable")
    terms, places, gains = terms[order], _flat(postings, "places")[order], _flat(postings, "gains")[order]
    starts, ends = np.searchsorted(terms, bundle.terms), np.searchsorted(terms, bundle.terms, side="right")
    held = _accumulators(carried)
    out: dict[str, list] = {name: [] for name in ("block", "query", "places", "scores", "best")}
    scores = np.zeros(BLOCK, dtype=np.int64)
    for query in range(len(bundle.later)):
        if query in held:
            scores[held[query][0]] = held[query][1]
        for t in range(bundle.first[query], bundle.first[query + 1]):
            own = slice(starts[t], ends[t])
            scores[places[own]] += bundle.repeats[t] * gains[own]  # a term stands once for each document
        met = np.flatnonzero(scores)
        if not len(met):
            continue
        found = scores[met]
        scores[met] = 0
        best = np.sort(np.partition(found, len(found) - k)[-k:] if len(found) > k else found)
        least = max(bundle.least[query], best[0] if len(best) == k else 0)
        kept = found + bundle.later[query] >= least
        if kept.any():
            for name, value in zip(out, (block, query, met[kept], found[kept], best), strict=True):
                out[name].append(value)
    kinds = (pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()))
    return pa.table({name: pa.array(values, kind) for (name, values), kind in zip(out.items(), kinds, strict=True)})


def _visitor(bundle: Broadcast, k: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    return lambda key, carried, postings: _visit(key[0].as_py(), carried, postings, bundle.value, k)


def _select(carried: pa.Table, ids: pa.Table, k: int) -> pa.Table:
    """The best ``k`` documents of a block for each query, equal scores by doc_id."""
    doc_of = np.zeros(BLOCK, dtype=np.int64)
    doc_of[ids.column("row").to_numpy() & (BLOCK - 1)] = ids.column("doc_id").to_numpy()
    out: list[list[np.ndarray]] = [[], [], []]
    for query, (places, scores) in _accumulators(carried).items():
        docs = doc_of[places]
        best = np.lexsort((docs, -scores))[:k]
        for column, values in zip(out, (np.full(len(best), query), docs[best], scores[best]), strict=True):
            column.append(values)
    columns = [np.concatenate(c) if c else np.zeros(0, dtype=np.int64) for c in out]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64()), strict=True)], names=["query", "doc_id", "score"])


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_bundle(docs: DataFrame, texts: list[str], k: int) -> DataFrame:
    """``query`` (the place in ``texts``), ``rank``, ``doc_id`` and ``score``."""
    spark = docs.sparkSession
    words = hash_words(*text_bytes(pa.array(texts, pa.string())), ALPHANUMERIC)
    vocabulary, codes = np.unique(words.hashes, return_inverse=True)
    nothing = spark.createDataFrame([], FOUND + ", rank int")
    if not len(vocabulary):
        return nothing
    shared = spark.sparkContext.broadcast(vocabulary)
    # the row number is written down, so it stays the same when a lost task runs again
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    counted, _ = save(numbered.mapInArrow(lambda b: _counts_task(b, shared.value), COUNTS), "term-counts")
    total = counted.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    if not total[0]:
        return nothing
    collection, size = Collection(*total), len(vocabulary)

    used = counted.select("row", "n_terms", "terms", "counts").where("size(terms) > 0")
    parts = used.mapInArrow(lambda b: _terms_task(b, collection, size), "term long, holding long, highest long")
    holding, weights, highest = (np.zeros(size, dtype=np.int64) for _ in range(3))
    for term, n, gain in parts.groupBy("term").agg(F.sum("holding"), F.max("highest")).collect():  # terms of this bundle
        holding[term], weights[term] = n, collection.weight(n)
        highest[term] = gain * weights[term]
    # each owner has about four times the postings of the one before it
    order = np.argsort(holding, kind="stable")
    share = np.cumsum(holding[order]) / max(holding.sum(), 1)
    owners = np.zeros(size, dtype=np.int64)
    owners[order] = np.searchsorted(4.0 ** np.arange(1 - OWNERS, 0), share)
    postings = used.mapInArrow(lambda b: _postings_task(b, collection, weights, owners), POSTINGS)
    postings, _ = save(postings, "postings")

    query = np.repeat(np.arange(len(texts)), np.diff(words.first))
    pairs, repeats = np.unique(query << 32 | codes, return_counts=True)
    query, terms = pairs >> 32, pairs & 0xFFFFFFFF
    least = np.ones(len(texts), dtype=np.int64)
    carried = spark.createDataFrame([], ACCUMULATORS)
    for owner in range(OWNERS):
        own = owners[terms] == owner
        later = np.zeros(len(texts), dtype=np.int64)
        np.add.at(later, query, np.where(owners[terms] > owner, repeats * highest[terms], 0))
        first = np.searchsorted(query[own], np.arange(len(texts) + 1))
        visit = _visitor(spark.sparkContext.broadcast(Bundle(first, terms[own], repeats[own], later, least)), k)
        theirs = postings.where(F.col("owner") == owner).groupBy("block")
        carried, _ = save(carried.groupBy("block").cogroup(theirs).applyInArrow(visit, ACCUMULATORS), "accumulators")
        reached = carried.select("query", F.explode("best").alias("score"), F.lit(0).alias("doc_id"))
        least = least.copy()
        for row in _ranked(reached, k).where(F.col("rank") == k).collect():  # one number for each query
            least[row["query"]] = max(row["score"], 1)

    ids = counted.select("row", "doc_id", F.shiftright("row", BLOCK_BITS).alias("block"))
    found = carried.groupBy("block").cogroup(ids.groupBy("block")).applyInArrow(lambda left, right: _select(left, right, k), FOUND)
    return _ranked(found, k)


def search(docs: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` highest-scoring documents of ``docs`` (doc_id, text) for every row of ``queries`` (item_id, text).

    Terms are runs of ASCII letters, in either case, digits and characters beyond ASCII. Scores follow BM25 in
    64-bit integers, so they don't depend on the order of additions. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and
    ``score``; equal scores rank by doc_id.

    Texts that are null or empty have no terms: such a document is never found, such a query finds nothing. Rows
    of ``docs`` that share a doc_id are documents of their own; those without one are left out. Rows of ``queries`` are
    answered one by one, also when they share an item_id. An empty table on either side gives an empty result.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    queries = queries.where("text is not null").select("item_id", "text")
    bundles = math.ceil((queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BUNDLE_BYTES) or 1
    out = None
    for part in range(bundles):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(bundles)) == part).collect()
        found = _search_bundle(docs, [r["text"] for r in rows], k)
        named = [(i, r["item_id"]) for i, r in enumerate(rows)]
        items = docs.sparkSession.createDataFrame(named, f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        found = found.join(F.broadcast(items), "query").select("item_id", F.col("rank").cast("int"), "doc_id", "score")
        out = found if out is None else out.union(found)
    return out


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best documents for the text of every benchmark item."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
