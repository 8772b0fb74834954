"""Line-level deduplication that can take documents back.

The index is exact: one row for each line key and document that holds it. Keys held by
enough documents are also kept in cuckoo filters, one for each shard of the key space. Finding the repeated lines of a set of documents asks the filters first, so only
lines that are very likely repeated meet the exact table. Adding or deleting documents
changes the table and puts keys into the filters, or takes them out, as their number of
documents crosses the limit. A filter without room for them is built anew from the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from salesengine.llm.cuckoo import CuckooFilter
from salesengine.llm.words import chunks
from salesengine.session import save

MIN_CHARS = 20
MIN_DOCS = 3
SHARD_ROWS = 1 << 20
_BLANKS = b" \t\n\x0b\x0c\r"
KEY = ["key_high", "key_low"]


def _line_key(line: bytes, min_chars: int) -> bytes | None:
    """A 128-bit hash of the line without outer blanks and ASCII case; None if it is too short."""
    key = line.strip(_BLANKS).lower()
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


def _postings_task(batches: Iterable[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(iter(batches), "text"):
        ids: list[int] = []
        keys: list[bytes] = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            lines = (text.as_py() or "").encode().split(b"\n")
            found = {key for line in lines if (key := _line_key(line, min_chars))}
            keys += found
            ids += [doc_id] * len(found)
        halves = np.frombuffer(b"".join(keys), dtype="<i8").reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())], names=["doc_id", *KEY]
        )


def line_postings(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Each line key and each document that holds it, once. Documents without a doc_id hold none."""
    found = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return found.mapInArrow(lambda b: _postings_task(b, min_chars), "doc_id long, key_high long, key_low long").distinct()


def _filter_of(keys: np.ndarray) -> CuckooFilter:
    room = 2 * len(keys)
    while len((one := CuckooFilter.sized(room)).add(keys)):
        room *= 2
    return one


def _changed_filter(key: tuple, held: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """A shard's filter after the changes; null if it must be built anew.

    A shard never has several: a key might then be taken out of one that only holds an equal fingerprint.
    """
    new, old = (changes.loc[changes["added"] == x, "key_high"].to_numpy() for x in (True, False))
    one = CuckooFilter.from_bytes(held["filter"].iat[0]) if len(held) == 1 else None
    if one:
        one.remove(old)
        crowded = np.count_nonzero(one.table) + len(new) > 0.9 * one.table.size  # adding to it would take long
        one = None if crowded or len(one.add(new)) else one
    elif not len(held):
        one = _filter_of(new)
    return pd.DataFrame({"shard": [key[0]], "filter": [one.to_bytes() if one else None]})


def _new_filter(key: tuple, references: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"shard": [key[0]], "filter": [_filter_of(references["key_high"].to_numpy()).to_bytes()]})


def _maybe_repeated(key: tuple, lines: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    hashes, found = lines["key_high"].to_numpy(), np.zeros(len(lines), dtype=bool)
    for table in filters["filter"]:
        found |= CuckooFilter.from_bytes(table).contains(hashes)
    return lines.loc[found, [*KEY, "doc_id"]]


@dataclass(frozen=True)
class LineIndex:
    """Which documents hold which lines, and filters of the keys that at least ``min_docs`` hold.

    An index is never changed in place: ``add`` and ``delete`` return a new one.
    """

    postings: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int
    min_chars: int

    @classmethod
    def of(cls, docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> LineIndex:
        """Index ``docs`` (doc_id, text)."""
        postings, _ = save(line_postings(docs, min_chars), "line-postings")
        no_filters = docs.sparkSession.createDataFrame([], "shard long, filter binary")
        shards = max(16, math.ceil(postings.count() / SHARD_ROWS))
        empty = cls(postings, no_filters, shards, min_docs, min_chars)
        return empty._with(postings, empty.references().withColumn("added", F.lit(True)))

    def _shard(self) -> Column:
        return F.pmod("key_low", F.lit(self.shards))

    def references(self, postings: DataFrame | None = None) -> DataFrame:
        """Keys that at least ``min_docs`` documents hold: their number, and the largest doc_id."""
        held = (postings or self.postings).groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        return held.where(F.col("n_docs") >= self.min_docs)

    def _with(self, postings: DataFrame, changes: DataFrame) -> LineIndex:
        by_shard = changes.select(self._shard().alias("shard"), "key_high", "added").groupBy("shard")
        filters = self.filters.groupBy("shard").cogroup(by_shard).applyInPandas(_changed_filter, "shard long, filter binary")
        filters, _ = save(filters, "line-filters")
        full = filters.where("filter is null").select("shard")
        if not full.isEmpty():
            held = self.references(postings).select(self._shard().alias("shard"), "key_high").join(full, "shard", "left_semi")
            anew = held.groupBy("shard").applyInPandas(_new_filter, "shard long, filter binary")
            filters, _ = save(filters.where("filter is not null").union(anew), "line-filters")
        return LineIndex(postings, filters, self.shards, self.min_docs, self.min_chars)

    def _moved_to(self, postings: DataFrame, touched: DataFrame) -> LineIndex:
        """The index over ``postings``, where only keys in ``touched`` have other documents than before."""
        keys = touched.select(*KEY).distinct()
        before, after = (self.references(p.join(keys, KEY, "left_semi")) for p in (self.postings, postings))
        changes = after.join(before, KEY, "left_anti").select(*KEY, F.lit(True).alias("added"))
        return self._with(postings, changes.union(before.join(after, KEY, "left_anti").select(*KEY, F.lit(False))))

    def add(self, docs: DataFrame) -> LineIndex:
        """The index with more documents; those that it already holds change nothing."""
        new, _ = save(line_postings(docs, self.min_chars).join(self.postings, [*KEY, "doc_id"], "left_anti"), "line-postings")
        return self._moved_to(self.postings.unionByName(new), new)

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """The index without the documents whose ``doc_id`` is in ``doc_ids``."""
        ids = doc_ids.select("doc_id").distinct()
        left, _ = save(self.postings.join(ids, "doc_id", "left_anti").select(*self.postings.columns), "line-postings")
        return self._moved_to(left, self.postings.join(ids, "doc_id", "left_semi"))

    def repeated_lines(self, postings: DataFrame) -> DataFrame:
        """Of the lines in ``postings``, those to drop: held by enough documents, this not the largest."""
        by_shard = postings.withColumn("shard", self._shard())
        # a line that most documents share fills its shard, so large shards are dealt out by document as well
        largest = by_shard.groupBy("shard").count().agg(F.max("count")).first()[0] or 1
        deals = math.ceil(largest / SHARD_ROWS)
        lines = by_shard.withColumn("deal", F.pmod(F.xxhash64("doc_id"), F.lit(deals))).groupBy("shard", "deal")
        filters = self.filters.withColumn("deal", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(deals - 1).cast("long"))))
        likely = lines.cogroup(filters.groupBy("shard", "deal")).applyInPandas(
            _maybe_repeated, "key_high long, key_low long, doc_id long"
        )
        return likely.join(self.references(), KEY).where("doc_id < keeper").select("doc_id", *KEY)


def _drop_task(batches: Iterable[pa.RecordBatch], min_chars: int, columns: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(iter(batches), "text"):
        texts, n_lines, n_dropped = [], [], []
        for text, high, low in zip(*(batch.column(c) for c in ("text", "_drop_high", "_drop_low")), strict=True):
            text = text.as_py() or ""
            lines = text.encode().split(b"\n") if high.is_valid else []
            n_lines.append(len(lines) or text.count("\n") + 1)
            if lines:
                drop = {x.tobytes() for x in np.array([high.as_py(), low.as_py()], dtype="<i8").T}
                lines = [line for line in lines if _line_key(line, min_chars) not in drop]
                text = b"\n".join(lines).decode()
            n_dropped.append(n_lines[-1] - len(lines) if high.is_valid else 0)
            texts.append(text)
        kept = {c: batch.column(c) for c in columns}
        kept |= {"text": pa.array(texts, pa.string()), "n_lines": pa.array(n_lines, pa.int64())}
        yield pa.RecordBatch.from_pydict(kept | {"n_dropped": pa.array(n_dropped, pa.int64())})


def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Drop lines that many documents share, except from the document with the largest doc_id.

    Lines are compared without outer blanks and ASCII case. Those shorter than ``min_chars`` code points,
    or held by fewer than ``min_docs`` documents, stay. Returns ``docs`` with the new ``text``, and with
    ``n_lines`` (before) and ``n_dropped``; columns of those names are replaced.

    A null or empty text is one empty line. Rows that share a doc_id are one document. Rows without a
    doc_id keep all lines and don't count. An empty table gives an empty one.
    """
    docs = docs.drop("n_lines", "n_dropped")
    index = LineIndex.of(docs, min_docs, min_chars)
    drops = index.repeated_lines(index.postings).groupBy(F.col("doc_id").alias("_drop_doc"))
    drops = drops.agg(F.collect_list(F.struct(*KEY)).alias("_drop"))
    drops = drops.select("_drop_doc", F.col("_drop.key_high").alias("_drop_high"), F.col("_drop.key_low").alias("_drop_low"))
    schema = StructType([*docs.schema.fields]).add("n_lines", LongType()).add("n_dropped", LongType())
    columns = docs.columns
    joined = docs.join(drops, F.col("doc_id") == F.col("_drop_doc"), "left").drop("_drop_doc")
    return joined.mapInArrow(lambda b: _drop_task(b, min_chars, columns), schema)


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses to repetition, and the SHA-256 of what stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").cast("long"), "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
