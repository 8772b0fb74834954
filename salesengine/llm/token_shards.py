"""Token ids in wavelet-matrix shards.

The ids of all documents, in ascending order of doc_id, are cut into shards. A shard is one
row of a Parquet table: the ids' bit-planes, and which documents they belong to. From the
bit-planes alone, ``WaveletMatrix`` reads single ids, counts an id in any range, finds its
n-th occurrence, and restores all ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesengine.llm.tokens import default_tokenizer, encoder
from salesengine.session import fresh_dir

SHARD_TOKENS = 1 << 20
END_ID = 1

SHARDS = pa.schema(
    [
        ("part", pa.int32()),
        ("start_in_part", pa.int64()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())),
        ("bits", pa.int32()),
        ("planes", pa.list_(pa.binary())),
    ]
)
SHARDS_DDL = (
    "part int, start_in_part long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "bits int, planes array<binary>"
)


class WaveletMatrix:
    """A sequence of ids as one bit-plane for each bit, the highest first.

    Each plane orders the ids stably by the bits above its own, so an id's place in the next
    plane follows from a count of the zeros or ones before it.
    """

    def __init__(self, length: int, planes: list[bytes]) -> None:
        self.length, self.planes = length, planes
        self._ranks: list[np.ndarray] = []

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build the planes of unsigned integers."""
        bits, planes, kept = max(1, int(ids.max(initial=0)).bit_length()), [], ids
        for bit in reversed(range(bits)):
            ones = (kept & kept.dtype.type(1 << bit)) != 0
            planes.append(np.packbits(ones, bitorder="little").tobytes())
            kept = kept.take(np.concatenate([np.flatnonzero(~ones), np.flatnonzero(ones)]))
        return cls(len(ids), planes)

    def _ones(self, level: int) -> np.ndarray:
        return np.unpackbits(
            np.frombuffer(self.planes[level], dtype=np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def ids(self) -> np.ndarray:
        """All ids, in order."""
        out = np.zeros(self.length, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, level in enumerate(reversed(range(len(self.planes)))):
            ones = self._ones(level)
            zeros = self.length - int(np.count_nonzero(ones))
            above = np.empty_like(out)
            above[~ones] = out[:zeros]
            above[ones] = out[zeros:] | out.dtype.type(1 << bit)
            out = above
        return out

    def _rank(self, level: int, at: int) -> int:
        """Ones before place ``at`` of a plane: a sum for each byte, made once, and the bits of one byte."""
        if not self._ranks:
            planes = [np.frombuffer(p, dtype=np.uint8) for p in self.planes]
            self._ranks = [np.concatenate([[0], np.cumsum(np.bitwise_count(p), dtype=np.int64)]) for p in planes]
        last = self.planes[level][at >> 3] & ((1 << (at & 7)) - 1) if at & 7 else 0
        return int(self._ranks[level][at >> 3]) + last.bit_count()

    def _zeros(self, level: int) -> int:
        return self.length - self._rank(level, self.length)

    def access(self, at: int) -> int:
        """The id at a place."""
        out = 0
        for level in range(len(self.planes)):
            bit = self.planes[level][at >> 3] >> (at & 7) & 1
            ones = self._rank(level, at)
            at = self._zeros(level) + ones if bit else at - ones
            out = out << 1 | bit
        return out

    def rank(self, token: int, to: int) -> int:
        """How often an id occurs before place ``to``."""
        if token >> len(self.planes):
            return 0
        first = 0
        for level in range(len(self.planes)):
            a, b = self._rank(level, first), self._rank(level, to)
            if token >> (len(self.planes) - 1 - level) & 1:
                first, to = self._zeros(level) + a, self._zeros(level) + b
            else:
                first, to = first - a, to - b
        return to - first

    def select(self, token: int, n: int) -> int:
        """The place of an id's n-th occurrence, counted from 0."""
        if not 0 <= n < self.rank(token, self.length):
            raise IndexError(f"id {token} has no occurrence {n}")
        low, high = 0, self.length
        while low < high:
            middle = (low + high) // 2
            if self.rank(token, middle + 1) > n:
                high = middle
            else:
                low = middle + 1
        return low


def _write_task(batches: Iterable[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode, end, part, done = encoder(path).encode, end_id.to_bytes(4, "little"), TaskContext.get().partitionId(), 0
    doc_ids: list[int | None] = []
    encoded: list[bytes] = []

    def shard() -> pa.RecordBatch:
        nonlocal done
        ids = np.frombuffer(b"".join(encoded), dtype="<u4")
        matrix = WaveletMatrix.of(ids.astype(np.uint16) if ids.max() < 1 << 16 else ids)
        row = (part, done, len(ids), doc_ids, [len(x) // 4 for x in encoded], len(matrix.planes), matrix.planes)
        done += len(ids)
        return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, SHARDS, strict=True)], schema=SHARDS)

    held = 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            doc_ids.append(doc_id)
            encoded.append(encode(text.as_py()) + end)
            held += len(encoded[-1]) // 4
            if held >= SHARD_TOKENS:
                yield shard()
                doc_ids, encoded, held = [], [], 0
    if doc_ids:
        yield shard()


def write_token_shards(docs: DataFrame, folder: str, tokenizer_path: str | None = None, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) and write the shards to a new ``folder``.

    Each document's ids end with ``end_id``; a null or empty text has no others. Documents that share
    a doc_id lie next to each other, in the order of their texts; those without one come first.
    Other columns are ignored. An empty table gives a folder without shards.
    """
    path = tokenizer_path or default_tokenizer()
    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(lambda batches: _write_task(batches, path, end_id), SHARDS_DDL)
        .write.option("compression", "zstd")
        .parquet(folder)
    )


def _read_task(batches: Iterable[pa.RecordBatch], with_ids: bool) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "n_tokens", "ids_crc32", "ids"]
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            packed = WaveletMatrix(row["n_tokens"], row["planes"]).ids().astype("<u4").tobytes()
            ends = np.cumsum(row["doc_tokens"])
            starts = ends - row["doc_tokens"]
            each = [packed[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["start"], pa.int64()),
                    pa.array(row["doc_tokens"], pa.int64()),
                    pa.array([zlib.crc32(x) for x in each], pa.int64()),
                    pa.array(each if with_ids else [None] * len(each), pa.binary()),
                ],
                names=names,
            )


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shards, with ``start``: how many ids lie before each in the whole table."""
    shards = spark.read.schema(SHARDS_DDL).parquet(folder)
    # one row for each task that wrote shards, so this side is as small as Spark's own list of tasks
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    joined = shards.join(F.broadcast(before), "part")
    return joined.withColumn("start", F.col("before") + F.col("start_in_part")).drop("before")


def read_token_shards(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Restore every document's ids from the shards in ``folder``.

    ``start`` counts the ids of all documents before it. ``ids`` are little-endian unsigned 32-bit
    integers, null without ``with_ids``; ``ids_crc32`` is their checksum.
    """
    shards = read_shards(spark, folder).select("start", "n_tokens", "doc_ids", "doc_tokens", "planes")
    return shards.mapInArrow(
        lambda batches: _read_task(batches, with_ids),
        "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary",
    )


def find_token(spark: SparkSession, folder: str, token: int) -> DataFrame:
    """Every place of an id in the whole table, read off the bit-planes: ``place``."""

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix = WaveletMatrix(row["n_tokens"], row["planes"])
                found = [row["start"] + matrix.select(token, n) for n in range(matrix.rank(token, row["n_tokens"]))]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], names=["place"])

    return read_shards(spark, folder).select("start", "n_tokens", "planes").mapInArrow(places, "place long")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, read them back, and return each document's place and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").cast("long"), "text")
    folder = fresh_dir(spark, "token-shards")
    write_token_shards(docs, folder)
    return read_token_shards(spark, folder, with_ids=False).drop("ids")
