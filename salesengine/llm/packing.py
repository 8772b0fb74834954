"""Hierarchical packing of documents into sequences of several context sizes.

Every document is cut into whole windows of the longest context and a rest. The rest is
routed to the smallest context size that holds it. Windows are packed from the longest
size down; what a document leaves free in its window is filled with the longest shorter
documents that fit, and at last with the beginning of one that doesn't. So windows are full,
apart from one at most in each task.

Packing runs where the documents are read: no shuffle, and no more than ``POOL_TOKENS``
of ids in memory besides the longest document.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesengine.llm.tokens import default_tokenizer, encoder

CONTEXT_SIZES = (256, 512, 1024, 2048, 4096)
POOL_TOKENS = 1 << 21
STEP_TOKENS = 1 << 16
END_OF_DOCUMENT = 2

Piece = tuple[int, int, int]  # document in the pool, first id, number of ids
PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("context_size", pa.int32()),
        ("step_group", pa.int64()),
        ("ids", pa.binary()),
    ]
)


def pack_pieces(pieces: list[Piece], sizes: tuple[int, ...]) -> Iterator[tuple[int, list[Piece]]]:
    """Pack pieces into windows ``(context size, pieces)``; only the last one may have a gap."""
    longest = sizes[-1]
    rest: list[tuple[int, int, int]] = []  # number of ids, document, first id
    for doc, start, length in pieces:
        while length >= longest:
            yield longest, [(doc, start, longest)]
            start, length = start + longest, length - longest
        if length:
            rest.append((length, doc, start))
    rest.sort()
    while rest:
        length, doc, start = rest.pop()
        size = sizes[bisect.bisect_left(sizes, length)]
        window, gap = [(doc, start, length)], size - length
        while gap and rest:
            at = bisect.bisect_right(rest, (gap, float("inf"), 0)) - 1
            length, doc, start = rest.pop(max(at, 0))
            taken = min(length, gap)
            window.append((doc, start, taken))
            gap -= taken
            if taken < length:
                bisect.insort(rest, (length - taken, doc, start + taken))
        yield size, window


def split_rest(window: list[Piece], sizes: tuple[int, ...]) -> Iterator[tuple[int, list[Piece]]]:
    """Cut a window with a gap into full windows of smaller sizes, and one with the little that is left."""
    left = list(reversed(window))
    for size in reversed(sizes):
        while sum(p[2] for p in left) >= size:
            out, gap = [], size
            while gap:
                doc, start, length = left.pop()
                taken = min(length, gap)
                out.append((doc, start, taken))
                gap -= taken
                if taken < length:
                    left.append((doc, start + taken, length - taken))
            yield size, out
    if left:
        yield sizes[-1], left[::-1]


def _pack_task(
    batches: Iterable[pa.RecordBatch], path: str, sizes: tuple[int, ...], end_id: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    encode, end = encoder(path).encode, end_id.to_bytes(4, "little")
    sequence = TaskContext.get().partitionId() << 36
    step = {size: [TaskContext.get().partitionId() << 36 | k << 32, 0] for k, size in enumerate(sizes)}
    docs: list[tuple[int, bytes]] = []
    pieces: list[Piece] = []

    def rows(windows: list[tuple[int, list[Piece]]]) -> Iterator[pa.RecordBatch]:
        nonlocal sequence
        out: list[tuple] = []
        for group in step.values():  # a pool's cheapest windows don't join the costliest of the one before
            if group[1]:
                group[:] = [group[0] + 1, 0]
        # windows of one size and like attention cost are neighbours, so those of a step take as long as each other
        for size, window in sorted(windows, key=lambda w: (w[0], sum(p[2] ** 2 for p in w[1]))):
            group = step[size]
            if group[1] >= STEP_TOKENS:
                group[:] = [group[0] + 1, 0]
            group[1] += size
            offset = 0
            for doc, start, length in window:
                ids = docs[doc][1][4 * start : 4 * (start + length)]
                total = len(docs[doc][1]) // 4
                out.append(
                    (docs[doc][0], start, length, zlib.crc32(ids), total, sequence, offset, size, group[0])
                    + (ids if with_ids else None,)
                )
                offset += length
            sequence += 1
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(zip(*out, strict=True), PIECES, strict=True)], schema=PIECES
            )

    held = 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            ids = encode(text.as_py()) + end
            pieces.append((len(docs), 0, len(ids) // 4))
            docs.append((doc_id, ids))
            held += len(ids) // 4
            if held >= POOL_TOKENS:
                *full, (size, last) = pack_pieces(pieces, sizes)
                if sum(p[2] for p in last) == size:
                    full, last = [*full, (size, last)], []
                yield from rows(full)
                docs = [docs[p[0]] for p in last]
                pieces = [(i, p[1], p[2]) for i, p in enumerate(last)]
                held = sum(p[2] for p in last)
    if pieces:
        *full, (size, last) = pack_pieces(pieces, sizes)
        yield from rows([*full, *split_rest(last, sizes)])
    encoder(path).words.forget()  # the worker may go on to other work


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    context_sizes: tuple[int, ...] = CONTEXT_SIZES,
    end_id: int = END_OF_DOCUMENT,
    with_ids: bool = True,
) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) and return one row per piece of a document.

    ``start`` and ``length`` say which of the document's ids the piece holds, ``sequence_id``
    and ``offset`` where it lies. ``context_size`` is the window's length, ``step_group`` names
    windows of one size and similar attention cost that make up a training step of about
    ``STEP_TOKENS``. ``ids`` are little-endian unsigned 32-bit integers, null without ``with_ids``.

    A null or empty text is packed as its end id alone. Rows that share a doc_id, or have none, are
    packed as documents of their own. Other columns are ignored. An empty table gives no rows.
    """
    path = tokenizer_path or default_tokenizer()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _pack_task(batches, path, context_sizes, end_id, with_ids),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
        "offset long, context_size int, step_group long, ids binary",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of all documents lies in the packed sequences, with a checksum of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").cast("long"), "text")
    return pack_documents(docs, with_ids=False).drop("ids")
