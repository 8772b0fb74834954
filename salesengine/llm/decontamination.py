"""Finding and removing passages of test items in documents.

A suffix automaton of the items' words follows each document word by word and knows the
longest run that ends there. It is built from items of at most ``PART_WORDS`` words and sent
to all tasks; a larger collection is split, and documents pass one automaton after another.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesengine.llm.automaton import SuffixAutomaton
from salesengine.llm.words import ALPHANUMERIC, chunks, hash_words, text_bytes

WINDOW = 10
PART_WORDS = 1 << 20
MAX_COVERAGE = 0.5

FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("starts", pa.list_(pa.int64())),
        ("ends", pa.list_(pa.int64())),
        ("items", pa.list_(pa.int64())),
    ]
)


def automata(benchmark: DataFrame, window: int = WINDOW) -> Iterator[SuffixAutomaton]:
    """Automata of ``benchmark`` (item_id, text), each over at most about ``PART_WORDS`` words."""
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil(n_bytes / (4 * PART_WORDS)) or 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        data, offsets = text_bytes(pa.array([r["text"] for r in rows], pa.string()))
        words = hash_words(data, offsets, ALPHANUMERIC)
        each = np.split(words.hashes, words.first[1:-1]) if rows else []
        yield SuffixAutomaton(((r["item_id"], w) for r, w in zip(rows, each, strict=True)), window)


def _find_task(batches: Iterable[pa.RecordBatch], automaton: Broadcast, first: bool) -> Iterator[pa.RecordBatch]:
    for batch in chunks(iter(batches), "text"):
        words = hash_words(*text_bytes(batch.column("text")), ALPHANUMERIC)
        earlier = [None] * batch.num_rows if first else batch.column("_found").to_pylist()
        found = []
        for i, old in enumerate(earlier):
            own = words.hashes[words.first[i] : words.first[i + 1]]
            spans, items = automaton.value.matches(own)
            starts, ends = [a for a, _ in spans], [b for _, b in spans]
            if old:
                starts, ends, items = old["starts"] + starts, old["ends"] + ends, items | set(old["items"])
            found.append({"n_words": len(own), "starts": starts, "ends": ends, "items": list(items)})
        columns = {c: batch.column(c) for c in batch.schema.names if c != "_found"}
        yield pa.RecordBatch.from_pydict(columns | {"_found": pa.array(found, FOUND)})


def _covered(starts: list[int], ends: list[int]) -> list[tuple[int, int]]:
    """The union of spans, which may overlap, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(zip(starts, ends, strict=True)):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], b))
        else:
            out.append((a, b))
    return out


def _remove_task(batches: Iterable[pa.RecordBatch], names: list[str], with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in chunks(iter(batches), "text"):
        data, offsets = text_bytes(batch.column("text"))
        found = batch.column("_found").to_pylist()
        spans = [_covered(x["starts"], x["ends"]) for x in found]
        words = hash_words(data, offsets, ALPHANUMERIC) if with_text and any(spans) else None
        texts = []
        for i, (text, own) in enumerate(zip(batch.column("text"), spans, strict=True)):
            if own and words:
                kept, at = [], offsets[i]
                for a, b in own:
                    a, b = words.starts[words.first[i] + a], words.ends[words.first[i] + b - 1]
                    kept.append(data[at:a].tobytes())
                    at = b
                texts.append(b"".join([*kept, data[at : offsets[i + 1]].tobytes()]).decode())
            else:
                texts.append(text.as_py())
        columns = {c: batch.column(c) for c in names} | {"text": pa.array(texts, pa.string())}
        columns["n_words"] = pa.array([x["n_words"] for x in found], pa.int64())
        columns["n_hit"] = pa.array([sum(b - a for a, b in own) for own in spans], pa.int64())
        columns["items"] = pa.array([sorted(x["items"]) for x in found], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_pydict(columns)


def remove_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, with_text: bool = True
) -> DataFrame:
    """Cut out of ``docs`` every passage that repeats ``window`` consecutive words of a test item.

    Words are runs of ASCII letters, in either case, digits and characters beyond ASCII. An item of fewer
    words counts as a whole. Returns ``docs`` with the rest as ``text`` (unchanged without ``with_text``),
    ``n_words`` before the cut, ``n_hit`` of them cut, and the ``items`` met; columns of those names are
    replaced.

    A null text has no words and stays null. Items without an id or text count for nothing. Rows that share
    a doc_id are judged one by one. An empty ``docs`` gives an empty table, an empty ``benchmark`` no cuts.
    """
    docs = docs.drop("n_words", "n_hit", "items", "_found")
    names = docs.columns
    added = StructType.fromDDL("n_words long, n_hit long, items array<long>")
    shared = [docs.sparkSession.sparkContext.broadcast(automaton) for automaton in automata(benchmark, window)]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, automaton in enumerate(shared):
            batches = _find_task(batches, automaton, not i)
        return _remove_task(batches, names, with_text)

    # all steps in one Python worker: each mapInArrow of a chain has another, which keeps its memory afterwards
    return docs.mapInArrow(task, StructType(docs.schema.fields + added.fields))


def decontaminate(docs: DataFrame, benchmark: DataFrame, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """Cut test passages out of ``docs``, and drop documents that mostly consist of them."""
    cut = remove_benchmark(docs, benchmark)
    return cut.where(F.col("n_hit") <= max_coverage * F.col("n_words")).select(*docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, how many of its words repeat test items, and which items (as a checksum)."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").cast("long"), "text")
    found = remove_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), with_text=False)
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
