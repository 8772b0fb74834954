"""Near-duplicate documents: MinHash bands, odd sketches, and a check on whole shingle sets.

1. Each document's distinct word shingles give ``BANDS`` x ``ROWS`` MinHash samples. Documents that
   agree on all rows of a band meet in a bucket. The samples are also folded into an odd
   sketch, a bitmap in which each sample flips one bit: the number of bits in which two
   sketches differ tells how many samples differ.
2. Documents with equal sets become one class. In each bucket all classes are compared with
   one leader, the one that meets most others; this ties large groups together with one
   comparison for each member.
3. Classes that still share a bucket but no component are compared by their sketches, in tiles
   of a bucket, and only pairs that may be similar enough go on. A second bitmap, in which each shingle
   flips a bit, tells pairs just below the limit apart.
4. Every link is confirmed on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesengine.llm.components import components, with_components
from salesengine.llm.words import chunks, hash_words, mix, shingles, text_bytes
from salesengine.session import save

BANDS, ROWS = 20, 4
SKETCH_WORDS = 4
PARITY_WORDS = 16
TILE = 512
#: Standard deviations of the sketch distance that a pair at the wanted similarity may lie above its mean.
SLACK = 4.5

FEATURES = "doc_id long, n_shingles long, set_sum long, set_xor long, bands array<long>, sketch array<long>, parity array<long>"
_SAMPLES = BANDS * ROWS
_FLIPS, _FACTORS = (mix(np.arange(1 + k, _SAMPLES + 1 + k, dtype=np.uint64)) | np.uint64(1) for k in (0, 1000))


def _features_task(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(iter(batches), "text"):
        sets, first = shingles(hash_words(*text_bytes(batch.column("text"))), size)
        counts = np.diff(first)
        full = np.flatnonzero(counts)
        if not len(full):
            sets, at = np.zeros(1, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        else:
            at = first[full]
        samples = np.empty((_SAMPLES, len(full)), dtype=np.uint64)
        if len(full):
            for k in range(_SAMPLES):
                np.minimum.reduceat((sets ^ _FLIPS[k]) * _FACTORS[k], at, out=samples[k])
        numbers = np.arange(_SAMPLES, dtype=np.uint64)[:, None]
        samples = mix(samples + numbers * np.uint64(0x9E3779B97F4A7C15))  # equal values of different samples differ
        bands = mix(samples.reshape(BANDS, ROWS, -1).sum(axis=1, dtype=np.uint64))
        sketch = np.zeros((len(full), SKETCH_WORDS), dtype=np.uint64)
        bit = samples % np.uint64(64 * SKETCH_WORDS)
        for row in bit:
            sketch[np.arange(len(full)), (row >> np.uint64(6)).astype(int)] ^= np.uint64(1) << (row & np.uint64(63))
        doc = np.repeat(np.arange(len(full)), counts[full])
        places = doc * 64 * PARITY_WORDS + (mix(sets[: len(doc)]) % np.uint64(64 * PARITY_WORDS)).astype(np.int64)
        odd = np.bincount(places, minlength=len(full) * 64 * PARITY_WORDS).astype(np.uint8) & 1
        parity = np.packbits(odd).view(np.uint64)
        sums, xors = np.zeros((2, batch.num_rows), dtype=np.uint64)
        if len(full):
            sums[full], xors[full] = np.add.reduceat(sets, at), np.bitwise_xor.reduceat(mix(sets), at)
        arrays = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(sums.view(np.int64)), pa.array(xors.view(np.int64))]
        for values, width in ((bands.T, BANDS), (sketch, SKETCH_WORDS), (parity, PARITY_WORDS)):
            offsets = np.concatenate([[0], np.cumsum(np.where(counts > 0, width, 0))]).astype(np.int32)
            arrays.append(pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(values).ravel().view(np.int64))))
        yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_shingles", "set_sum", "set_xor", "bands", "sketch", "parity"])


def largest_distance(similarity: float) -> int:
    """The most bits in which the odd sketches of two sets of this Jaccard similarity differ, but for rare chance."""
    bits = 64 * SKETCH_WORDS
    changed = 2 * _SAMPLES * (1 - similarity) + SLACK * 2 * (_SAMPLES * similarity * (1 - similarity)) ** 0.5
    mean = bits / 2 * (1 - (1 - 2 / bits) ** changed)
    return int(mean + SLACK * mean**0.5 / 2)


def _sets_task(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(iter(batches), "text"):
        sets, first = shingles(hash_words(*text_bytes(batch.column("text"))), size)
        each = [sets[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(each, pa.binary())], names=["doc_id", "set"])


def _confirm_task(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        similar = []
        for one, other in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
            one, other = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (one, other))
            if 100 * min(len(one), len(other)) < percent * max(len(one), len(other)):
                similar.append(False)
                continue
            both = np.sort(np.concatenate([one, other]), kind="stable")
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            similar.append(100 * common >= percent * (len(one) + len(other) - common))
        yield batch.select(["a", "b"]).filter(pa.array(similar))


def confirmed(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Of the pairs ``a``, ``b`` of doc_ids, those whose whole shingle sets are similar enough."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = docs.join(needed, "doc_id", "left_semi").mapInArrow(lambda b: _sets_task(b, size), "doc_id long, set binary")
    sets, _ = save(sets, "shingle-sets")
    with_sets = pairs.join(sets.toDF("b", "set_b"), "b").join(sets.toDF("a", "set_a"), "a")
    links = with_sets.select("a", "b", "set_a", "set_b").mapInArrow(lambda b: _confirm_task(b, percent), "a long, b long")
    return save(links, "similar-pairs")[0]


def _tiles(members: Column) -> Column:
    return F.greatest(F.ceil(members / TILE), F.lit(1)).cast("long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Words are what stands between blanks, in either ASCII case. A document of fewer than ``shingle_words``
    words has one shingle, all of it. ``docs`` has ``doc_id`` and ``text``; returned are ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest doc_id that links lead to) and ``kept`` (whether that is
    its own), a row for each row of ``docs``.

    Documents without words, or with a null text, have no shingles and no links. Rows that share a doc_id
    are one document with several texts. Rows without a doc_id have no links and no component. An empty
    table gives an empty one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    features, _ = save(docs.mapInArrow(lambda b: _features_task(b, shingle_words), FEATURES), "document-sketches")
    of_set = ["n_shingles", "set_sum", "set_xor"]
    known = features.where("n_shingles > 0 and doc_id is not null")
    classes = known.groupBy(*of_set).agg(F.min(F.struct("doc_id", "bands", "sketch", "parity")).alias("first"))
    classes, _ = save(classes.select(*of_set, "first.*"), "document-classes")
    representative = classes.select(*of_set, F.col("doc_id").alias("b"))
    copies = known.select("doc_id", *of_set).join(representative, of_set).where("doc_id <> b").select(F.col("doc_id").alias("a"), "b")

    buckets = classes.select("doc_id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members, _ = save(buckets.join(shared, "bucket"), "shared-buckets")
    # the text that others were made from meets more of them than they meet each other, so it leads its buckets
    met = members.groupBy("doc_id").agg(F.sum("members").alias("met"))
    led = members.join(met, "doc_id").groupBy("bucket").agg(F.max(F.struct("met", (-F.col("doc_id")).alias("last"))).alias("most"))
    led = led.select("bucket", (-F.col("most.last")).alias("leader"))
    members, _ = save(members.join(led, "bucket"), "buckets")
    stars = members.where("doc_id <> leader").select(F.least("leader", "doc_id").alias("a"), F.greatest("leader", "doc_id").alias("b"))
    links = confirmed(docs, stars.distinct(), shingle_words, percent)

    # what the stars leave: classes in one bucket, but not yet in one component
    tied = components(links)
    placed = members.join(tied, F.col("doc_id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "doc_id"))
    placed = placed.select("bucket", "doc_id", "leader", "members", "group")
    leading = placed.where("doc_id = leader").select("bucket", F.col("group").alias("leading"))
    placed = placed.join(leading, "bucket").withColumn("other", F.col("group") != F.col("leading"))
    others = placed.where("other").groupBy("bucket").agg(F.count("*").alias("others"))
    placed = placed.join(others, "bucket").join(classes.select("doc_id", "n_shingles", "sketch", "parity"), "doc_id")
    placed, _ = save(placed, "open-buckets")
    tile = F.xxhash64("doc_id")
    every = placed.select(
        "bucket", "doc_id", "group", "other", "n_shingles", "sketch", "parity",
        F.pmod(tile, _tiles(F.col("members"))).alias("column"),
        F.explode(F.sequence(F.lit(0).cast("long"), _tiles(F.col("others")) - 1)).alias("row"),
    )
    some = placed.where("other").select(
        "bucket", "doc_id", "group", "n_shingles", "sketch", "parity",
        F.pmod(tile, _tiles(F.col("others"))).alias("row"),
        F.explode(F.sequence(F.lit(0).cast("long"), _tiles(F.col("members")) - 1)).alias("column"),
    )
    x, y = some.alias("x"), every.alias("y")

    def distance(sketch: str, words: int) -> Column:
        return sum(F.bit_count(F.col(f"x.{sketch}")[k].bitwiseXOR(F.col(f"y.{sketch}")[k])) for k in range(words))

    sizes = F.col("x.n_shingles"), F.col("y.n_shingles")
    near = x.join(
        y,
        (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.row") == F.col("y.row")) & (F.col("x.column") == F.col("y.column"))
        & (F.col("x.group") != F.col("y.group")) & (~F.col("y.other") | (F.col("x.doc_id") < F.col("y.doc_id")))
        & (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (distance("sketch", SKETCH_WORDS) <= largest_distance(percent / 100))
        # no more bits can differ than shingles do, so this drops no similar pair
        & ((100 + percent) * distance("parity", PARITY_WORDS) <= (100 - percent) * (sizes[0] + sizes[1])),
    )
    pairs = near.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()
    rest = confirmed(docs, save(pairs, "near-pairs")[0], shingle_words, percent)
    return with_components(features.select("doc_id", "n_shingles"), copies.union(links).union(rest), "doc_id")


def deduplicated(docs: DataFrame) -> DataFrame:
    """``docs`` without all but the first document of each group of near duplicates, by doc_id."""
    groups = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(*docs.columns)


def grouped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by shingles of four words."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=4)
