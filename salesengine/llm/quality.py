"""Text quality by rules: conjunctions over statistics of a text, weighted by a sparse logistic model.

Boosted trees of ``DEPTH`` levels over the statistics propose rules: every path from a root to a node is one,
such as "few distinct words and many capitals". A lasso keeps the few that explain the labels together.
The kept rules become one Spark column expression over the statistics, so they can be read, stored and applied
without Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from salesengine.llm.words import byte_classes, chunks, hash_words, shingles, text_bytes
from salesengine.session import save

#: The rules are fitted on the statistics of at most so many labelled documents.
SAMPLE_DOCS = 20_000
TREES = 40
DEPTH = 3
BINS = 32
MIN_ROWS = 10
PENALTY = 0.003

STATISTICS = (
    "words", "word_bytes", "longest_word", "letters", "capitals", "digits", "stops", "signs", "beyond_ascii",
    "distinct_words", "distinct_pairs", "lines", "distinct_lines",
)
_LINES = byte_classes([0x0A])


def _shares() -> dict[str, np.ndarray]:
    """The bytes whose share of a text is a statistic."""
    capitals = np.arange(ord("A"), ord("Z") + 1)
    letters = np.concatenate([capitals, capitals + 32])
    digits, stops = np.arange(ord("0"), ord("9") + 1), np.frombuffer(b".,;:!?'\"-", dtype=np.uint8)
    signs = np.setdiff1d(np.arange(0x21, 0x7F), np.concatenate([letters, digits, stops]))
    groups = {"letters": letters, "capitals": capitals, "digits": digits, "stops": stops, "signs": signs, "beyond_ascii": np.arange(0x80, 0x100)}
    return {name: np.isin(np.arange(256), group) for name, group in groups.items()}


_SHARES = _shares()


def _statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = text_bytes(texts)
    words = hash_words(data, offsets)
    lines = hash_words(data, offsets, _LINES)
    n, n_lines, size = np.diff(words.first), np.diff(lines.first), np.diff(offsets)
    lengths = words.ends - words.starts
    longest = np.zeros(len(n))
    longest[n > 0] = np.maximum.reduceat(lengths, words.first[:-1][n > 0]) if len(lengths) else 0
    within = np.concatenate([[0], np.cumsum(lengths)])
    out = {"words": n, "word_bytes": (within[words.first[1:]] - within[words.first[:-1]]) / np.maximum(n, 1), "longest_word": longest}
    for name, group in _SHARES.items():
        found = np.concatenate([[0], np.cumsum(group[data])])
        out[name] = (found[offsets[1:]] - found[offsets[:-1]]) / np.maximum(size, 1)
    for name, what, width, count in (("words", words, 1, n), ("pairs", words, 2, np.maximum(n - 1, 0)), ("lines", lines, 1, n_lines)):
        out[f"distinct_{name}"] = np.diff(shingles(what, width)[1]) / np.maximum(count, 1)
    return {k: np.asarray(v, dtype=np.float64) for k, v in (out | {"lines": n_lines}).items()}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` of each whole text as double columns, in a struct ``statistics``.

    Null and empty texts have 0 everywhere.
    """
    docs = docs.drop("statistics")
    kind = StructType([StructField(s, DoubleType()) for s in STATISTICS])

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(iter(batches), "text"):
            found = _statistics(batch.column("text"))
            column = pa.StructArray.from_arrays([pa.array(found[s]) for s in STATISTICS], names=list(STATISTICS))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, "statistics"])

    return docs.mapInArrow(task, StructType([*docs.schema.fields, StructField("statistics", kind)]))


class Condition(NamedTuple):
    """A statistic that lies above a limit, or not."""

    statistic: str
    above: bool
    limit: float


Rule = frozenset[Condition]


class RuleModel(NamedTuple):
    """Weighted rules; the score is the logistic function of the constant and the weights of the rules that hold."""

    constant: float
    rules: list[tuple[Rule, float]]

    def score(self, statistics: str = "statistics") -> Column:
        """The score, from 0 to 1, as an expression over a struct of statistics."""
        total = F.lit(self.constant)
        for rule, weight in self.rules:
            holds = F.lit(True)
            for condition in sorted(rule):
                value = F.col(statistics)[condition.statistic]
                holds = holds & ((value > condition.limit) if condition.above else (value <= condition.limit))
            total = total + F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _paths(bins: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> Iterator[tuple[tuple, np.ndarray, float]]:
    """Grow a tree that follows the loss, and yield every node's path, its rows, and the step of a leaf (0 for others)."""
    open_nodes: list[tuple[tuple, np.ndarray]] = [((), np.arange(len(bins)))]
    while open_nodes:
        path, rows = open_nodes.pop()
        best, gain = None, 1e-3
        total = slope[rows].sum(), curve[rows].sum()
        for k in range(bins.shape[1] if len(path) < DEPTH else 0):
            g, h, n = (np.cumsum(np.bincount(bins[rows, k], w, BINS))[:-1] for w in (slope[rows], curve[rows], None))
            found = g**2 / (h + 1) + (total[0] - g) ** 2 / (total[1] - h + 1) - total[0] ** 2 / (total[1] + 1)
            found[(n < MIN_ROWS) | (len(rows) - n < MIN_ROWS)] = 0
            if found.max() > gain:
                best, gain = (k, int(found.argmax())), found.max()
        if best:
            above = bins[rows, best[0]] > best[1]
            open_nodes += [((*path, (*best, side)), rows[above == side]) for side in (False, True)]
        yield path, rows, 0.0 if best else -total[0] / (total[1] + 1)


def _proposed(x: np.ndarray, y: np.ndarray) -> dict[Rule, np.ndarray]:
    """Rules from boosted trees, each with the rows that it holds for; of rules with the same rows only the first."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    bins = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T, strict=True)], axis=1)
    value, rules, seen = np.zeros(len(y)), {}, set()
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-value))
        step = np.zeros(len(y))
        for path, rows, size in _paths(bins, p - y, p * (1 - p)):
            step[rows] += 0.3 * size
            holds = np.zeros(len(y), dtype=bool)
            holds[rows] = True
            if path and (key := holds.tobytes()) not in seen:
                seen.add(key)
                rules[frozenset(Condition(STATISTICS[k], side, float(edges[k][at])) for k, at, side in path)] = holds
        value += step
    return rules


def _lasso(x: np.ndarray, y: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """Logistic regression with an absolute penalty on all weights but the constant.

    Each step of Newton's method leaves a quadratic, which accelerated proximal steps solve on its small matrix.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    limit = np.append(np.full(x.shape[1] - 1, penalty), 0)
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x.T * np.maximum(p * (1 - p), 1e-3)) @ x / len(x)
        aim = curve @ w - x.T @ (p - y) / len(x)
        rate, new, ahead = 1 / np.linalg.norm(curve, 2), w, w
        for k in range(1000):
            moved = ahead - rate * (curve @ ahead - aim)
            last, new = new, np.sign(moved) * np.maximum(np.abs(moved) - rate * limit, 0)
            ahead = new + k / (k + 3) * (new - last)
            if np.abs(new - last).max() < 1e-7:
                break
        done, w = np.abs(new - w).max() < 1e-4, new
        if done:
            break
    return float(w[-1]), w[:-1]


def fit(x: np.ndarray, y: np.ndarray) -> RuleModel:
    """Fit rules to statistics (a row for each text) and labels 0 or 1; without both labels there are no rules."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    if not 0 < y.sum() < len(y) or not (rules := _proposed(x, y)):
        return RuleModel(float(np.log(share / (1 - share))), [])
    holds = np.stack(list(rules.values()), axis=1).astype(np.float64)
    spread = np.maximum(holds.std(axis=0), 0.05)  # rare rules are not favoured
    constant, weights = _lasso(holds / spread, y, PENALTY)
    return RuleModel(constant, [(r, float(w)) for r, w in zip(rules, weights / spread, strict=True) if w])


def train(described: DataFrame, labels: DataFrame) -> RuleModel:
    """Fit a model on ``labels`` (doc_id, quality) of ``described`` (doc_id, statistics).

    It uses at most ``SAMPLE_DOCS`` labelled documents, drawn by a hash of the doc_id. Rows without a doc_id or with
    another label than 0 or 1 are left out; a document with both labels counts once for each.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
    drawn = described.select("doc_id", "statistics").join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "statistics")
    rows = drawn.limit(SAMPLE_DOCS).select("statistics.*", "quality").toPandas()
    return fit(rows[list(STATISTICS)].to_numpy(dtype=np.float64), rows["quality"].to_numpy(dtype=np.float64))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score`` to ``docs`` (doc_id, text): how likely each whole text is a good one, from 0 to 1.

    Null and empty texts have a score too, that of a text without words. Repeated rows score alike, rows without a
    doc_id are scored but not learnt from. A ``score`` column is replaced. An empty table gives an empty one; without
    labels of both kinds every text has the same score.
    """
    described, _ = save(text_statistics(docs.drop("score")), "text-statistics")
    return described.withColumn("score", train(described, labels).score()).drop("statistics")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, from rules that have not seen the labels of held-out ones.

    Only the statistics are kept on the way, not the texts.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    described, _ = save(text_statistics(docs).select("doc_id", "statistics"), "text-statistics")
    scored = described.withColumn("score", train(described, labels).score())
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
