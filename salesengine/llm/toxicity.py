"""Toxicity of texts: a string-kernel support vector machine over words.

Two words are as similar as the subsequences of four letters that they share; a subsequence may skip a
letter, and counts less if it does. So an insult is still known with another ending, with a
letter too many, or with signs or blanks between its letters. The machine sees words through their
similarity to ``LANDMARKS`` landmark words (Nyström's method). It is trained on the sentences of labelled
documents: each toxic document puts forward its worst words, clean documents all of theirs.

A linear machine over such similarities is a sum over subsequences. It is therefore sent to the tasks
as one table of weights, and whole texts are scored with array operations.
"""

from __future__ import annotations

import pickle
import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from salesengine.llm.words import BLANKS, chunks, text_bytes

#: The model is fitted on at most so many labelled documents with so many bytes of text in all.
SAMPLE_DOCS = 4000
SAMPLE_BYTES = 1 << 23
#: Longer texts are not trained on, so that they can't crowd out all others.
LONGEST_BYTES = SAMPLE_BYTES >> 5
LONGEST_WORD = 32
LANDMARKS = 256
ROUNDS = 4
WITNESSES = 3
SKIPPED = 0.5
LEVELS = np.array([-0.5, -0.25, 0.0, 0.25, 0.5, 0.75])

_BLANK, _BEGIN = 0, 1
#: Offsets of the second to fourth letter of a subsequence, and its weight.
_PATTERNS = (((1, 2, 3), 1.0), ((1, 2, 4), SKIPPED), ((1, 3, 4), SKIPPED), ((2, 3, 4), SKIPPED))


def _letter_classes() -> np.ndarray:
    """A class of 32 for each byte; 255 for those that are left out of words."""
    classes = np.full(256, 255, dtype=np.uint8)
    classes[BLANKS] = _BLANK
    for i in range(26):
        classes[[ord("a") + i, ord("A") + i]] = 2 + i
    classes[ord("0") : ord("9") + 1] = 28
    classes[0x80:0xC0] = 29 + np.arange(64) % 3  # the last byte of a letter beyond ASCII; the first says little
    return classes


_CLASSES = _letter_classes()
_SIGNS = dict.fromkeys(map(ord, string.punctuation))
_SPACED_LETTER = re.compile(r"(?<!\S)(\S)\s+(?=\S(?!\S))")


class Subsequences(NamedTuple):
    """Codes and weights of all subsequences of many words, and the word that each belongs to."""

    codes: np.ndarray
    weights: np.ndarray
    words: np.ndarray


class Letters(NamedTuple):
    """Words of texts as classes of letters, each after a mark for its beginning."""

    classes: np.ndarray
    begins: np.ndarray
    first: np.ndarray  # where each text's words begin among all


def words_of(text: str) -> set[str]:
    """The words of a text as ``letters_of`` splits them; without very long ones, which mostly repeat a letter."""
    return {w for w in _SPACED_LETTER.sub(r"\1", text.lower().translate(_SIGNS)).split() if len(w) <= LONGEST_WORD}


def _close_gaps(classes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Which places to keep so that letters which stand alone, one after another, become a word."""
    inside = np.concatenate([[False], classes != _BLANK, [False]])
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    between = edges[(edges > 0) & (edges < len(classes))]  # words never cross from one text to the next
    begins[between], ends[between - 1] = inside[1:-1][between], inside[between]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    alone = ends - begins == 1
    joined = np.flatnonzero(alone[1:] & alone[:-1])
    joined = joined[np.searchsorted(edges, begins[joined], side="right") == np.searchsorted(edges, begins[joined + 1], side="right")]
    gaps = np.zeros(len(classes) + 1, dtype=np.int8)
    gaps[ends[joined]] += 1
    gaps[begins[joined + 1]] -= 1
    return np.cumsum(gaps[:-1], dtype=np.int8) == 0


def letters_of(data: np.ndarray, offsets: np.ndarray) -> Letters:
    """Split texts at blanks, but not between letters that stand alone, and leave out signs."""
    classes = _CLASSES[data]
    kept = np.flatnonzero(classes != 255)
    kept = kept[_close_gaps(classes[kept], np.searchsorted(kept, offsets))]
    classes = classes[kept]
    inside = classes != _BLANK
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = np.searchsorted(kept, offsets)
    own = edges[edges < len(classes)]
    begins[own] = inside[own]
    begins = np.flatnonzero(begins)
    marked = np.insert(classes, begins, _BEGIN)
    return Letters(marked, begins + np.arange(len(begins)), np.searchsorted(begins, edges))


def _codes(classes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pattern the code at every place, whether it lies within a word, and its weight."""
    padded = np.concatenate([classes, np.zeros(4, dtype=np.uint8)]).astype(np.int32)
    n = len(classes)
    within = padded > _BEGIN
    # a subsequence may begin with the mark, and none goes beyond the next blank or mark
    for (a, b, c), weight in _PATTERNS:
        valid = within[1 : n + 1] & within[2 : n + 2] & within[3 : n + 3] & (padded[:n] != _BLANK)
        if c == 4:
            valid &= within[4 : n + 4]
        yield padded[:n] << 15 | padded[a : n + a] << 10 | padded[b : n + b] << 5 | padded[c : n + c], valid, weight


def subsequences(letters: Letters) -> Subsequences:
    """The subsequences of all words."""
    word = np.zeros(len(letters.classes), dtype=np.int32)
    word[letters.begins] = 1
    word = np.cumsum(word, dtype=np.int32) - 1
    parts = [(codes[valid], np.full(int(valid.sum()), weight, np.float32), word[valid]) for codes, valid, weight in _codes(letters.classes)]
    return Subsequences(*(np.concatenate(x) for x in zip(*parts, strict=True)))


def word_scores(letters: Letters, table: np.ndarray) -> np.ndarray:
    """The machine's value for every word, by its table of weights for subsequences."""
    if not len(letters.begins):
        return np.zeros(0)
    sums, norms = (np.zeros(len(letters.classes), dtype=np.float32) for _ in range(2))
    for codes, valid, weight in _codes(letters.classes):
        sums += np.where(valid, table[codes], 0) * np.float32(weight)
        norms += valid * np.float32(weight * weight)
    sums, norms = np.add.reduceat(sums, letters.begins), np.add.reduceat(norms, letters.begins)
    return sums / np.sqrt(np.maximum(norms, 1))


def text_features(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text, how many of its words lie above each level, alone and for its length, and the worst word."""
    counts = np.diff(first)
    out = np.zeros((len(counts), 2 * len(LEVELS) + 2))
    for k, level in enumerate(LEVELS):
        above = np.concatenate([[0], np.cumsum(scores > level)])
        found = above[first[1:]] - above[first[:-1]]
        out[:, k] = np.log1p(found)
        out[:, len(LEVELS) + k] = np.log((found + 0.5) / (counts + 20.0))
    full = np.flatnonzero(counts)
    if len(full):
        out[full, -2] = np.clip(np.maximum.reduceat(scores, first[full]), -2, 2)
    out[:, -1] = np.log1p(counts)
    return out


def _features(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> np.ndarray:
    letters = letters_of(data, offsets)
    return text_features(word_scores(letters, table), letters.first)


class Model(NamedTuple):
    """Weights for subsequences, and the scale from words to texts."""

    table: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray  # the last one is the constant

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The toxicity of each text, from 0 to 1."""
        x = (_features(data, offsets, self.table) - self.mean) / self.spread
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def _newton(x: np.ndarray, y: np.ndarray, weights: np.ndarray, ridge: float, hinge: bool) -> np.ndarray:
    """A linear classifier for labels -1 and 1: squared hinge (a support vector machine) or logistic loss."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(w))
    penalty[-1, -1] = 1e-6
    for _ in range(30):
        margin = y * (x @ w)
        if hinge:
            slope, curve = -2 * np.maximum(0, 1 - margin), 2.0 * (margin < 1)
        else:
            p = 1 / (1 + np.exp(np.clip(margin, -30, 30)))
            slope, curve = -p, p * (1 - p)
        step = np.linalg.solve((x.T * (weights * curve)) @ x + penalty, x.T @ (weights * slope * y) + penalty @ w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _calibrated(texts: list[str], toxic: np.ndarray, table: np.ndarray) -> tuple[Model, float]:
    """The scale from words to texts that suits a table of weights, and how badly it explains the labels."""
    parts = chunks(iter([pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})]), "text")
    features = np.vstack([_features(*text_bytes(part.column("text")), table) for part in parts])
    mean, spread, signs = features.mean(axis=0), features.std(axis=0) + 1e-6, 2.0 * toxic - 1
    scaled = (features - mean) / spread
    weights = _newton(scaled, signs, np.ones(len(toxic)), 1.0, hinge=False)
    return Model(table, mean, spread, weights), float(np.logaddexp(0, -signs * (scaled @ weights[:-1] + weights[-1])).mean())


def fit(texts: list[str], toxic: np.ndarray) -> Model:
    """Train on texts and their labels, 0 or 1; without both kinds there is nothing to learn, and no text is toxic."""
    width = 2 * len(LEVELS) + 2
    unfit = Model(np.zeros(1 << 20, np.float32), np.zeros(width), np.ones(width), np.append(np.zeros(width), -30.0))
    if not 0 < toxic.sum() < len(toxic):
        return unfit

    ids: dict[str, int] = {}
    each = [np.array([ids.setdefault(w, len(ids)) for w in words_of(text)], dtype=np.int64) for text in texts]
    owner, kind_of = np.repeat(np.arange(len(texts)), [len(x) for x in each]), np.concatenate(each)
    in_toxic, in_clean = (np.bincount(kind_of[toxic[owner] == x], minlength=len(ids)) for x in (1, 0))
    if not ids:
        return unfit

    letters = letters_of(*text_bytes(pa.array([w + " " for w in ids], pa.string())))
    codes, weights, words = subsequences(letters)
    words = np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(letters.first))[words]
    order = np.argsort(words, kind="stable")
    codes, weights, words = codes[order], weights[order], words[order]
    n = len(ids)
    bounds = np.searchsorted(words, np.arange(n + 1))
    norms = np.sqrt(np.maximum(np.bincount(words, weights**2, minlength=n), 1))

    # to begin with, a word is as bad as it and its subsequences are more frequent in toxic texts
    by_code = [np.bincount(codes, x[words], minlength=1 << 20) for x in (in_toxic, in_clean)]
    odds = np.log((by_code[0] + 0.5) / (in_toxic.sum() + 1)) - np.log((by_code[1] + 0.5) / (in_clean.sum() + 1))
    value = np.bincount(words, weights * odds[codes], minlength=n) / norms
    value += np.log((in_toxic + 0.2) / toxic.sum()) - np.log((in_clean + 0.2) / (1 - toxic).sum())

    def similarities(kinds: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
        known = np.unique(np.concatenate([codes[bounds[w] : bounds[w + 1]] for w in landmarks]))

        def rows(which: np.ndarray) -> np.ndarray:
            out = np.zeros((len(which), len(known)), dtype=np.float32)
            for i, w in enumerate(which):
                own = slice(bounds[w], bounds[w + 1])
                at = np.minimum(np.searchsorted(known, codes[own]), len(known) - 1)
                hit = known[at] == codes[own]
                np.add.at(out[i], at[hit], weights[own][hit] / norms[w])
            return out

        marks = rows(landmarks)
        return np.vstack([rows(part) @ marks.T for part in np.array_split(kinds, len(kinds) // 2000 + 1)])

    usual = np.argsort(-in_clean, kind="stable")[:8000]
    best, least = unfit, np.inf
    for _ in range(ROUNDS):
        by_value = np.lexsort((-value[kind_of], owner))
        place = np.arange(len(owner)) - np.searchsorted(owner[by_value], owner[by_value])
        worst = by_value[(place < WITNESSES) & (toxic[owner[by_value]] == 1)]
        bad, times = np.unique(kind_of[worst], return_counts=True)
        clean_worst = np.unique(kind_of[by_value[(place < WITNESSES) & (toxic[owner[by_value]] == 0)]])[:8000]
        good = np.setdiff1d(np.union1d(usual, clean_worst), bad[in_clean[bad] <= times])
        bad, times = bad[in_clean[bad] <= times], times[in_clean[bad] <= times]
        if not len(bad) or not len(good):
            break
        marks = np.concatenate([bad[np.argsort(-times, kind="stable")][: LANDMARKS // 2], good[np.argsort(-value[good], kind="stable")][: LANDMARKS // 2]])
        y = np.concatenate([np.ones(len(bad)), -np.ones(len(good))])
        count = np.concatenate([times / times.sum(), (in_clean[good] + 1) / (in_clean[good] + 1).sum()]) * 1000
        among = similarities(marks, marks)
        size, axes = np.linalg.eigh(among)
        use = size > 1e-3 * size.max()
        root = axes[:, use] / np.sqrt(size[use])
        machine = _newton(similarities(np.concatenate([bad, good]), marks) @ root, y, count, 1.0, hinge=True)
        beta = root @ machine[:-1]
        table = np.zeros(1 << 20, dtype=np.float64)
        for b, w in zip(beta, marks, strict=True):
            np.add.at(table, codes[bounds[w] : bounds[w + 1]], b * weights[bounds[w] : bounds[w + 1]] / norms[w])
        value = np.bincount(words, weights * table[codes], minlength=n) / norms
        model, loss = _calibrated(texts, toxic, table.astype(np.float32))
        if loss < least:
            best, least = model, loss
    return best


def _fit_task(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = pd.concat([pd.DataFrame({"text": [], "toxic": []}), *batches]).sort_values(["text", "toxic"])
    yield pd.DataFrame({"model": [pickle.dumps(fit(rows["text"].tolist(), rows["toxic"].to_numpy(dtype=np.int64)))]})


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a model on ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text).

    It uses a sample of at most ``SAMPLE_DOCS`` labelled documents and ``SAMPLE_BYTES`` of text, drawn by a hash of the
    doc_id. Rows without a label or text are left out, as are texts of more than ``LONGEST_BYTES``. Without labels of
    both kinds no text is toxic.
    """
    drawn = F.xxhash64("doc_id")
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    known = F.broadcast(known.orderBy(drawn, "doc_id", "toxic").limit(SAMPLE_DOCS))
    texts = docs.select("doc_id", "text").where(F.octet_length("text") <= LONGEST_BYTES)
    sizes = texts.join(known, "doc_id").groupBy("doc_id", "toxic").agg(F.sum(F.octet_length("text")).alias("size"))
    before = Window.orderBy("order", "doc_id", "toxic").rowsBetween(Window.unboundedPreceding, 0)
    sizes = sizes.withColumn("order", drawn).withColumn("held", F.sum("size").over(before))  # SAMPLE_DOCS rows at most
    chosen = sizes.where(F.col("held") <= SAMPLE_BYTES).select("doc_id", "toxic")
    # one task fits the model, so the sample does not pass through the driver
    sample = texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic").repartition(1)
    fitted = sample.mapInPandas(_fit_task, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else fit([], np.zeros(0, dtype=np.int64))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` to ``docs``: how likely each whole text is toxic, from 0 to 1.

    Null and empty texts have a score too, that of a text without words. A column of that name is
    replaced; repeated rows score alike. An empty table gives an empty one.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(iter(batches), "text"):
            scores = pa.array(shared.value.scores(*text_bytes(batch.column("text"))), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(task, StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, from a model that has not seen the labels of held-out ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, train(docs, labels))
    return scored.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
