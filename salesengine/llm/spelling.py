"""Spelling variants: words that are one edit apart, and the usual spelling of each.

A word is cut in the middle into two chunks. One inserted, deleted or replaced letter leaves one of them whole,
and in the other word it stands at the same place or one further on. So the shorter word of a pair sends
its chunks, the longer one all its grams that stand where a chunk can have moved to, and words that agree meet in
a join. In a large vocabulary very many words share half their letters. Each chunk therefore travels with that half of
the other chunk which the edit spares as well, and only what is left of both words is compared.
"""

from __future__ import annotations

import collections
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesengine.session import remove_made, save

MIN_LETTERS = 7
MIN_COUNT = 2
#: A word's usual spelling is at least so many times as frequent.
RATIO = 10
#: A task passes its counts on when it holds so many words.
HELD_WORDS = 1 << 18
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
_PARTS = 4


def _count_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: collections.Counter[str] = collections.Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column("text"):
            if text.is_valid:
                counts.update(LETTERS.findall(text.as_py().encode().lower().decode()))  # bytes: only A-Z
            if len(counts) >= HELD_WORDS:
                yield counted()
                counts.clear()
    yield counted()


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts of ``docs``, for words long and frequent enough.

    Words are runs of Latin letters, A-Z in lower case. Null texts have none; every row counts, also repeated ones.
    """
    parts = docs.select("text").mapInArrow(_count_task, "word string, n long").where(F.length("word") >= min_letters)
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _border(length: Column, part: int) -> Column:
    return F.floor(length * part / _PARTS).cast("int")


def _sent(words: DataFrame, longer: int) -> DataFrame:
    """For each part of a word ``longer`` letters shorter: what the word has beside that part, and in its place."""
    length = F.length("word") - longer
    parts = []
    for part in range(_PARTS):
        first, last = _border(length, part), _border(length, part + 1)
        beside = F.concat(F.substring("word", F.lit(1), first), F.substring("word", last + longer + 1, length))
        place = F.substring("word", first + 1, last - first + longer)
        parts.append(F.struct(F.xxhash64(F.lit(part), length, beside).alias("key"), F.lit(part).alias("part"), place.alias("place"), beside.alias("beside")))
    return words.select("word", "n", F.explode(F.array(*parts)).alias("sent")).select("word", "n", "sent.*")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (word, n) that differ by one letter: ``word``, ``n``, ``other``, ``other_n``, in both directions."""
    chunks, grams = _sent(words, 0).alias("c"), [_sent(words, longer).alias("g") for longer in (0, 1)]
    same = (F.col("c.key") == F.col("g.key")) & (F.col("c.part") == F.col("g.part")) & (F.col("c.beside") == F.col("g.beside"))
    replaced = same & (F.levenshtein("c.place", "g.place", 1) == 1)
    # a letter put in between two parts belongs to both; it counts for the first of them
    again = (F.col("c.part") > 0) & (F.substring("g.place", 2, 100) == F.col("c.place"))
    pair = [F.col("c.word").alias("word"), F.col("c.n").alias("n"), F.col("g.word").alias("other"), F.col("g.n").alias("other_n")]
    equally_long = chunks.join(grams[0], replaced).select(*pair)
    longer = chunks.join(grams[1], replaced & ~again).select(*pair)
    both = F.explode(F.array(F.struct("word", "n", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))))
    return equally_long.union(longer.select(both.alias("p")).select("p.*"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last ``root`` that its forms (word, form) lead to.

    Every round joins each way with the one that follows, so it doubles in length. A form is several times as frequent as
    its word, so ways are short and never lead back.
    """
    ways, folder = save(forms.select("word", F.col("form").alias("root")), "spelling-ways")
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        longer, next_folder = save(ways.join(onward, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "spelling-ways")
        remove_made(forms.sparkSession, folder)
        ways, folder = longer.drop("moved"), next_folder
        if longer.where("moved").isEmpty():
            return ways


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """Group the words of ``docs`` (a column ``text``) by their usual spelling.

    Returns a row for each word of at least ``min_letters`` letters and ``min_count`` occurrences: ``word``; ``form``, the most
    frequent word one edit away (of several the first in code-point order), if it is at least ``ratio`` times
    as frequent; ``root``, the last word that forms lead to, or the word itself; ``n``; ``n_near``, the number of
    words one edit away; ``form_n``.

    Null and empty texts have no words. Repeated rows count as often as they stand there; other columns are
    ignored. An empty table gives an empty one.
    """
    words, _ = save(count_words(docs, min_letters, min_count), "word-counts")
    frequent = F.when(F.col("other_n") >= ratio * F.col("n"), F.struct((-F.col("other_n")).alias("order"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(frequent).alias("best"))
    near, _ = save(near.select("word", "n_near", "best.form", (-F.col("best.order")).alias("form_n")), "near-words")
    roots = _roots(near.where("form is not null"))
    joined = words.join(near, "word", "left").join(roots, "word", "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
