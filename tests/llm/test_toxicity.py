"""The string kernel against a plain enumeration, and what the toxicity model does with odd texts and labels."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pytest

from salesengine.llm import toxicity
from salesengine.llm.words import text_bytes

CLEAN = "the garden looks lovely today and all of our neighbours came to see it with some cake".split()


def letters(*texts: str) -> toxicity.Letters:
    return toxicity.letters_of(*text_bytes(pa.array(texts, pa.string())))


def test_kernel_equals_an_enumeration_of_subsequences():
    word = "abcadbe"
    found = toxicity.subsequences(letters(word))
    marked = [toxicity._BEGIN, *(2 + ord(c) - ord("a") for c in word)]
    want = []
    for places in itertools.combinations(range(len(marked)), 4):
        skipped = places[-1] - places[0] - 3
        if skipped <= 1:  # at most one letter is left out
            code = 0
            for p in places:
                code = code << 5 | marked[p]
            want.append((code, toxicity.SKIPPED if skipped else 1.0))
    assert sorted(zip(found.codes.tolist(), found.weights.tolist(), strict=True)) == sorted(want)


def test_spaced_and_signed_letters_make_one_word():
    for text in ("i d i o t", "i-d-i-o-t", "i. d. i. o. t.", "i  d\ni o t", "idiot"):
        found = letters(text)
        assert len(found.begins) == 1 and found.classes.tolist() == letters("idiot").classes.tolist()
    assert np.diff(letters("a", "b c de", "", "i am").first).tolist() == [1, 2, 0, 2]


def labelled(insult: str, n: int = 240) -> tuple[list[str], np.ndarray]:
    """Made-up sentences; every third one holds an insult."""
    rng = np.random.default_rng(4)
    texts, toxic = [], (np.arange(n) % 3 == 0).astype(int)
    for y in toxic:
        words = list(rng.choice(CLEAN, int(rng.integers(20, 50))))
        words.insert(int(rng.integers(20)), insult if y else "cake")
        texts.append(" ".join(words))
    return texts, toxic


def test_insults_are_known_with_gaps_and_inserted_letters():
    texts, toxic = labelled("stupidhead")
    model = toxicity.fit(texts, toxic)
    base = " ".join(CLEAN * 2)
    variants = ["stupidhead", "s t u p i d h e a d", "stu-pid-head", "stupidxhead", "Stupidheads"]
    scores = model.scores(*text_bytes(pa.array([base, *(f"{base} {v}" for v in variants)], pa.string())))
    assert scores[0] < 0.5 and (scores[1:] > 0.5).all()


def test_one_huge_text_does_not_crowd_out_the_sample(spark):
    texts, toxic = labelled("stupidhead")
    rows = [(i, t) for i, t in enumerate(texts)] + [(i, "long " * 100_000) for i in range(1000, 1030)] + [(None, "x"), (2000, None), (2001, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, y in enumerate(toxic)] + [(i, 0) for i in range(1000, 1030)], "doc_id int, toxic int")
    got = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()}
    assert len(got) == len(rows) and np.mean([(got[i] > 0.5) == bool(y) for i, y in enumerate(toxic)]) > 0.95
    assert got[2000] == got[2001] < 0.5


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, None), (2, 5)]])
def test_without_both_labels_nothing_is_toxic(spark, labels):
    docs = spark.createDataFrame([(1, "a word"), (2, None)], "doc_id int, text string")
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id int, toxic int"))
    assert all(r["score"] < 0.5 for r in toxicity.score_toxicity(docs, model).collect())
