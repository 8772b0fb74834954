"""Spelling variants against a plain Python version that compares all words."""

from __future__ import annotations

import collections
import re

import numpy as np

from salesengine.llm import spelling


def near(a: str, b: str) -> bool:
    """One letter put in, left out or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[at:] == b[at + 1 :] if len(a) < len(b) else a[at + 1 :] == b[at + 1 :]


def plain(texts: list[str | None]) -> set[tuple]:
    runs = (w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = collections.Counter(w.encode().lower().decode() for w in runs)
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    others = {w: [v for v in words if near(w, v)] for w in words}
    form = {}
    for w, found in others.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(others[w]), words.get(form[w])) for w, n in words.items()}


def variants(spark, texts: list[str | None]) -> set[tuple]:
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    rows = [tuple(r) for r in spelling.spelling_variants(docs).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = np.random.default_rng(3)
    texts: list[str | None] = [None, "", "123 - x", "Größere GRÖßere größere größere; grössere grössere"]
    for length in range(7, 12):  # few letters, so that letters repeat and edits fall on every border
        for _ in range(60):
            texts += [" ".join(["".join(rng.choice(list("abé"), length))] * int(rng.integers(1, 4)))]
    assert variants(spark, texts) == plain(texts)


def test_forms_lead_to_a_common_root(spark):
    words = {"believers": 3, "believer": 40, "believed": 500, "belieed": 2, "belieeed": 2, "unrelated": 9}
    texts = [" ".join([w] * n) for w, n in words.items()]
    got = {r[0]: r for r in variants(spark, texts)}
    assert set(got.values()) == plain(texts)
    assert got["believers"][1:3] == ("believer", "believed") and got["unrelated"][2:] == ("unrelated", 9, 0, None)


def test_texts_without_words_give_no_rows(spark):
    assert variants(spark, [None, "", "short words only"]) == set()
