"""Ranked search against a plain Python version that scores every document."""

from __future__ import annotations

import collections
import math
import re

import numpy as np
import pytest

from salesengine.llm import lexical_search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERMS.findall((text or "").encode().lower().decode())


def plain_search(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    counts = [(d, collections.Counter(terms(t))) for d, t in docs if d is not None]
    counts = [(d, c) for d, c in counts if c]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = collections.Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        scored = []
        for doc, c in counts:
            m = 75 + 25 * sum(c.values()) * n // total
            weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) for t in c}
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            if score > 0:
                scored.append((-score, doc))
        out += [(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scored)[:k])]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def made_up() -> tuple[list[tuple], list[tuple]]:
    rng = np.random.default_rng(5)
    # few words stand in most documents, many in only some
    docs = [(i, " ".join(f"w{int(x)}" for x in rng.zipf(1.3, rng.integers(1, 60)) % 400)) for i in range(700)]
    docs += [(1000 + i, docs[3][1]) for i in range(60)]  # copies tie
    docs += [(2000, None), (2001, ""), (2002, "..."), (None, "w1 w2"), (5, "W1, w77 Größe"), (2003, "w3 " * 30_000)]
    queries = [(i, " ".join(f"w{int(x)}" for x in rng.zipf(1.3, 12) % 400)) for i in range(25)]
    queries += [(100, docs[3][1]), (101, None), (102, "unknown"), (103, "größe GRÖßE"), (103, "w77 w77 w1"), (104, "")]
    return docs, queries


@pytest.mark.parametrize("k", [1, 20])
def test_search_equals_scoring_every_document(spark, made_up, k, monkeypatch):
    docs, queries = made_up
    table = spark.createDataFrame([(*r, "x") for r in docs], "doc_id int, text string, score string").repartition(3)
    items = spark.createDataFrame([(*r, 1) for r in queries], "item_id int, text string, doc_id int")
    want = plain_search(docs, queries, k)
    for bundle in (1 << 22, 400):  # in one bundle and in several
        monkeypatch.setattr(lexical_search, "BUNDLE_BYTES", bundle)
        assert sorted((tuple(r) for r in lexical_search.search(table, items, k).collect()), key=str) == want


def test_empty_tables_find_nothing(spark, made_up):
    docs = spark.createDataFrame(made_up[0], "doc_id int, text string")
    queries = spark.createDataFrame(made_up[1], "item_id int, text string")
    assert lexical_search.search(docs.limit(0), queries).count() == 0
    assert lexical_search.search(docs, queries.limit(0)).count() == 0
    assert lexical_search.search(docs.where("text is null or text = ''"), queries).count() == 0
