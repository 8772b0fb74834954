"""The training-data operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from salesengine.llm import (
    decontamination,
    lines,
    near_duplicates,
    packing,
    passages,
    token_shards,
    toxicity,
    url_filter,
    vectors,
    warc,
)
from salesengine.llm.components import components
from salesengine.llm.cuckoo import CuckooFilter
from salesengine.llm.tokens import default_tokenizer, encoder
from salesengine.session import fresh_dir

LOWER = {i: i + 32 for i in range(65, 91)}
LINE = "This line stands in several documents"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def text(seed: int, n: int) -> str:
    """Made-up prose; the same seed gives the same words."""
    return " ".join(f"{WORDS[i]}{k}" for i, k in np.random.default_rng(seed).integers(0, len(WORDS), (n, 2)))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    passage = text(99, 60)
    return [
        (1, text(1, 120) + f"\n{LINE}", "en"),
        (2, text(1, 120) + f"\n {LINE.upper()} ", "en"),
        (3, text(1, 119) + " other", None),
        (4, f"{text(4, 40)} {passage} {text(5, 40)}\n{LINE}", "de"),
        (5, f"{text(6, 33)} {passage} {text(7, 50)}", "de"),
        (6, None, "fr"),
        (7, "", None),
        (8, "Größe, it's 12.5% <b>\n\n\ttab", "de"),
        (8, "Größe, it's 12.5% <b>\n\n\ttab", "de"),
        (None, text(1, 120), None),
        (9, text(9, 6000), "en"),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, kept int")


def test_packing_covers_every_token_once(docs, rows):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    want = collections.Counter((d, tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2])) for d, t, _ in rows)
    pieces = [r.asDict() for r in packing.pack_documents(docs.repartition(1)).collect()]
    by_sequence = collections.defaultdict(list)
    for p in pieces:
        by_sequence[p["sequence_id"]].append(p)
        assert len(p["ids"]) == 4 * p["length"] and zlib.crc32(p["ids"]) == p["ids_crc32"]
    partial = 0
    for sequence in by_sequence.values():
        at = 0
        for p in sorted(sequence, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= sequence[0]["context_size"]
        partial += at < sequence[0]["context_size"]
    assert partial <= 1
    got = collections.Counter()
    for doc in {p["doc_id"] for p in pieces}:
        own = sorted((p["start"], bytes(p["ids"])) for p in pieces if p["doc_id"] == doc)
        copies = sum(start == 0 for start, _ in own)
        whole = b"".join(ids for _, ids in own[::copies])
        got[(doc, tuple(np.frombuffer(whole, "<u4").tolist()))] += copies
    assert got == want


def test_token_shards_restore_ids_in_order(spark, docs, rows):
    folder = fresh_dir(spark, "test-shards")
    token_shards.write_token_shards(docs, folder)
    got = sorted(token_shards.read_token_shards(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows), key=lambda x: -1 if x is None else x)
    assert [r["start"] for r in got] == [0, *np.cumsum([r["n_tokens"] for r in got])[:-1].tolist()]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    want = sorted(tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for _, t, _ in rows)
    ids = [np.frombuffer(r["ids"], "<u4").tolist() for r in got]
    assert sorted(ids) == want
    ends = {r["place"] for r in token_shards.find_token(spark, folder, 1).collect()}
    assert ends == {i for i, x in enumerate(itertools.chain(*ids)) if x == 1}


def test_words_have_the_ids_of_their_text():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    odd = "Á É ÀB. <|ENDOFTEXT|> <|endoftext|> Straße. STRASSE, ΟΔΟΣ K İx a.B.C ... x.. ., . \n\n IT'S don't 12AB ñ. Ñ."
    for one in (odd, "<|EndOfText|>", "É. é, Él.", " .", "."):
        ids = tokenizer.encode(one, add_special_tokens=False).ids
        assert np.frombuffer(encoder(default_tokenizer()).encode(one), "<u4").tolist() == ids


def test_wavelet_matrix():
    ids = np.random.default_rng(0).integers(0, 300, 1000)
    matrix = token_shards.WaveletMatrix.of(ids)
    assert matrix.ids().tolist() == ids.tolist()
    assert [matrix.access(i) for i in range(0, 1000, 37)] == ids[::37].tolist()
    assert matrix.rank(7, 600) == (ids[:600] == 7).sum()
    assert [matrix.select(7, n) for n in range((ids == 7).sum())] == np.flatnonzero(ids == 7).tolist()


def test_cuckoo_filter_forgets():
    keys = np.random.default_rng(1).integers(-(2**62), 2**62, 3000)
    held = CuckooFilter.sized(3000)
    assert not len(held.add(keys)) and held.contains(keys).all()
    assert not len(held.remove(keys[:1500])) and held.contains(keys[1500:]).all()
    assert held.contains(keys[:1500]).mean() < 0.01


def test_repeated_lines_go_and_come_back(docs, rows):
    got = {r["doc_id"]: r for r in lines.drop_repeated_lines(docs).collect() if r["doc_id"] is not None}
    assert [got[i]["n_dropped"] for i in (1, 2, 3, 4)] == [1, 1, 0, 0]
    assert got[1]["text"] == rows[0][1].split("\n")[0] and got[6]["n_lines"] == 1 and got[7]["text"] == ""
    index = lines.LineIndex.of(docs)
    fewer = index.delete(docs.where("doc_id = 4"))
    assert index.repeated_lines(index.postings).count() == 2 and fewer.repeated_lines(fewer.postings).count() == 0
    again = fewer.add(docs.where("doc_id = 4"))
    assert {r["doc_id"] for r in again.repeated_lines(again.postings).collect()} == {1, 2}


def test_line_filters_grow_and_forget(spark):
    """Made-up lines, each in three documents: many more than the first filters have room for."""
    few, many = ([(i, "\n".join(f"{LINE} {k}" for k in range(*span))) for i in ids] for ids, span in (((1, 2, 3), (0, 50)), ((4, 5, 6), (50, 4050))))
    few, many = (spark.createDataFrame(x, "doc_id long, text string") for x in (few, many))
    index = lines.LineIndex.of(few).add(many)
    assert index.filters.count() == index.filters.select("shard").distinct().count()
    assert index.repeated_lines(index.postings).count() == 2 * 4050
    fewer = index.delete(many.where("doc_id = 4"))
    assert fewer.repeated_lines(fewer.postings).count() == 2 * 50


def test_near_duplicates_match_all_pairs(docs, rows):
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(docs, 4).collect()}
    assert [got[i]["component_id"] for i in (1, 2, 3, 4, 5, 6, 7, 8)] == [1, 1, 1, 4, 5, 6, 7, 8]
    assert got[6]["n_shingles"] == 0 and got[8]["n_shingles"] == 2 and not got[2]["kept"]
    assert near_duplicates.deduplicated(docs).columns == docs.columns


def test_shared_passages_are_found_inside_other_text(docs):
    found = passages.shared_passages(docs.where("doc_id in (4, 5, 6, 9)")).collect()
    assert {(r["doc_id"], r["first_doc"], r["removed"]) for r in found} == {(4, 4, False), (5, 4, True)}


def test_every_version_of_a_passage_is_shared(spark):
    """Made-up passages that differ in one word, each in two documents."""
    common = text(99, 25).split()
    made = []
    for version in range(100):
        passage = " ".join([*common[:12], f"version{version}", *common[13:]])
        made += [(i, f"{text(1000 + i, 30)} {passage} {text(2000 + i, 30)}") for i in (version, version + 100)]
    found = passages.shared_passages(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["first_doc"]) for r in found} == {(i, i % 100) for i in range(200)}


def test_every_place_of_a_shared_passage_counts(spark):
    passage = text(99, 60)
    made = [(1, f"{text(1, 40)} {passage} {text(2, 40)}"), (2, f"{passage} {text(3, 40)} {passage}"), (3, f"{text(4, 60)} " * 2)]
    found = passages.shared_passages(spark.createDataFrame(made, "doc_id long, text string")).collect()
    places = {i: sorted(r["place"] for r in found if r["doc_id"] == i) for i in (1, 2, 3)}
    assert {p - 40 for p in places[1]} <= set(places[2]) and {p + 60 for p in places[1]} <= set(places[2]) and not places[3]
    assert all(r["removed"] == (r["doc_id"] == 2) for r in found)


def test_passages_with_a_changed_word_are_shared(spark):
    made = []
    for i in range(40):
        words = text(i, 55).split()
        made.append((i, f"{text(1000 + i, 30)} {' '.join(words)} {text(2000 + i, 30)}"))
        made.append((i + 40, f"{text(3000 + i, 30)} {' '.join([*words[:27], 'changed', *words[28:]])} {text(4000 + i, 30)}"))
    found = passages.shared_passages(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["first_doc"]) for r in found} == {(i, i % 40) for i in range(80)}


def test_benchmark_passages_are_cut(spark):
    docs = spark.createDataFrame(
        [(1, "The one, two. Three four five x"), (2, "a b two three c"), (3, None), (4, "")], "doc_id long, text string"
    )
    items = spark.createDataFrame([(1, "two three"), (2, "one two three four"), (3, "x"), (4, None)], "item_id long, text string")
    got = {r["doc_id"]: r for r in decontamination.remove_benchmark(docs, items).collect()}
    assert (got[1]["text"], got[1]["n_hit"], got[1]["items"]) == ("The  five ", 5, [1, 2, 3])
    assert (got[2]["text"], got[2]["n_words"], got[2]["items"]) == ("a b  c", 5, [1])
    assert got[3]["text"] is None and got[4]["n_words"] == 0


def test_benchmark_windows_match_plain_search(spark):
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    items = [(i, text(i, 12)) for i in range(5)]
    texts = [(i, f"{text(50 + i, 9)} {text(i % 5, 12)[:-4 * (i % 3) or None]}") for i in range(20)]
    windows = {tuple(w[k : k + 10]): i for i, t in items for w in [word.findall(t)] for k in range(3)}
    want = {}
    for doc, t in texts:
        w = word.findall(t.translate(LOWER))
        want[doc] = len({p for k in range(len(w) - 9) if tuple(w[k : k + 10]) in windows for p in range(k, k + 10)})
    found = decontamination.remove_benchmark(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {r["doc_id"]: r["n_hit"] for r in found.collect()} == want


def test_vectors_link_by_cosine_within_a_label(spark):
    x = [1.0, 0.0, 0.0]
    made = [
        (1, x, 1), (2, [2.0, 0.1, 0.0], 1), (3, x, 2), (4, None, 1), (5, [0.0, 0.0, 0.0], 1), (6, [1.0, None, 0.0], 1),
        (7, [1.0, float("nan"), 0.0], 1), (8, x, None), (9, x, 1), (10, [0.5, 0.5, 0.0], 1), (11, [1.0, 0.0], 1),
    ]
    got = vectors.near_duplicate_vectors(spark.createDataFrame(made, "vec_id long, embedding array<float>, label int"))
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got.collect()}
    assert got == {i: (0, i) for i in range(1, 12)} | {1: (2, 1), 2: (2, 1), 9: (2, 1)}


def test_vectors_of_uneven_variance_meet_across_cells():
    """Made-up vectors whose variance falls with the dimension, and copies turned the same way."""
    random = np.random.default_rng(5)
    spread = 1 / np.sqrt(np.arange(1, 257))
    one = random.normal(size=(4000, 256)) * spread
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other = random.normal(size=one.shape) * spread
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other = 0.94 * one + (1 - 0.94**2) ** 0.5 * other / np.linalg.norm(other, axis=1, keepdims=True)
    centroids = vectors.spherical_kmeans(one, 32)
    (a, a_visits), (b, b_visits) = (vectors.visited_cells(x, centroids, 0.93) for x in (one, other))
    pair = np.arange(len(one))
    assert ((a == b) | a_visits[pair, b] | b_visits[pair, a]).all()


def test_vectors_in_many_cells_and_tiles_link_as_all_pairs_do(spark, monkeypatch):
    """Made-up vectors with near and exact copies; a task must never hold more than two tiles of them."""
    random = np.random.default_rng(3)
    base = random.normal(size=(300, 8))
    made = np.concatenate([base, base[:150] + random.normal(size=(150, 8)) * 0.2, base[:50], base[:1] + random.normal(size=(100, 8)) * 0.05])
    labels = np.arange(len(made)) % 300 % 3 % 2
    for name, size in (("CELL", 60), ("TILE", 40), ("BLOCK", 16)):
        monkeypatch.setattr(vectors, name, size)
    units = made / np.linalg.norm(made, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    least, before = np.arange(len(made)), None
    while before is None or (least != before).any():
        before, least = least, np.where(linked, least, len(made)).min(axis=1)
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(made, labels, strict=True))]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found.collect()}
    assert got == {i: (int(linked[i].sum()) - 1, int(least[i])) for i in range(len(made))}


def test_a_pair_of_vector_tiles_multiplies_only_across():
    """Made-up tiles: vectors of one tile meet in that tile, not again beside another."""
    unit = [np.array([1.0, 0.0])] * 3
    tiles = pd.DataFrame({"row": 0, "column": 1, "second": [False, False, True], "id": [1, 2, 3], "copies": [1, 1, 4], "unit": unit})
    found = vectors._link_tiles(tiles, 0.93)
    assert found.sort_values("id").to_numpy().tolist() == [[1, 4, 1], [2, 4, 1], [3, 2, 1]]


def test_urls_inherit_from_aliases(spark):
    made = [
        (1, "https://x.net/a", '<link rel="canonical" href="http://b.com/de/1">'),
        (2, "http://x.net/a/?q", ""),
        (3, "http://B.com/de/1", None),
        (4, "http://q.net/", '<meta http-equiv="refresh" content="0; url=/z">'),
        (5, None, "<link rel=canonical href=http://b.com/de/1>"),
        (6, "http://notcom/de/1", None),
        (7, "http://x.net/a/#q", ""),
    ]
    judged = url_filter.judge_urls(spark.createDataFrame(made, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in judged} == {
        1: ("x.net", None, "block"), 2: ("x.net", None, "allow"), 3: ("b.com", "com/de/", "block"),
        4: ("q.net", None, "allow"), 5: ("", None, "allow"), 6: ("notcom", None, "allow"),
        7: ("x.net", None, "block"),
    }


def test_pages_that_differ_in_the_query_are_judged_apart(spark):
    made = [
        (1, "http://x.net/view?id=1&p=2", '<link rel="canonical" href="http://b.com/de/1">'),
        (2, "http://x.net/view?id=2", ""),
        (3, "https://x.net/view?id=1&p=2#top", ""),
        (4, "http://x.net/other", '<link rel="canonical" href="/view?id=1&amp;p=2">'),
    ]
    judged = url_filter.judge_urls(spark.createDataFrame(made, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["verdict"] for r in judged} == {1: "block", 2: "allow", 3: "block", 4: "block"}


@pytest.mark.parametrize("part_words", [8, 1 << 20])
def test_benchmark_hits_equal_a_plain_search(spark, monkeypatch, part_words):
    """Texts of few different words, so that windows overlap and items repeat each other; with one automaton and with many."""
    monkeypatch.setattr(decontamination, "PART_WORDS", part_words)
    rng = np.random.default_rng(3)
    items = [(i, " ".join(f"W{k}" for k in rng.integers(0, 3, n))) for i, n in enumerate([0, 2, 3, 4, 5, 6, 7, 9, 9, 12])] + [(20, None)]
    made = [(i, ", ".join(f"w{k}" for k in rng.integers(0, 4, n))) for i, n in enumerate(rng.integers(0, 60, 40).tolist())] + [(99, None)]
    frames = spark.createDataFrame(made, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], set(r["items"])) for r in decontamination.remove_benchmark(*frames, window=5).collect()}
    for doc_id, doc in made:
        words, hit, met = re.findall(r"\w+", doc or ""), set(), set()
        for item_id, item in items:
            own = (item or "").lower().split()
            size = min(5, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    met.add(item_id)
        assert got[doc_id] == (len(words), len(hit), met)


@pytest.mark.parametrize("block", ["177", "1000", "100000"])
def test_archive_round_trip_with_records_inside_payloads(spark, block):
    fake = "WARC/1.0\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    made = [(i, f"http://a/{i}", None if i % 7 == 0 else "é" * i + fake * (i % 4) + "WARC/1.0\r\n" * (i % 3)) for i in range(30)]
    folder = fresh_dir(spark, "test-archive")
    warc.write_archive(spark.createDataFrame(made, "page_id long, url string, html string").coalesce(2), folder)
    usual = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in usual:
            spark.conf.set(key, block if "max" in key else "1")
        page = warc.header("WARC-Record-ID", "<urn:page:(.*)>").cast("long").alias("page")
        got = sorted((r["page"], bytes(r["payload"])) for r in warc.read_archive(spark, folder).select(page, "payload").collect())
    finally:
        for key, value in usual.items():
            spark.conf.set(key, value)
    assert got == [(i, (html or "").encode()) for i, _, html in made]


def test_archive_is_read_whole_though_settings_change_between_its_scans(spark):
    made = [(i, f"http://a/{i}", f"{text(i, 40)}") for i in range(200)]
    folder = fresh_dir(spark, "test-archive")
    warc.write_archive(spark.createDataFrame(made, "page_id long, url string, html string").coalesce(1), folder)
    key, usual = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set(key, "9000")
        records = warc.read_archive(spark, folder)
        spark.conf.set(key, "5000")
        assert sorted(bytes(r["payload"]).decode() for r in records.collect()) == sorted(html for _, _, html in made)
    finally:
        spark.conf.set(key, usual)


def test_equal_pages_are_revisits_of_the_first(spark, tmp_path):
    """Made-up pages: equal ones above and below 100 bytes, in characters of two bytes, a null and an empty one."""
    long, short, wide = "<p>same</p>" * 10, "<p>same</p>", "é" * 50
    html = {5: long, 3: long, 9: long, 4: short, 6: short, 7: wide, 8: wide, 1: None, 2: "", 10: wide[1:]}
    rows = [(i, f"http://a/{i}", page, "own") for i, page in html.items()]
    spark.createDataFrame(rows, "page_id long, url string, html string, digest string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r["page_id"]: tuple(r)[1:] for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    first = {5: 3, 9: 3, 8: 7}
    assert got == {
        i: (len(data := (page or "").encode()), hashlib.sha256(data).hexdigest(), "revisit" if i in first else "response", first.get(i))
        for i, page in html.items()
    }


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (7, 7), (None, 3)], "a long, b long")
    assert {r["node"]: r["component"] for r in components(chain).collect()} == {i: 0 for i in range(41)} | {90: 90, 100: 90}


def test_toxicity_on_held_out_documents(spark):
    """Labels of the given tables are synthetic; the model must rank held-out documents well."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity.scored_documents(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    ranks, toxic = scored["score"].rank(), scored["toxic"] == 1
    area = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert area > 0.9


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert packing.pack_documents(docs).count() == 0
    assert lines.drop_repeated_lines(docs).count() == 0
    assert near_duplicates.near_duplicate_groups(docs).count() == 0
    assert passages.shared_passages(docs).count() == 0
    assert decontamination.remove_benchmark(docs, items).count() == 0
    assert toxicity.score_toxicity(docs, toxicity.train(docs, labels)).count() == 0
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_line_checksum_of_the_given_documents(spark):
    """The registered result over odd rows equals a plain Python pass over them."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]

    def key(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = collections.defaultdict(set)
    for doc, t in rows:
        for line in (t or "").split("\n"):
            holders[key(line)].add(doc)
    want = []
    for doc, t in rows:
        kept = [x for x in (t or "").split("\n") if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc]
        want.append((doc, hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    got = lines.line_deduplicated_documents(spark, folder).select("doc_id", "kept_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_benchmark_passages_are_found_and_cut_in_one_python_worker(spark):
    docs = spark.createDataFrame([(1, "one two three four five six")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "two three four")], "item_id long, text string")
    found = decontamination.remove_benchmark(docs, items, window=3)
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert [tuple(r) for r in found.select("n_words", "n_hit", "items").collect()] == [(6, 3, [7])]
