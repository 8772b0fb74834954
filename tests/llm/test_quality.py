"""Quality rules on small made-up texts, and on held-out labels."""

from __future__ import annotations

import numpy as np
import pytest

from salesengine.llm import quality

GOOD = "The shop opens at nine. Fresh bread and {} cakes are sold until noon, then the baker rests."
BAD = "BUY {} NOW!!! $$$ BUY {} NOW!!! $$$ ### BUY"


def test_statistics_describe_whole_texts(spark):
    rows = [(1, "Ab ab AB\nx1, ß"), (2, None), (3, ""), (4, "same line\nsame line\nother")]
    got = {r["doc_id"]: r["statistics"] for r in quality.text_statistics(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    one = got[1]
    assert (one["words"], one["lines"], one["longest_word"]) == (5, 2, 3)
    assert one["distinct_words"] == pytest.approx(3 / 5) and one["capitals"] == pytest.approx(3 / 15) and one["digits"] == pytest.approx(1 / 15)
    assert got[4]["distinct_lines"] == pytest.approx(2 / 3) and got[4]["words"] == 5
    assert set(got[2]) == set(got[3]) == {0.0}


def test_rules_tell_good_texts_from_bad_ones(spark):
    rows = [(i, (GOOD if i % 3 else BAD).replace("{}", f"item{i}"), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame([(i, t, -1.0) for i, t, _ in rows] + [(None, None, 0.0), (900, "", 0.0), (0, rows[0][1], 0.0)], "doc_id int, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:200]] + [(5, None), (None, 1), (7, 3)], "doc_id int, quality int")
    scored = quality.score_quality(docs, labels)
    assert scored.columns == docs.columns
    got = [(r["doc_id"], r["score"]) for r in scored.collect()]
    assert len(got) == 303 and all(0 <= s <= 1 for _, s in got)
    assert all((s > 0.5) == (i % 3 > 0) for i, s in got if i is not None and i < 300)


def test_without_both_labels_every_text_scores_alike(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "C!")], "doc_id int, text string")
    for labels, want in (([], 0.5), ([(1, 1)], 0.75)):
        scored = quality.score_quality(docs, spark.createDataFrame(labels, "doc_id int, quality int")).collect()
        assert [round(r["score"], 6) for r in scored] == [want, want]
    assert quality.score_quality(docs.limit(0), spark.createDataFrame([(1, 1)], "doc_id int, quality int")).count() == 0


def test_column_expression_equals_the_rules(spark):
    rng = np.random.default_rng(1)
    x = rng.random((400, len(quality.STATISTICS)))
    y = ((x[:, 3] > 0.5) & (x[:, 9] <= 0.7)).astype(float)
    model = quality.fit(x, y)
    frame = spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(x)], ["i", *quality.STATISTICS])
    from pyspark.sql import functions as F

    got = {r["i"]: r["s"] for r in frame.select("i", F.struct(*quality.STATISTICS).alias("statistics")).select("i", model.score().alias("s")).collect()}
    place = {name: k for k, name in enumerate(quality.STATISTICS)}
    for i, row in enumerate(x):
        total = model.constant + sum(w for rule, w in model.rules if all((row[place[c.statistic]] > c.limit) == c.above for c in rule))
        assert got[i] == pytest.approx(1 / (1 + np.exp(-total)))
    assert np.mean([(got[i] > 0.5) == (y[i] > 0) for i in range(400)]) > 0.97


def test_held_out_documents_are_rated_well(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    rows = quality.rated_documents(spark, sf_mid).join(labels, "doc_id").where("held_out and quality in (0, 1)").collect()
    assert len(rows) > 30 and np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.93
