"""The corpus pipeline on a small folder, stage by stage."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_documents_columns_and_clean_texts(spark, sf_small, tmp_path):
    # columns named like the stages' own working values, made up for the test
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").selectExpr("*", "doc_id + 1 as score", "doc_id + 2 as n_lines", "doc_id + 3 as n_words")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = stage(spark, docs, sf_small)
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        assert docs.columns[-3:] == ["score", "n_lines", "n_words"]
        assert docs.where("score <> doc_id + 1 or n_lines <> doc_id + 2 or n_words <> doc_id + 3").isEmpty()
        kept[name] = docs.count() / before
    assert min(kept.values()) > 0.6 and kept["line dedup"] == 1


def test_run_packs_what_the_stages_kept(spark, sf_small):
    pieces = corpus_pipeline.run(spark, sf_small)
    total = pieces.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).toDF("doc_id", "a", "b")
    assert total.count() > 100 and total.where("a <> b").isEmpty()


def test_empty_documents_pass_through(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf_small).count() == 0
