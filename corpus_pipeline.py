"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each is a function of (spark, docs, data_dir); ``run`` writes what a
stage returns as Parquet and hands the table to the next one. All but the last return the
columns of ``documents``, with ``n_chars`` brought up to date where a text changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesengine.llm import decontamination, lines, near_duplicates, packing, toxicity
from salesengine.session import save

MAX_TOXICITY = 0.5


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def _beside_own(docs: DataFrame, working: set[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``step``, which adds columns named in ``working``, and return the documents' own columns unharmed."""
    aside = {c: f"_own_{c}" for c in docs.columns if c.lower() in working}
    return step(docs.withColumnsRenamed(aside)).select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones finds toxic.

    Null and empty texts stay, and so does everything if there are no labels of both kinds.
    """
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _beside_own(docs, {"score"}, lambda d: toxicity.score_toxicity(d, model).where(F.col("score") < MAX_TOXICITY))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that several documents share from all but the last of them.

    A null text becomes an empty one. Documents stay, also if they lose all lines.
    """
    return _with_length(_beside_own(docs, {"n_lines", "n_dropped"}, lines.drop_repeated_lines))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest doc_id.

    Documents without words are nobody's duplicates. Rows that share a doc_id stay or go together.
    """
    return near_duplicates.deduplicated(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts, and drop documents that mostly consist of them.

    Null and empty texts stay as they are; without items nothing changes.
    """
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _with_length(_beside_own(docs, {"n_words", "n_hit", "items"}, lambda d: decontamination.decontaminate(d, items)))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", cut_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs, _ = save(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
