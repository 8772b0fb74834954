"""One sales ledger for all origins: landed transactions, posted messages and till exports.

Every sale has an ``origin`` and a key that is unique within it. The table only grows: an import adds the sales and
revisions that it does not hold yet, and readers take the highest revision of each sale. Nothing links sales of
different origins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesengine.functions.columns import nan_to_null
from salesengine.schema import SALE_COLUMNS
from salesengine.session import cut_lineage
from salesengine.sources import csv_export, posts
from salesengine.sources.ledger import current_transactions
from salesengine.sources.sinks import append_new, read_commits

KEY = ("origin", "origin_key")


def _from(rows: DataFrame, origin: str, key: Column, revision: Column) -> DataFrame:
    amount = nan_to_null("total_amount").alias("total_amount")
    columns = [amount if c == "total_amount" else F.col(c) for c in SALE_COLUMNS]
    return rows.select(F.lit(origin).alias("origin"), key.alias("origin_key"), revision.cast("int").alias("revision"), *columns)


def import_sales(
    table: str, quarantine: str, ledger: DataFrame | None = None, messages: DataFrame | None = None, export_lines: DataFrame | None = None
) -> None:
    """Add the sales of any of the three origins to ``table``.

    ``ledger`` holds landed transactions, ``messages`` posted ones, ``export_lines`` the lines of till exports. Rejected messages
    and lines go to ``quarantine`` with their reasons. Importing the same rows again adds nothing.
    """
    parts, rejected = [], []
    if ledger is not None:
        parts.append(_from(current_transactions(ledger), "ledger", F.col("txn_id").cast("string"), F.col("revision")))
    if messages is not None:
        parsed = cut_lineage(posts.parse_posts(messages)).withColumn("origin_key", F.col("post_id").cast("string"))
        parts.append(_from(parsed.where("status = 'accepted'"), "post", F.col("origin_key"), F.lit(1)))
        rejected.append(parsed.where("status = 'rejected'").select(F.lit("post").alias("origin"), "origin_key", "reasons", F.col("payload").alias("body")))
    if export_lines is not None:
        checked = cut_lineage(csv_export.validate_export_rows(csv_export.read_csv_export(export_lines)))
        checked = checked.withColumn("origin_key", F.concat_ws(":", "file_name", F.col("line_no").cast("string")))
        parts.append(_from(checked.where("status = 'valid'"), "csv", F.col("origin_key"), F.lit(1)))
        lines = export_lines.select("file_name", "line_no", F.col("line").alias("body"))
        bad = checked.where("status = 'rejected'").join(lines, ["file_name", "line_no"])
        rejected.append(bad.select(F.lit("csv").alias("origin"), "origin_key", "reasons", "body"))
    if parts:
        append_new(reduce(DataFrame.unionByName, parts), table, [*KEY, "revision"])
    if rejected:
        append_new(reduce(DataFrame.unionByName, rejected), quarantine, KEY)


def read_sales(spark: SparkSession, table: str) -> DataFrame:
    """The current sales of all origins: ``origin``, ``origin_key`` and the seven sale columns that every report reads."""
    latest = Window.partitionBy(*KEY).orderBy(F.desc("revision"))
    rows = read_commits(spark, table).withColumn("pick", F.row_number().over(latest)).where("pick = 1")
    return rows.select(*KEY, *SALE_COLUMNS)
