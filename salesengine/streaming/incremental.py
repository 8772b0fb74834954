"""Runs that merge newly landed ledger rows and keep per-key report state.

A run takes the rows ingested after the previous run's high-water mark. The
mark it will use is recorded before any work, so a restarted run processes the
same rows and reuses the changes it already saved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesengine.sources.sinks import commit, read_commits
from salesengine.streaming import state

AMOUNT = state.AMOUNT


def _marks(spark: SparkSession, root: str, kind: str) -> dict[int, dt.datetime]:
    """The high-water mark of every run that is ``planned`` or ``done``."""
    rows = read_commits(spark, f"{root}/{kind}")
    return {} if rows is None else {r["run_id"]: r["mark"] for r in rows.collect()}


def _record(spark: SparkSession, root: str, kind: str, run_id: int, mark: dt.datetime) -> None:
    commit(spark.createDataFrame([(run_id, mark)], "run_id int, mark timestamp"), f"{root}/{kind}", f"run-{run_id}")


def merge_new_rows(ledger: DataFrame, root: str, compact_every: int = 10) -> tuple[int, DataFrame | None]:
    """Merge rows landed since the last run into the current table below ``root``.

    Returns ``(run_id, changes)``; ``changes`` is None when nothing new landed. Every ``compact_every`` runs the table
    is folded into one commit.
    """
    spark = ledger.sparkSession
    done, planned = _marks(spark, root, "done"), _marks(spark, root, "planned")
    last = max(done, default=0)
    run_id, previous_mark = last + 1, done.get(last)
    rows = ledger if previous_mark is None else ledger.where(F.col("ingested_at") > F.lit(previous_mark))
    if run_id not in planned:
        mark = rows.agg(F.max("ingested_at")).first()[0]
        if mark is None:
            return last, None
        _record(spark, root, "planned", run_id, mark)
        planned[run_id] = mark
    changes = state.merge_run(rows.where(F.col("ingested_at") <= F.lit(planned[run_id])), root, run_id)
    if compact_every and run_id % compact_every == 0:
        state.compact_current(spark, root, run_id)
    return run_id, changes


def finish_run(spark: SparkSession, root: str, run_id: int) -> None:
    _record(spark, root, "done", run_id, _marks(spark, root, "planned")[run_id])


def upsert_current(ledger: DataFrame, root: str) -> DataFrame:
    """Merge new ledger rows into the current table and return the table."""
    run_id, changes = merge_new_rows(ledger, root)
    if changes is not None:
        finish_run(ledger.sparkSession, root, run_id)
    return state.read_current(ledger.sparkSession, root)


def customer_deltas(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Signed per-customer sums and per-(customer, day) counts of a run."""
    c = changes.where(F.col("customer_id").isNotNull())
    s = F.col("sign")
    has_amount = F.col("amount").isNotNull()
    sums = c.groupBy("customer_id").agg(
        F.sum(F.when(has_amount, s * F.col("amount"))).cast(AMOUNT).alias("revenue"),
        F.sum(F.when(has_amount, s).otherwise(0)).cast("bigint").alias("amounts"),
        F.sum(s).cast("bigint").alias("rows"),
    )
    days = c.where(F.col("date").isNotNull()).groupBy("customer_id", "date").agg(F.sum(s).cast("bigint").alias("n"))
    return sums, days


def customer_history_state(spark: SparkSession, root: str) -> DataFrame:
    sums = state.read_sums(spark, root, "customer_sums", ["customer_id"], ["revenue", "amounts", "rows"])
    days = state.read_sums(spark, root, "customer_days", ["customer_id", "date"], ["n"])
    if sums is None:
        sums = spark.createDataFrame([], f"customer_id string, revenue {AMOUNT}, amounts bigint, rows bigint")
    if days is None:
        days = spark.createDataFrame([], "customer_id string, date date, n bigint")
    live_days = days.where(F.col("n") > 0).groupBy("customer_id").agg(
        F.min("date").alias("first_purchase"), F.max("date").alias("last_purchase")
    )
    out = sums.where(F.col("rows") > 0).join(live_days, "customer_id", "left")
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast("double")
    return out.select(
        "customer_id",
        revenue.alias("total_revenue"),
        F.try_divide(F.col("revenue").cast("double"), F.col("amounts").cast("double")).alias("avg_order_value"),
        F.col("amounts").cast("bigint").alias("order_count"),
        "first_purchase",
        "last_purchase",
    )


def incremental_customer_history(
    ledger: DataFrame, root: str, compact_every: int = 10
) -> DataFrame:
    """One run: merge newly landed rows, record the customer deltas they cause,
    and return the customer history table as of this run. Every
    ``compact_every`` runs the deltas fold into a new base version."""
    spark = ledger.sparkSession
    run_id, changes = merge_new_rows(ledger, root, compact_every)
    if changes is not None:
        sums, days = customer_deltas(changes)
        state.write_deltas(sums, root, "customer_sums", run_id)
        state.write_deltas(days, root, "customer_days", run_id)
        if compact_every and run_id % compact_every == 0:
            state.compact(spark, root, "customer_sums", ["customer_id"], ["revenue", "amounts", "rows"], run_id)
            state.compact(spark, root, "customer_days", ["customer_id", "date"], ["n"], run_id)
        finish_run(spark, root, run_id)
    return customer_history_state(spark, root)
