"""State kept between runs and micro-batches, as tables that grow by commits.

A run commits what it changed as signed rows: -1 with the values that a correction replaced, +1 with the new
ones. Per-key sums of them (integers and DECIMAL, so corrections cancel exactly) are commits too. Every
few runs all earlier commits of a table are folded into one, and reads take the latest such base
and what came after it. A run writes no more than it changed, and a stop at any point leaves the
last committed state in place.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesengine.functions.columns import nan_to_null
from salesengine.schema import LEDGER_COLUMNS
from salesengine.sources.ledger import current_transactions
from salesengine.sources.sinks import commit, commits, read_commits

AMOUNT = "decimal(38,6)"  # exact sums for streamed money; ledger amounts are cents
CHANGE_COLUMNS = ("txn_id", "sign", "date", "product_id", "customer_id", "quantity", "amount")


def _latest_names(spark: SparkSession, table: str, upto: int | None = None) -> tuple[int, list[str]]:
    """The run that the base of ``table`` reaches, and the commits of the base and of later runs up to ``upto``."""
    known = [name.rsplit("-", 1) for name in commits(spark, table)]
    within = [(kind, int(run)) for kind, run in known if upto is None or int(run) <= upto]
    base = max((run for kind, run in within if kind == "base"), default=-1)
    names = [f"run-{run}" for kind, run in within if kind == "run" and run > base]
    return base, names + ([f"base-{base}"] if base >= 0 else [])


def _latest(spark: SparkSession, table: str, upto: int | None = None) -> tuple[int, DataFrame | None]:
    """The run that the base of ``table`` reaches, and the rows of the base and of later runs up to ``upto``."""
    base, names = _latest_names(spark, table, upto)
    return base, read_commits(spark, table, names)


def _signed(rows: DataFrame, sign: int, row: F.Column) -> DataFrame:
    amount = nan_to_null("total_amount").cast(AMOUNT).alias("amount")
    return rows.select("txn_id", F.lit(sign).alias("sign"), "date", "product_id", "customer_id", "quantity", amount, row.alias("row"))


def merge_run(batch: DataFrame, root: str, run_id: int) -> DataFrame:
    """Merge ledger rows into the current table below ``root`` and return this run's changes.

    Higher revisions replace lower ones whatever order they arrive in; rows already merged change nothing. A
    run that comes again gets the changes it committed before.
    """
    spark, table = batch.sparkSession, f"{root}/ledger"
    if f"run-{run_id}" not in commits(spark, table):
        latest = current_transactions(batch.select(*LEDGER_COLUMNS))
        row, held = F.struct(*LEDGER_COLUMNS), read_current(spark, root, run_id - 1)
        changes = _signed(latest, 1, row)
        if held is not None:
            old = held.select("txn_id", F.struct(*LEDGER_COLUMNS).alias("old"))
            newer = latest.join(old, "txn_id", "left").where("old is null or revision > old.revision")
            replaced = newer.where("old is not null").select("old.*")
            changes = _signed(newer, 1, row).unionByName(_signed(replaced, -1, F.lit(None).cast(changes.schema["row"].dataType)))
        commit(changes, table, f"run-{run_id}")
    return read_commits(spark, table, [f"run-{run_id}"]).select(*CHANGE_COLUMNS)


def read_current(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame | None:
    """The current row of every ``txn_id`` after the last run, or after run ``upto``; None before the first run.

    A single commit holds each ``txn_id`` once, so its rows are taken as they are.
    """
    _, names = _latest_names(spark, f"{root}/ledger", upto)
    if not names:
        return None
    rows = read_commits(spark, f"{root}/ledger", names).where("sign = 1").select("row.*")
    return rows if len(names) == 1 else current_transactions(rows)


def compact_current(spark: SparkSession, root: str, run_id: int) -> None:
    """Fold the current table up to ``run_id`` into one commit."""
    commit(_signed(read_current(spark, root, run_id), 1, F.struct(*LEDGER_COLUMNS)), f"{root}/ledger", f"base-{run_id}")


def write_deltas(deltas: DataFrame, root: str, name: str, run_id: int) -> None:
    """Commit this run's deltas of ``name``; a replayed run has done so already."""
    commit(deltas, f"{root}/{name}", f"run-{run_id}")


def _sums(rows: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def read_sums(spark: SparkSession, root: str, name: str, keys: Sequence[str], measures: Sequence[str]) -> DataFrame | None:
    """All deltas of ``name``, summed per key; None before the first run."""
    _, rows = _latest(spark, f"{root}/{name}")
    return None if rows is None else _sums(rows, keys, measures)


def compact(spark: SparkSession, root: str, name: str, keys: Sequence[str], measures: Sequence[str], upto: int) -> None:
    """Fold the deltas of runs up to ``upto`` into one commit, without keys whose sums are all zero."""
    base, rows = _latest(spark, f"{root}/{name}", upto)
    if rows is None or base == upto:
        return
    folded = _sums(rows, keys, measures)
    casts = [F.col(f.name).cast(f.dataType) for f in rows.schema.fields]
    nonzero = reduce(lambda a, b: a | b, [F.coalesce(F.col(m) != 0, F.lit(False)) for m in measures])
    commit(folded.where(nonzero).select(*casts), f"{root}/{name}", f"base-{upto}")
