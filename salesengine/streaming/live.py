"""Structured Streaming jobs over the ledger and the ingest feeds.

Spark's state store keeps the landed revisions of every ``txn_id``, so a micro-batch meets only the sales that it
touches. The store lies on the executors' disks, so their memory doesn't limit how many sales there are. What a batch
changes is committed as per-key deltas under the batch's number, which a replayed batch finds done. No watermark is
used: late rows and corrections must count in full, whatever their sale date.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesengine.functions.columns import nan_to_null
from salesengine.session import cut_lineage
from salesengine.sources import csv_export, posts
from salesengine.sources.sinks import commit, read_commits
from salesengine.streaming import state

AMOUNT = state.AMOUNT
LEDGER_OUTPUTS = ("daily_revenue", "product_stats", "live_metrics")

_STATE_STORE = "spark.sql.streaming.stateStore"
# RocksDB keeps state on disk, within one memory limit per executor. Counting its keys would cost a lookup for each write.
_STATE_ON_DISK = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def _deltas(changes: DataFrame) -> dict[str, DataFrame]:
    s, amt = F.col("sign"), F.col("amount")
    signed_amt = F.when(amt.isNotNull(), s * amt)
    daily = changes.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.sum(signed_amt).cast(AMOUNT).alias("revenue"), F.sum(s).cast("bigint").alias("rows")
    )
    prod = changes.where(F.col("product_id").isNotNull())
    product_sums = prod.groupBy("product_id").agg(
        F.sum(s * F.coalesce(F.col("quantity"), F.lit(0))).cast("bigint").alias("units"),
        F.sum(signed_amt).cast(AMOUNT).alias("revenue"),
        F.sum(F.when(F.col("date").isNotNull(), s).otherwise(0)).cast("bigint").alias("dated_rows"),
        F.sum(s).cast("bigint").alias("rows"),
    )
    pairs = prod.where(F.col("customer_id").isNotNull()).groupBy("product_id", "customer_id").agg(
        F.sum(s).cast("bigint").alias("n")
    )
    totals = changes.agg(F.sum(signed_amt).cast(AMOUNT).alias("revenue"), F.sum(s).cast("bigint").alias("rows")).select(
        F.lit(0).alias("k"), "*"
    )
    customers = changes.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum(s).cast("bigint").alias("n")
    )
    products = prod.groupBy("product_id").agg(F.sum(s).cast("bigint").alias("n"))
    return {
        "daily": daily,
        "product_sums": product_sums,
        "product_customers": pairs,
        "totals": totals,
        "customers": customers,
        "products": products,
    }


_NEEDS = {
    "daily_revenue": ("daily",),
    "product_stats": ("product_sums", "product_customers"),
    "live_metrics": ("totals", "customers", "products"),
}

# The sale columns, besides the amount, that each output is made of.
_READS = {
    "daily_revenue": {"date"},
    "product_stats": {"date", "product_id", "customer_id", "quantity"},
    "live_metrics": {"product_id", "customer_id"},
}

# Keys and measures of each delta table, for reads and compaction.
_SHAPES = {
    "daily": (["date"], ["revenue", "rows"]),
    "product_sums": (["product_id"], ["units", "revenue", "dated_rows", "rows"]),
    "product_customers": (["product_id", "customer_id"], ["n"]),
    "totals": (["k"], ["revenue", "rows"]),
    "customers": (["customer_id"], ["n"]),
    "products": (["product_id"], ["n"]),
}


def compact_outputs(spark: SparkSession, root: str, upto: int, outputs: Iterable[str] = LEDGER_OUTPUTS) -> None:
    """Fold the deltas of batches up to ``upto`` into new base versions."""
    for out in outputs:
        for name in _NEEDS[out]:
            keys, measures = _SHAPES[name]
            state.compact(spark, root, name, keys, measures, upto)


def landed_revisions(ledger_stream: DataFrame, outputs: Iterable[str] = LEDGER_OUTPUTS) -> DataFrame:
    """For each ``txn_id`` in a micro-batch, all its revisions so far, each with the time of the batch that brought it.

    Spark writes that time down with the batch, so a replayed batch sees the same one. Columns that none of ``outputs``
    is made of are kept as nulls.
    """
    read = set().union(*(_READS[out] for out in outputs))
    types = {f.name: f.dataType for f in ledger_stream.schema.fields}
    columns = [F.col(c) if c in read else F.lit(None).cast(types[c]).alias(c) for c in ("date", "product_id", "customer_id", "quantity")]
    amount = nan_to_null("total_amount").cast(AMOUNT).alias("amount")
    revision = F.struct("revision", "seen", *columns, amount)
    return ledger_stream.withColumn("seen", F.current_timestamp()).groupBy("txn_id").agg(F.collect_list(revision).alias("revisions"))


def changes_of(touched: DataFrame) -> DataFrame:
    """What a micro-batch changes, as signed rows: the highest revision so far, and the one that it replaces."""
    now = F.array_max(F.transform("revisions", lambda r: r["seen"]))
    old = F.array_max(F.filter("revisions", lambda r: r["seen"] < F.col("now")))
    found = touched.withColumn("now", now).select("txn_id", F.array_max("revisions").alias("new"), old.alias("old"))
    found = found.where("old is null or new.revision > old.revision")
    sides = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")))
    return found.select("txn_id", F.explode(sides).alias("side")).where("side.row is not null").select("txn_id", "side.sign", "side.row.*")


def record_changes(changes: DataFrame, root: str, batch_id: int, outputs: Iterable[str] = LEDGER_OUTPUTS) -> None:
    """Commit the deltas that ``outputs`` need from one batch's changes."""
    changes = cut_lineage(changes)
    deltas = _deltas(changes)
    for out in outputs:
        for name in _NEEDS[out]:
            state.write_deltas(deltas[name], root, name, batch_id)


def daily_revenue_state(spark: SparkSession, root: str) -> DataFrame:
    daily = state.read_sums(spark, root, "daily", ["date"], ["revenue", "rows"])
    return daily.where(F.col("rows") > 0).select(
        "date", F.coalesce(F.col("revenue"), F.lit(0)).cast("double").alias("revenue")
    )


def product_stats_state(spark: SparkSession, root: str) -> DataFrame:
    sums = state.read_sums(spark, root, "product_sums", ["product_id"], ["units", "revenue", "dated_rows", "rows"])
    pairs = state.read_sums(spark, root, "product_customers", ["product_id", "customer_id"], ["n"])
    distinct = pairs.where(F.col("n") > 0).groupBy("product_id").agg(F.count(F.lit(1)).alias("unique_customers"))
    return (
        sums.where(F.col("rows") > 0)
        .join(distinct, "product_id", "left")
        .select(
            "product_id",
            F.col("units").cast("bigint").alias("units"),
            F.coalesce(F.col("revenue"), F.lit(0)).cast("double").alias("revenue"),
            F.coalesce(F.col("unique_customers"), F.lit(0)).cast("bigint").alias("unique_customers"),
            F.col("dated_rows").cast("bigint").alias("transaction_count"),
        )
    )


def live_metrics_state(spark: SparkSession, root: str) -> DataFrame:
    totals = state.read_sums(spark, root, "totals", ["k"], ["revenue", "rows"])
    customers = state.read_sums(spark, root, "customers", ["customer_id"], ["n"])
    products = state.read_sums(spark, root, "products", ["product_id"], ["n"])
    counts = (
        totals.select(
            F.coalesce(F.col("revenue"), F.lit(0)).cast("double").alias("total_revenue"),
            F.col("rows").cast("bigint").alias("total_transactions"),
            F.lit(None).cast("bigint").alias("uc"),
            F.lit(None).cast("bigint").alias("up"),
        )
        .unionByName(customers.where(F.col("n") > 0).agg(F.count(F.lit(1)).alias("uc")), allowMissingColumns=True)
        .unionByName(products.where(F.col("n") > 0).agg(F.count(F.lit(1)).alias("up")), allowMissingColumns=True)
        .agg(
            F.max("total_revenue").alias("total_revenue"),
            F.max("total_transactions").alias("total_transactions"),
            F.max("uc").alias("unique_customers"),
            F.max("up").alias("unique_products"),
        )
    )
    return counts.select(
        "total_revenue",
        "total_transactions",
        F.try_divide("total_revenue", F.col("total_transactions").cast("double")).alias("average_order_value"),
        "unique_customers",
        "unique_products",
        F.try_divide("total_revenue", F.col("unique_customers").cast("double")).alias("revenue_per_customer"),
    )


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state on disk, unless the session names a state store of its own."""
    chosen = spark.conf.get(f"{_STATE_STORE}.providerClass", None)
    added = {} if chosen else {k: v for k, v in _STATE_ON_DISK.items() if spark.conf.get(k, None) is None}
    for key, value in added.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


def start_ledger_stream(
    ledger_stream: DataFrame,
    root: str,
    checkpoint: str,
    outputs: Iterable[str] = LEDGER_OUTPUTS,
    publish: str | None = None,
    trigger: dict | None = None,
    compact_every: int = 20,
) -> StreamingQuery:
    """Maintain ``outputs`` from a stream of ledger rows.

    With ``publish`` set, every micro-batch also appends the refreshed all-time
    key metrics, stamped with the batch id, to that folder: with the default
    trigger, a row every five seconds. Every ``compact_every`` batches the
    deltas are folded into a new base version, so reads stay bounded.
    """
    outputs = tuple(outputs)

    def handle(batch: DataFrame, batch_id: int) -> None:
        record_changes(changes_of(batch), root, batch_id, outputs)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_outputs(batch.sparkSession, root, batch_id, outputs)
        if publish:
            row = live_metrics_state(batch.sparkSession, root).withColumn("batch_id", F.lit(batch_id))
            commit(row.withColumn("published_at", F.current_timestamp()), publish, f"batch-{batch_id}")

    writer = landed_revisions(ledger_stream, outputs).writeStream.outputMode("update").foreachBatch(handle)
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "5 seconds"}))
    with _state_on_disk(ledger_stream.sparkSession):
        return writer.start()


def latest_published(spark: SparkSession, publish: str) -> DataFrame:
    """The last published metrics row."""
    return read_commits(spark, publish).orderBy(F.desc("batch_id")).limit(1).drop("batch_id", "published_at")


def start_post_ingest(
    posts_stream: DataFrame, ledger_path: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Validate posted messages as they arrive. Spark's state store knows the post ids seen before, so redeliveries
    add nothing, and each batch is one commit of either sink, which a replayed batch finds done."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = cut_lineage(posts.parse_posts(batch))
        commit(parsed.where(F.col("status") == "accepted").drop("payload"), ledger_path, f"batch-{batch_id}")
        commit(parsed.where(F.col("status") == "rejected"), quarantine_path, f"batch-{batch_id}")

    writer = posts_stream.dropDuplicates(["post_id"]).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def posted_results(spark: SparkSession, ledger_path: str, quarantine_path: str) -> DataFrame:
    cols = list(posts.RESULT_COLUMNS)
    return read_commits(spark, ledger_path).select(*cols).unionByName(read_commits(spark, quarantine_path).select(*cols))


def start_csv_import(
    lines_stream: DataFrame, ledger_path: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Import export files as they are dropped; each file is parsed with its own
    header and imported once (appends skip files the sinks already hold)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        csv_export.import_csv_exports(batch, ledger_path, quarantine_path, keep_status=True)

    writer = lines_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def imported_results(spark: SparkSession, ledger_path: str, quarantine_path: str) -> DataFrame:
    return read_commits(spark, ledger_path).unionByName(read_commits(spark, quarantine_path))
