"""The landed sales ledger and its current state.

The ledger keeps every revision of a sale line and may hold identical copies of a
row. Analyses run on the *current* ledger: per ``txn_id`` only the row with the
highest revision, each copy counted once. Filters on sale columns must run after
this step, because a later revision can change a sale's date, product or customer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesengine.functions.columns import nan_to_null
from salesengine.schema import LEDGER_COLUMNS, SALE_COLUMNS, SALES_SCHEMA


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the landed ledger (Parquet) with its declared columns."""
    return spark.read.parquet(path).select(*LEDGER_COLUMNS)


def current_transactions(ledger: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per ``txn_id``: its row with the highest revision.

    Copies of a (txn_id, revision) are identical, so any one of them will do.
    The ledger is exchanged once on ``txn_id`` and each partition sorted by
    (txn_id, revision); there is no map-side pre-aggregation because a
    transaction rarely has more than one row. Columns a later projection never
    reads are pruned before the exchange.
    """
    wanted = ["txn_id", "revision"] + [c for c in (columns or LEDGER_COLUMNS) if c not in ("txn_id", "revision")]
    latest_first = Window.partitionBy("txn_id").orderBy(F.col("revision").desc())
    return (
        ledger.select(*wanted)
        .withColumn("_pick", F.row_number().over(latest_first))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )


def prepare_sales(current: DataFrame) -> DataFrame:
    """Conform current transactions to the seven analysis columns plus ``txn_id``.

    NaN in the two float columns becomes NULL; nothing is filtered or re-cased.
    """
    return current.select(
        "txn_id",
        "date",
        "product_id",
        "customer_id",
        "quantity",
        nan_to_null("unit_price").alias("unit_price"),
        nan_to_null("total_amount").alias("total_amount"),
        "category",
    )


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a sales CSV with a header into the seven typed sale columns.

    Columns are picked by name, so their order in the file does not matter;
    a value that does not parse as its type becomes NULL.
    """
    raw = spark.read.option("header", True).option("escape", '"').csv(path)
    types = {f.name: f.dataType.simpleString() for f in SALES_SCHEMA.fields}
    present = set(raw.columns)
    return raw.select(
        *[
            (F.col(c).try_cast(t) if c in present else F.lit(None).cast(t)).alias(c)
            for c, t in types.items()
        ]
    )


def load_sales(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Current, conformed sales from a ledger folder."""
    return prepare_sales(current_transactions(read_ledger(spark, ledger_path)))


def with_transaction_ids(current: DataFrame) -> DataFrame:
    """Stable ``TXN-<txn_id>`` ids and the year / month partition columns."""
    return current.select(
        F.concat(F.lit("TXN-"), F.col("txn_id").cast("string")).alias("transaction_id"),
        F.year("date").cast("int").alias("year"),
        F.month("date").cast("int").alias("month"),
        *SALE_COLUMNS,
    )


# DuckDB statement of the current, conformed sales table over a ``transactions``
# view; the queries' SQL statements build on it.
CURRENT_SALES_SQL = """current_sales AS (
  SELECT txn_id, date, product_id, customer_id, quantity,
         CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
         CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount,
         category
  FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY revision DESC) AS rn
        FROM transactions)
  WHERE rn = 1)"""

PREPARE_SALES_SQL = f"WITH {CURRENT_SALES_SQL} SELECT * FROM current_sales"
