"""Column names and types shared by the sources, operators and sinks."""

from pyspark.sql import types as T

# The seven columns of a sale line, in the order every report lists them.
SALE_COLUMNS = ("date", "product_id", "customer_id", "quantity", "unit_price", "total_amount", "category")

# The landed ledger as point-of-sale, web, CSV and API sources deliver it.
LEDGER_COLUMNS = ("txn_id", "revision") + SALE_COLUMNS + ("source", "ingested_at")

SALES_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("category", T.StringType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [T.StructField("txn_id", T.LongType()), T.StructField("revision", T.IntegerType())]
    + list(SALES_SCHEMA.fields)
    + [T.StructField("source", T.StringType()), T.StructField("ingested_at", T.TimestampType())]
)

# Weekday names, Monday first, for the staffing insight.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
