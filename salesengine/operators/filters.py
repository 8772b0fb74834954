"""Row filters on the sales table. All are plain predicates Catalyst can push down."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesengine.sources.ledger import CURRENT_SALES_SQL


def _date(value) -> Column | None:
    if value is None:
        return None
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def latest_date(sales: DataFrame) -> Column:
    """The latest non-null sale date, as a scalar subquery."""
    return sales.agg(F.max("date")).scalar()


def filter_date_range(sales: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Keep rows with ``start_date <= date <= end_date``; each bound is optional.

    With no bound every row stays, undated ones included; with any bound, undated
    rows go.
    """
    start, end = _date(start_date), _date(end_date)
    if start is None and end is None:
        return sales
    cond = F.col("date").isNotNull()
    if start is not None:
        cond = cond & (F.col("date") >= start)
    if end is not None:
        cond = cond & (F.col("date") <= end)
    return sales.where(cond)


def filter_lookback(sales: DataFrame, days: int = 90, as_of=None) -> DataFrame:
    """Keep rows dated after ``as_of - days``; later rows stay (no upper bound)."""
    anchor = _date(as_of) if as_of is not None else latest_date(sales)
    return sales.where(F.col("date") > F.date_sub(anchor, int(days)))


def filter_product(sales: DataFrame, product_id: str) -> DataFrame:
    """Rows of one product, matched exactly as stored."""
    return sales.where(F.col("product_id") == F.lit(product_id))


# DuckDB statements of the default filters over the ``transactions`` view.
FILTER_LOOKBACK_SQL = f"""WITH {CURRENT_SALES_SQL}
SELECT * FROM current_sales WHERE date > (SELECT max(date) FROM current_sales) - 90"""

FILTER_PRODUCT_SQL = f"""WITH {CURRENT_SALES_SQL}
SELECT * FROM current_sales WHERE product_id = 'SKU-000001'"""
