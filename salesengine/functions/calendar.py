"""Calendar attributes of a sale date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesengine.functions.columns import col_
from salesengine.sources.ledger import CURRENT_SALES_SQL


def day_of_week(date: str | Column = "date") -> Column:
    """0 for Monday through 6 for Sunday."""
    return F.weekday(col_(date)).cast("int")


def calendar_columns(date: str | Column = "date") -> dict[str, Column]:
    d = col_(date)
    dow = day_of_week(d)
    return {
        "month": F.month(d).cast("int"),
        "day_of_week": dow,
        "week_of_year": F.weekofyear(d).cast("int"),  # ISO-8601 week
        "quarter": F.quarter(d).cast("int"),
        "is_weekend": dow.isin(5, 6),
    }


# DuckDB statement of every sale line's calendar columns.
CALENDAR_FEATURES_SQL = f"""WITH {CURRENT_SALES_SQL}
SELECT txn_id, date, month(date)::INT AS month, (isodow(date) - 1)::INT AS day_of_week, week(date)::INT AS week_of_year,
       quarter(date)::INT AS quarter, isodow(date) >= 6 AS is_weekend
FROM current_sales"""
