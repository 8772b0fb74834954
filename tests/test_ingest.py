"""Ingestion rules against straightforward Python versions, and the request jobs
against DuckDB."""

from __future__ import annotations

import csv
import datetime as dt
import json
import math
import os
import re

import pytest

from salesengine import jobs
from salesengine.operators import validation
from salesengine.session import dataset_dir
from salesengine.sources.sinks import read_commits

SALE = ("date", "product_id", "customer_id", "quantity", "unit_price", "total_amount", "category")


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_read_sales_csv_picks_columns_by_name(spark, tmp_path):
    path = tmp_path / "sales.csv"
    # Made-up sales file for the test.
    path.write_text(
        "category,total_amount,date,product_id,customer_id,quantity,unit_price\n"
        '"Toys, Games",7.00,2024-01-05,P1,C1,2,3.50\n'
        "Food,x,2024-13-01,P2,C2,two,1\n"
    )
    from salesengine.sources.ledger import read_sales_csv

    rows = read_sales_csv(spark, str(path)).orderBy("product_id").collect()
    assert rows[0].category == "Toys, Games" and rows[0].quantity == 2 and rows[0].date == dt.date(2024, 1, 5)
    assert rows[1].total_amount is None and rows[1].quantity is None and rows[1].date is None


def test_a_sale_whose_date_was_corrected_is_not_appended_again(spark, tmp_path):
    # made-up sale, first landed in January and later corrected to February
    schema = (
        "txn_id bigint, revision int, date date, product_id string, customer_id string, quantity bigint,"
        " unit_price double, total_amount double, category string, source string, ingested_at timestamp"
    )
    for revision, month in ((1, 1), (2, 2)):
        sale = (7, revision, dt.date(2024, month, 5), "P1", "C1", 2, 1.5, 3.0, "Food", "pos", dt.datetime(2024, 3, 1))
        folder_of_run = tmp_path / "transactions.parquet"
        spark.createDataFrame([sale], schema).write.mode("overwrite").parquet(str(folder_of_run))
        jobs.append_transactions(spark, str(tmp_path)).count()
    table = read_commits(spark, dataset_dir(spark, str(tmp_path), "sales_table"))
    assert [r.transaction_id for r in table.collect()] == ["TXN-7"]


def test_products_without_dated_sales_have_no_predicted_units(spark):
    requests = spark.createDataFrame([(1, "forecast", "P", None), (2, "forecast", "Q", None)], "request_id long, route string, product_id string, days_ahead int")
    sales = spark.createDataFrame([("P", None, 3)], "product_id string, date date, quantity long")
    got = validation.request_forecast_batch(requests, sales).collect()
    assert [tuple(r) for r in got] == [(1, "P", 30, None, None, None, "Consider promotion")]
