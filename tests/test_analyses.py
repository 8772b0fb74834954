"""Baskets, retention, prices, demand, churn, journeys, and the ledger of all origins."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesengine import jobs
from salesengine.operators import baskets, churn, cube, demand, journeys, metrics, pricing, retention, stock
from salesengine.session import dataset_dir, parts_for
from salesengine.sources import unified
from salesengine.sources.sinks import read_commits
from tests.compare import assert_same, duck

STATEMENTS = {
    "cross_sell_pairs": (baskets.CROSS_SELL_PAIRS_SQL, ["product_a", "product_b"]),
    "customer_retention": (retention.CUSTOMER_RETENTION_SQL, ["cohort_month", "months_since"]),
    "price_elasticity": (pricing.PRICE_ELASTICITY_SQL, ["product_id"]),
    "sales_cube": (cube.SALES_CUBE_SQL, ["month", "category", "source"]),
    "stock_levels": (stock.STOCK_LEVELS_SQL, ["product_id"]),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_its_statement(spark, name, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    sql, keys = STATEMENTS[name]
    assert_same(getattr(jobs, name)(spark, data), duck(data), sql, keys, rel=1e-6)


def sales_of(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, date date, product_id string, quantity long, unit_price double, total_amount double")


def test_large_baskets_are_paired_in_parts(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PART", 7)
    day, rng = dt.date(2024, 5, 1), np.random.default_rng(2)
    held = {("a", day): range(60), ("b", day): range(5), ("a", dt.date(2024, 5, 2)): [3], ("c", day): rng.choice(60, 30, replace=False)}
    rows = [(c, d, f"P{p:02}", 1, 1.0, 1.0) for (c, d), basket in held.items() for p in basket]
    rows += [("a", day, "P01", 1, 1.0, 1.0), (None, day, "P01", 1, 1.0, 1.0), ("a", None, "P01", 1, 1.0, 1.0), ("a", day, None, 1, 1.0, 1.0)]
    sets = [{f"P{p:02}" for p in basket} for basket in held.values()]
    sold = collections.Counter(p for s in sets for p in s)
    together = collections.Counter(pair for s in sets for pair in itertools.combinations(sorted(s), 2))
    got = {(r[0], r[1]): tuple(r)[2:] for r in baskets.cross_sell_pairs(sales_of(spark, rows)).collect()}
    assert got == {(a, b): pytest.approx((n, n / sold[a], n / sold[b], n * 4 / sold[a] / sold[b])) for (a, b), n in together.items()}


def test_retention_starts_at_one_and_covers_every_month(spark, sf_small):
    rows = jobs.customer_retention(spark, sf_small).collect()
    assert all(r["retention"] == 1 for r in rows if r["months_since"] == 0)
    dated = jobs.sales(spark, sf_small).where("customer_id is not null and date is not null")
    assert sum(r["customers"] for r in rows if r["months_since"] == 0) == dated.select("customer_id").distinct().count()


def test_elasticity_is_the_slope_whatever_the_currency(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(20)]
    rows = []
    for i, day in enumerate(days):
        price = 1.0 + i % 5
        rows += [(None, day, p, q, price * scale, 1.0) for p, q, scale in (
            ("falls", round(1e6 * price**-2), 1), ("dear", round(1e6 * price**-2), 100), ("steady", 3, 1))]
        rows.append((None, day, "fixed", i + 1, 2.0, 1.0))
    got = {r["product_id"]: r["elasticity"] for r in pricing.price_elasticity(sales_of(spark, rows)).collect()}
    assert got["falls"] == pytest.approx(-2, abs=1e-4) and got["dear"] == pytest.approx(got["falls"], abs=1e-9)
    assert got["steady"] == 0 and got["fixed"] is None


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_demand_forecast_is_no_worse_than_a_plain_one(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = jobs.demand_forecast(spark, data).collect()
    used = jobs.sales(spark, data).where("product_id is not null and date is not null").select("product_id", "date", "quantity").toPandas()
    used["date"] = used["date"].map(lambda d: d)
    latest = used["date"].max()
    cut = latest - dt.timedelta(90)
    assert len(rows) == 3 * used["product_id"].nunique() and min(r["forecast_units"] for r in rows) >= 0

    def sold(first: dt.date, days: int) -> dict:
        return used[(used["date"] > first) & (used["date"] <= first + dt.timedelta(days))].groupby("product_id")["quantity"].sum().to_dict()

    before = sold(cut - dt.timedelta(90), 90)
    for h in demand.HORIZONS:
        actual, mine = sold(cut, h), [r for r in rows if r["horizon_days"] == h]
        assert all(r["actual_units"] == actual.get(r["product_id"], 0) for r in mine)
        checked = [r for r in mine if r["backtest_units"] is not None]
        error = sum(abs(r["backtest_units"] - r["actual_units"]) for r in checked)
        assert error <= 1.05 * sum(abs(max(before.get(r["product_id"], 0), 0) * h / 90 - r["actual_units"]) for r in checked)


def test_demand_without_a_past_has_no_backtest(spark):
    rows = [("c", dt.date(2024, 1, d), "P", 2, 1.0, 2.0) for d in range(1, 9)]
    got = demand.demand_forecast(sales_of(spark, rows)).collect()
    assert {(r["horizon_days"], r["backtest_units"]) for r in got} == {(7, None), (30, None), (90, None)}
    assert demand.demand_forecast(sales_of(spark, [])).count() == 0


def test_stock_covers_the_wanted_share_of_periods(spark):
    """Returns, gaps, other lead times, and a product too new for a period, against a walk through the calendar."""
    start, rng = dt.date(2024, 1, 1), np.random.default_rng(4)
    rows = [("c", start + dt.timedelta(int(d)), f"P{p}", int(q), 1.0, 1.0) for p, d, q in zip(
        rng.integers(0, 4, 60), rng.integers(0, 50, 60), rng.integers(-9, 20, 60), strict=True)]
    rows += [("c", start + dt.timedelta(60), "P0", None, 1.0, 1.0), ("c", start + dt.timedelta(59), "new", 5, 1.0, 1.0), (None, None, "P1", 9, 1.0, 1.0)]
    for lead, percent in ((1, 50), (3, 80), (10, 100)):
        got = {r["product_id"]: tuple(r)[1:] for r in stock.stock_levels(sales_of(spark, rows), lead, percent).collect()}
        for product, found in got.items():
            sold = collections.Counter()
            for r in rows:
                if r[2] == product and r[1]:
                    sold[(r[1] - start).days] += r[3] or 0
            demands = [sum(sold[d] for d in range(s, s + lead)) for s in range(min(sold), 61 - lead + 1)]
            if not demands:
                assert found == (0, None, None, None)
                continue
            level = next(n for n in itertools.count() if 100 * sum(d <= n for d in demands) >= percent * len(demands))
            assert found == (len(demands), pytest.approx(np.mean(demands)), max(demands), level)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommendations_are_new_to_the_customer_and_as_good_as_the_best_sellers(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = jobs.product_recommendations(spark, data).collect()
    used = jobs.sales(spark, data).where("customer_id is not null and product_id is not null and date is not null")
    used = [tuple(r) for r in used.select("customer_id", "product_id", "date").collect()]
    cut = max(r[2] for r in used) - dt.timedelta(90)
    bought, later = collections.defaultdict(set), collections.defaultdict(set)
    for customer, product, day in used:
        (bought if day <= cut else later)[customer].add(product)
    buyers = collections.Counter(p for held in bought.values() for p in held)
    popular = sorted(buyers, key=lambda p: (-buyers[p], p))
    plain = sum(len(later[c] & set(itertools.islice((p for p in popular if p not in held), 5))) for c, held in list(bought.items()))
    by_customer = collections.defaultdict(list)
    for r in rows:
        by_customer[r["customer_id"]].append(r)
        assert r["hit"] == (r["product_id"] in later[r["customer_id"]])
    assert by_customer.keys() == bought.keys()
    for customer, mine in by_customer.items():
        products = {r["product_id"] for r in mine}
        assert sorted(r["rank"] for r in mine) == list(range(1, min(5, len(buyers) - len(bought[customer])) + 1))
        assert len(products) == len(mine) and not products & bought[customer] and products <= buyers.keys()
    assert sum(r["hit"] for r in rows) >= 0.9 * plain - 2 * math.sqrt(plain)
    now = read_commits(spark, dataset_dir(spark, data, "recommendations"))
    assert now.select("customer_id").distinct().count() == len({r[0] for r in used})


def better(lost: list[float], kept: list[float]) -> float:
    """The chance that a lost customer ranks above a kept one."""
    return float(np.mean([[(a > b) + (a == b) / 2 for b in kept] for a in lost]))


def test_churn_model_ranks_and_is_calibrated_on_customers_it_has_not_seen(spark, sf_mid):
    rows = jobs.churn_prediction(spark, sf_mid).collect()
    last = jobs.sales(spark, sf_mid).where("customer_id is not null and date is not null").groupBy("customer_id")
    latest = jobs.sales(spark, sf_mid).agg(F.max("date")).first()[0]
    cut = latest - dt.timedelta(90)
    seen = last.agg(F.max(F.when(F.col("date") <= F.lit(cut), F.col("date"))).alias("then"), F.max("date").alias("now")).collect()
    want = {r["customer_id"]: ((cut - r["then"]).days, r["now"] <= cut) for r in seen if r["then"]}
    assert {r["customer_id"]: r["churned"] for r in rows} == {c: churned for c, (_, churned) in want.items()}
    mine = [r for r in rows if r["holdout"]]
    lost, kept = ([r for r in mine if r["churned"] == x] for x in (True, False))
    by_model = better([r["churn_probability"] for r in lost], [r["churn_probability"] for r in kept])
    by_recency = better([want[r["customer_id"]][0] for r in lost], [want[r["customer_id"]][0] for r in kept])
    assert by_model >= by_recency - 0.02 - 1 / math.sqrt(len(mine))
    assert abs(np.mean([r["churn_probability"] for r in mine]) - len(lost) / len(mine)) <= 0.05 + 2 / math.sqrt(len(mine))
    assert read_commits(spark, dataset_dir(spark, sf_mid, "churn_scores")).count() == len(seen)


def test_churn_without_both_kinds_is_their_share(spark):
    rows = [(f"c{i}", dt.date(2024, 1, 1), "P", 1, 1.0, 1.0) for i in range(40)]
    checked, now = churn.churn_prediction(sales_of(spark, rows))
    assert checked.count() == 0 and {r["churn_probability"] for r in now.collect()} == {0.5}


def test_journeys_equal_a_plain_walk_through_the_events(spark):
    rng, start = np.random.default_rng(7), dt.datetime(2024, 1, 1)
    kinds = ["view", "click", "purchase", "signup"]
    rows = [(i, start + dt.timedelta(hours=int(h)), int(u), kinds[k], float(v) if v else None) for i, (h, u, k, v) in enumerate(
        zip(rng.integers(0, 900, 400), rng.integers(0, 9, 400), rng.integers(0, 4, 400), rng.integers(0, 5, 400), strict=True))]
    rows += [rows[0], (900, None, 1, "view", 1.0), (901, start, None, "view", 1.0)]
    want = set()
    used = sorted({r for r in rows if r[1] and r[2] is not None}, key=lambda r: (r[2], r[1]))
    for user, events in itertools.groupby(used, key=lambda r: r[2]):
        runs: list[list] = []
        for e in events:
            if not runs or e[1] - runs[-1][-1][1] > dt.timedelta(hours=24):
                runs.append([])
            runs[-1].append(e)
        for run in runs:
            steps, at = 0, dt.datetime.min
            for kind in kinds[:3]:
                times = [e[1] for e in run if e[3] == kind and e[1] > at]
                if not times:
                    break
                steps, at = steps + 1, min(times)
            bought = [e[4] or 0.0 for e in run if e[3] == "purchase"]
            want.add((user, run[0][1], run[-1][1], len(run), steps, len(bought), sum(bought)))
    events = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, event_type string, value double")
    found = journeys.customer_journeys(events)
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(want)
    assert journeys.conversion_by_day(found).agg(F.sum("journeys")).first()[0] == len(want)


def test_one_ledger_holds_the_sales_of_all_origins(spark, sf_small, tmp_path):
    for table in ("transactions", "transaction_posts", "export_lines"):
        shutil.copy(f"{sf_small}/{table}.parquet", tmp_path)
    data, drop = str(tmp_path), tmp_path / "drop"
    drop.mkdir()
    # an export file made up for the test: a sale, a sale without a product, a blank line
    header = "date,product_id,customer_id,quantity,unit_price,total_amount,category"
    (drop / "till.csv").write_text(f'{header}\n2024-03-01,P1,C1,2,5.0,10.0,"Toys, Games"\n2024-03-01,,C1,2,5.0,10.0,Toys\n\n')
    sources = [jobs.prepare_sales(spark, data), jobs.posted_transaction_ingest(spark, data).where("status = 'accepted'"),
               jobs.csv_export_import(spark, data).where("status = 'valid'")]
    rows, revenue = sum(s.count() for s in sources), sum(s.agg(F.sum("total_amount")).first()[0] for s in sources)
    assert jobs.unified_sales_ledger(spark, data).count() == rows
    for _ in range(2):  # a second import of the same files adds nothing
        everything = jobs.unified_sales_ledger(spark, data, str(drop))
        key = metrics.key_metrics(everything).first()
        assert key["total_transactions"] == rows + 1 and key["total_revenue"] == pytest.approx(revenue + 10)
        assert everything.select("origin", "origin_key").distinct().count() == rows + 1
    assert everything.where("origin_key = 'till.csv:2'").first()["category"] == "Toys, Games"
    rejected = read_commits(spark, dataset_dir(spark, data, "unified_quarantine"))
    assert rejected.where("origin_key = 'till.csv:3'").first()["reasons"] == ["product_id"]


def test_a_correction_replaces_the_earlier_sale(spark, sf_small, tmp_path):
    landed = spark.read.parquet(f"{sf_small}/transactions.parquet").where("revision = 1 and total_amount is not null").limit(5)
    table, quarantine = str(tmp_path / "sales"), str(tmp_path / "quarantine")
    landed = spark.createDataFrame(landed.collect(), landed.schema)
    unified.import_sales(table, quarantine, ledger=landed)
    unified.import_sales(table, quarantine, ledger=landed.withColumn("revision", F.lit(2)).withColumn("total_amount", F.lit(7.0)))
    got = unified.read_sales(spark, table).collect()
    assert len(got) == landed.select("txn_id").distinct().count() and {r["total_amount"] for r in got} == {7.0}


def test_more_rows_are_dealt_into_more_partitions(spark):
    default = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [parts_for(spark.range(n), rows=10) for n in (0, 10 * default, 10 * default + 1, 1000)] == [default, default, default + 1, 100]
