"""Properties of the fitted models and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesengine import jobs
from salesengine.functions.quantiles import exact_percentiles
from salesengine.operators import anomalies, customers, filters, forecast, metrics, segments
from salesengine.operators.insights import insight_messages
from salesengine.plans import reports

# A small made-up ledger of eight sale lines with hand-computed answers.
WORKED = [
    ("2024-01-01", "P1", "C1", 2, 10.0, 20.0, "Food"),
    ("2024-01-01", "P2", "C2", 1, 50.0, 50.0, "Books"),
    ("2024-01-02", "P1", "C1", 3, 10.0, 30.0, "Food"),
    ("2024-01-06", "P2", "C3", 2, 50.0, 100.0, "Books"),
    ("2024-01-06", "P3", "C1", 6, 5.0, 30.0, "Food"),
    ("2024-01-10", "P1", "C2", 1, 10.0, 10.0, "Food"),
    ("2024-01-10", "P3", "C4", 8, 5.0, 40.0, "Food"),
    ("2024-01-10", "P2", "C3", 3, 50.0, 150.0, "Books"),
]


@pytest.fixture(scope="module")
def worked(spark):
    rows = [(i + 1, dt.date.fromisoformat(d), *rest) for i, (d, *rest) in enumerate(WORKED)]
    return spark.createDataFrame(
        rows,
        "txn_id bigint, date date, product_id string, customer_id string, quantity bigint,"
        " unit_price double, total_amount double, category string",
    )


def test_growth_window_edges(spark):
    as_of = dt.date(2024, 3, 31)
    days = [29, 30, 59, 60] + [100] * 27  # 31 rows in all
    rows = [(i, as_of - dt.timedelta(days=d), 10.0 * (i + 1)) for i, d in enumerate(days)]
    df = spark.createDataFrame(rows, "txn_id bigint, date date, total_amount double")
    g = metrics.revenue_growth_30d(df, as_of).first()
    assert (g.current_revenue, g.previous_revenue) == (10.0, 50.0)
    assert g.revenue_growth_30d == pytest.approx(100.0 * (10 - 50) / 50)
    assert metrics.revenue_growth_30d(df.limit(30), as_of).first().revenue_growth_30d is None


@pytest.mark.parametrize("values", [
    [1.0, 2.0, 3.0, 10.0],
    [5.0] * 40 + [1.0, 2.0, 3.0] + [float(x) for x in range(100)],
    [float(x % 7) for x in range(1000)] + [float("nan"), None],
])
def test_exact_percentiles_match_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    clean = np.array([v for v in values if v is not None and not np.isnan(v)])
    probs = (0.05, 0.25, 0.5, 0.75)
    got = exact_percentiles(df, "x", probs)[None]
    assert got == pytest.approx(list(np.quantile(clean, probs)))


def test_exact_percentiles_of_groups_with_many_values(spark):
    df = spark.range(250_000).selectExpr("if(id % 5 = 0, 'a', 'b') AS g", "cast(id * 7919 % 250000 AS double) AS x")
    df = df.union(spark.createDataFrame([(None, 3.0), ("empty", None)], "g string, x double"))
    got = exact_percentiles(df, "x", (0.25, 0.5), group="g")
    numbers = np.arange(250_000)
    multiples = numbers * 7919 % 250_000
    assert got["a"] == pytest.approx(list(np.quantile(multiples[numbers % 5 == 0], (0.25, 0.5))))
    assert got["b"] == pytest.approx(list(np.quantile(multiples[numbers % 5 != 0], (0.25, 0.5))))
    assert got[None] == [3.0, 3.0] and "empty" not in got


def test_segments_do_not_depend_on_partitions(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scaled = customers.scale_rfm(customers.rfm(jobs.sales(spark, data))).cache()
    for k in (4, 7):
        found = []
        for n in (1, 3, 7):
            dealt = scaled.repartition(n, "monetary_z")
            found.append({r.customer_id: r.cluster for r in segments.cluster_customers(dealt, k).collect()})
        assert found[0] == found[1] == found[2]
    scaled.unpersist()


def test_kmeans_is_a_fixed_point(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scaled = customers.scale_rfm(customers.rfm(jobs.sales(spark, data)))
    for k in (2, 5):
        out = segments.cluster_customers(scaled, k).join(scaled, "customer_id").toPandas()
        z = out[list(segments.Z_COLUMNS)].to_numpy()
        assert out["cluster"].nunique() <= k
        cents = out.groupby("cluster")[list(segments.Z_COLUMNS)].mean()
        own = out[list(segments.CENTROID_COLUMNS)].to_numpy()
        assert np.allclose(own, cents.loc[out["cluster"]].to_numpy(), atol=1e-9)
        d = ((z[:, None, :] - cents.to_numpy()[None, :, :]) ** 2).sum(axis=2)
        assert (d[np.arange(len(z)), cents.index.get_indexer(out["cluster"])] <= d.min(axis=1) + 1e-6).all()


def test_kmeans_recovers_separated_groups(spark):
    rng = np.random.default_rng(1)
    centers = [(-5, -5, -5), (5, 5, 5), (-5, 5, -5), (5, -5, 5)]
    rows = [(f"c{g}_{i}", *(np.array(c) + rng.normal(0, 0.1, 3)).tolist())
            for g, c in enumerate(centers) for i in range(30)]
    df = spark.createDataFrame(rows, "customer_id string, recency_z double, frequency_z double, monetary_z double")
    out = segments.cluster_customers(df, 4).toPandas()
    out["group"] = out["customer_id"].str.slice(1, 2)
    assert out.groupby("group")["cluster"].nunique().max() == 1
    assert out["cluster"].nunique() == 4


@pytest.mark.parametrize("k", range(1, 11))
def test_every_cluster_gets_a_name(k):
    cents = {c: (float(c % 3), float(c), float(-c)) for c in range(k)}
    names = segments.segment_names(cents)
    assert sorted(names) == list(range(k)) and len(set(names.values())) == k
    if k >= 4:
        assert {"Champions", "At Risk", "New Customers", "Loyal Customers"} <= set(names.values())


def test_isolation_forest_flags_a_spike(spark):
    rng = np.random.default_rng(7)
    base = dt.date(2024, 1, 1)
    rows = []
    for i in range(200):
        spike = i == 120
        rows.append((base + dt.timedelta(days=i), *(
            (50_000.0, 500.0, 300.0, 900, 5000.0, 9.0, 700) if spike else
            (1000.0 + rng.normal(0, 20), 50.0 + rng.normal(0, 1), 20.0 + rng.normal(0, 1),
             int(20 + rng.integers(0, 3)), 60.0 + rng.normal(0, 2), 3.0 + rng.normal(0, .1), int(15 + rng.integers(0, 3)))
        )))
    schema = "date date, " + ", ".join(
        f"{c} {'bigint' if c in ('total_amount_count', 'customer_id_nunique') else 'double'}" for c in anomalies.FEATURES
    )
    days = spark.createDataFrame(rows, schema)
    scored = anomalies.isolation_forest_scores(days)
    worst = scored.orderBy("anomaly_score").first()
    assert worst.date == base + dt.timedelta(days=120)
    flagged = anomalies.flag_anomalies(scored, 0.01).select("date").collect()
    assert base + dt.timedelta(days=120) in [r.date for r in flagged]
    again = anomalies.isolation_forest_scores(days.repartition(3))
    a = {r.date: r.anomaly_score for r in scored.collect()}
    b = {r.date: r.anomaly_score for r in again.collect()}
    assert all(abs(a[d] - b[d]) < 1e-12 for d in a)


def test_anomaly_requests_get_the_days_of_their_own_report(spark, sf_small):
    sales = jobs.sales(spark, sf_small)
    asked = spark.createDataFrame(
        [(1, "anomalies", 60, 0.1), (2, "anomalies", 60, 0.02), (3, "anomalies", None, None), (4, "anomalies", 60, 0.1),
         (5, "anomalies", 100_000, 0.05), (6, "anomalies", 60, 0.5), (7, "metrics", 60, 0.1)],
        "request_id long, route string, lookback_days int, sensitivity double",
    )
    got = {}
    for r in reports.anomaly_requests_batch(asked, sales).collect():
        got.setdefault(r["request_id"], {})[r["date"]] = round(r["anomaly_score"], 9)
    want = {}
    for ids, days, sensitivity in (((1, 4), 60, 0.1), ((2,), 60, 0.02), ((3,), 90, 0.05), ((5,), 100_000, 0.05)):
        report = reports.anomaly_report(sales, days, sensitivity).collect()
        want |= {i: {r["date"]: round(r["anomaly_score"], 9) for r in report} for i in ids}
    assert got == want and all(want.values())


def test_date_range_bounds_are_inclusive(worked):
    def kept(start=None, end=None):
        return sorted(r["txn_id"] for r in filters.filter_date_range(worked, start, end).collect())

    assert kept("2024-01-02", "2024-01-06") == [3, 4, 5] and kept(end="2024-01-01") == [1, 2]
    assert kept("2024-01-10") == [6, 7, 8] and kept("2024-01-10", "2024-01-01") == [] and len(kept()) == 8


@pytest.mark.parametrize(
    ("growth", "alert", "anomalies_found", "want"),
    [
        (-12.34, True, 3, {1: ("revenue", "high", True), 3: ("customer", "high", True), 4: ("product", "medium", True),
                           5: ("operational", "medium", True), 6: ("general", "medium", False)}),
        (20.5, False, 0, {2: ("revenue", "low", False), 4: ("product", "medium", True), 5: ("operational", "medium", True)}),
        (None, False, 0, {4: ("product", "medium", True), 5: ("operational", "medium", True)}),
    ],
)
def test_every_insight_rule_fires_when_it_should(spark, growth, alert, anomalies_found, want):
    found = insight_messages(
        spark.createDataFrame([(growth,)], "revenue_growth_30d double"),
        spark.createDataFrame([(7, 31.0, alert)], "at_risk_customers long, at_risk_pct double, alert boolean"),
        spark.createDataFrame([("P1, P2",)], "products string"),
        spark.createDataFrame([(5,)], "peak_day int"),
        spark.createDataFrame([(anomalies_found,)], "anomalies long"),
    ).collect()
    assert {r["rank"]: (r["insight_type"], r["priority"], r["action_required"]) for r in found} == want
    text = {r["rank"]: r["message"] for r in found}
    assert "P1, P2" in text[4] and "Saturday" in text[5] and (growth != -12.34 or "12.3%" in text[1])


def test_parameter_ranges_are_checked(spark, worked):
    with pytest.raises(ValueError):
        forecast.product_forecast(worked, 5)
    with pytest.raises(ValueError):
        segments.check_segments(11)
    with pytest.raises(ValueError):
        anomalies.check_contamination(0.5)


def test_plans_push_and_prune(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = jobs.key_metrics(spark, data)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<txn_id:bigint,revision:int,product_id:string,customer_id:string,total_amount:double>" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in jobs.product_stats(spark, data)._jdf.queryExecution().executedPlan().toString()


def test_models_for_several_numbers_of_segments_settle_in_shared_passes(spark, monkeypatch):
    z = [((F.rand(i) * 4 - 2) ** 3).alias(name) for i, name in enumerate(segments.Z_COLUMNS)]
    points = segments.customer_points(spark.range(500).select(F.col("id").cast("string").alias("customer_id"), *z))
    alone = {k: segments.settled_centres(points, [k])[k] for k in (2, 3, 7)}
    passes = []
    add_up = type(points).mapInArrow
    monkeypatch.setattr(type(points), "mapInArrow", lambda df, *args: passes.append(1) or add_up(df, *args))
    each = [len(passes) for k in alone if segments.settled_centres(points, [k])]
    passes.clear()
    assert segments.settled_centres(points, alone) == alone
    assert len(passes) == max(b - a for a, b in zip([0, *each], each))
