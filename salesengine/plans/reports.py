"""Reports: segments, anomalies, products, insights and the dashboard.

A report reuses one current-sales frame and one per-customer / per-product /
per-day aggregate for all of its sections, and fits each model once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesengine.operators import anomalies, customers, metrics, products, segments, timeseries
from salesengine.operators.filters import filter_lookback
from salesengine.operators.insights import insight_messages
from salesengine.session import cut_lineage, save


@dataclass
class SegmentReport:
    customers: DataFrame  # customer_id, recency, frequency, monetary, segment_name, clv_prediction
    distribution: DataFrame  # segment_name, customers, rank
    statistics: DataFrame  # segment_name, recency, frequency, monetary

    def page(self, limit: int = 100) -> DataFrame:
        return customers.customer_page(self.customers, limit)

    def to_long(self) -> DataFrame:
        """The whole report, with every customer, as one table with a ``section`` column."""
        page = self.customers.select(
            F.lit("customers").alias("section"), F.lit(None).cast("int").alias("rank"), "customer_id", "segment_name", "recency",
            "frequency", "monetary", "clv_prediction", F.lit(None).cast("bigint").alias("customers"))
        dist = self.distribution.select(
            F.lit("distribution").alias("section"), "rank", F.lit(None).cast("string").alias("customer_id"),
            "segment_name", F.lit(None).cast("bigint").alias("recency"),
            F.lit(None).cast("bigint").alias("frequency"), F.lit(None).cast("double").alias("monetary"),
            F.lit(None).cast("double").alias("clv_prediction"), "customers")
        stats = self.statistics.select(
            F.lit("statistics").alias("section"), F.lit(None).cast("int").alias("rank"),
            F.lit(None).cast("string").alias("customer_id"), "segment_name",
            F.col("recency").cast("double").alias("recency_mean"),
            F.col("frequency").cast("double").alias("frequency_mean"), F.col("monetary").alias("monetary_mean"))
        return page.unionByName(dist, allowMissingColumns=True).unionByName(stats, allowMissingColumns=True)


def customer_segments(sales: DataFrame, n_segments: int = 4, seed: int = 42) -> DataFrame:
    """customer_id, recency, frequency, monetary, cluster and segment_name."""
    k = segments.check_segments(n_segments)
    r = customers.rfm(sales)
    scaled = customers.scale_rfm(r)
    clustered = segments.cluster_customers(scaled, k, seed)
    named = segments.name_segments(clustered.join(scaled, "customer_id"))
    return r.join(named.select("customer_id", "cluster", "segment_name"), "customer_id")


def segment_report(sales: DataFrame, n_segments: int = 4, seed: int = 42) -> SegmentReport:
    """k-means segments with names, each customer's CLV, counts and means."""
    segs = customer_segments(sales, n_segments, seed).drop("cluster")
    with_clv = customers.segments_with_clv(segs, customers.customer_clv(sales))
    return SegmentReport(with_clv, customers.segment_distribution(segs), customers.segment_stats(segs))


def anomaly_days(sales: DataFrame, contamination: float = 0.05, seed: int = 42) -> DataFrame:
    """Flagged days of the whole history with their features and scores."""
    days = timeseries.daily_features(sales)
    scored = anomalies.isolation_forest_scores(days, seed=seed)
    return anomalies.flag_anomalies(scored, contamination)


def anomaly_report(sales: DataFrame, lookback_days: int = 90, sensitivity: float = 0.05, as_of=None, seed: int = 42) -> DataFrame:
    """Unusual days of the last ``lookback_days``: the window is cut before the
    forest is fitted, so the model only sees recent days."""
    anomalies.check_contamination(sensitivity)
    recent = filter_lookback(sales, lookback_days, as_of)
    flagged = anomaly_days(recent, sensitivity, seed)
    return flagged.select(
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        F.col("total_amount_sum").alias("total_revenue"),
        F.col("total_amount_count").alias("transaction_count"),
        "anomaly_score",
        F.lit(anomalies.DESCRIPTION).alias("description"),
    )


def product_performance(sales: DataFrame, top_n: int = 10, summary_path: str | None = None) -> DataFrame:
    """Three product rankings; the distribution summary is written alongside
    when ``summary_path`` is given."""
    table = products.product_ratios(sales)
    if summary_path:
        products.product_summary(table).write.mode("overwrite").parquet(summary_path)
    return products.product_performance(table, top_n)


def read_once(sales: DataFrame) -> DataFrame:
    """The columns that reports use, written once so that all of a report's sections read them instead of the ledger."""
    return save(sales.select("date", "product_id", "customer_id", "quantity", "total_amount"), "report-sales")[0]


def insights(sales: DataFrame, seed: int = 42, segs: DataFrame | None = None, flagged: DataFrame | None = None) -> DataFrame:
    """Classified insight messages, in rule order. Pass ``segs`` (k = 4) and
    ``flagged`` days when they already exist, so no model is fitted twice."""
    if segs is None or flagged is None:
        sales = read_once(sales)
    growth = metrics.revenue_growth_30d(sales)
    segs = customer_segments(sales, 4, seed) if segs is None else segs
    flagged = anomaly_days(sales, 0.05, seed) if flagged is None else flagged
    at_risk = customers.at_risk_share(segs)
    performers = products.top_performers(products.product_stats(sales))
    peaks = timeseries.peak_periods(sales)
    count = flagged.agg(F.count(F.lit(1)).alias("anomalies"))
    return insight_messages(growth, at_risk, performers, peaks, count)


def dashboard(sales: DataFrame, seed: int = 42) -> DataFrame:
    """One nested row: metrics, top five products, segment counts, the five
    latest anomalies and the insights. Sections are combined by a union and one
    aggregate, not by joins."""
    sales = read_once(sales)
    m = metrics.metrics_report(sales)
    top = products.top_products(
        products.product_ratios(sales), "revenue", 5, ["product_id", "revenue", "units", "daily_velocity"]
    )
    segs = cut_lineage(customer_segments(sales, 4, seed))
    dist = customers.segment_distribution(segs)
    flagged = cut_lineage(anomaly_days(sales, 0.05, seed))
    recent = anomalies.recent_anomalies(flagged, 5)
    ins = insights(sales, seed, segs, flagged)
    def ordered(frame: DataFrame, *fields) -> F.Column:
        items = F.collect_list(F.struct(F.col("rank").alias("r"), F.struct(*fields).alias("v")))
        return F.transform(F.sort_array(items), lambda s: s["v"])

    parts = [
        m.select(F.struct(*m.columns).alias("metrics")),
        top.agg(ordered(top, "product_id", "revenue", F.col("units").alias("units_sold"),
                        F.col("daily_velocity").alias("velocity")).alias("top_products")),
        dist.agg(F.map_from_entries(F.collect_list(F.struct("segment_name", "customers"))).alias("customer_segments")),
        recent.agg(ordered(recent, "date", "revenue", "severity").alias("recent_anomalies")),
        ins.agg(ordered(ins, "insight_type", "message", "priority", "action_required").alias("insights")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    cols = ["metrics", "top_products", "customer_segments", "recent_anomalies", "insights"]
    return out.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def segment_requests_batch(requests: DataFrame, sales: DataFrame, seed: int = 42) -> DataFrame:
    """Segment counts and means for every valid segments request.

    One model is fitted per distinct ``n_segments`` among the valid requests
    (at most nine), all of them in the same passes over the customers, and requests join their model's summary on that number.
    """
    k_col = F.coalesce(F.col("n_segments"), F.lit(4)).cast("int")
    wanted = requests.where((F.col("route") == "segments") & k_col.between(2, 10)).select(
        "request_id", k_col.alias("n_segments")
    )
    ks = sorted(r[0] for r in wanted.select("n_segments").distinct().collect())
    schema = ("n_segments int, segment_name string, customers bigint, mean_recency double, mean_frequency double,"
              " mean_monetary double")
    summaries = requests.sparkSession.createDataFrame(_segment_summaries(sales, ks, seed) if ks else [], schema)
    return wanted.join(F.broadcast(summaries), "n_segments").select(
        "request_id", "n_segments", "segment_name", "customers", "mean_recency", "mean_frequency", "mean_monetary"
    )


def _segment_summaries(sales: DataFrame, ks: list[int], seed: int) -> list[tuple]:
    """(k, segment name, customers, mean recency, frequency and monetary) of each segment, for every k in ``ks``.

    The customers are read once for all of these models, and one row per segment reaches the driver.
    """
    measures = ["recency", "frequency", "monetary"]
    r, _ = save(customers.rfm(sales), "customer-rfm")
    points = segments.customer_points(customers.scale_rfm(r).join(r, "customer_id"), *measures)
    centres = segments.settled_centres(points, ks, seed)
    if not centres:
        return []
    models = F.array(*[F.struct(F.lit(k).alias("k"), segments.nearest_centre(centres[k]).alias("cluster")) for k in ks])
    rows = points.select("*", F.explode(models).alias("model")).groupBy("model.k", "model.cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.bround(F.avg(m), 2).alias(m) for m in measures],
        *[F.avg(z).alias(z) for z in segments.Z_COLUMNS],
    ).collect()
    names = {k: segments.segment_names({r["cluster"]: tuple(r[z] for z in segments.Z_COLUMNS) for r in rows if r["k"] == k}) for k in ks}
    return [(r["k"], names[r["k"]][r["cluster"]], r["customers"], *[r[m] for m in measures]) for r in rows]


def anomaly_requests_batch(requests: DataFrame, sales: DataFrame, as_of=None, seed: int = 42) -> DataFrame:
    """Flagged days for every valid anomalies request.

    Each distinct lookback window has a forest of its own, and each sensitivity a threshold among the window's
    scores. Windows that reach back before the first sale are the same, so there are no more of them than
    days in the calendar, however many requests there are.
    """
    look = F.coalesce(F.col("lookback_days"), F.lit(90)).cast("int")
    sens = F.coalesce(F.col("sensitivity"), F.lit(0.05)).cast("double")
    wanted = requests.where((F.col("route") == "anomalies") & sens.between(0.01, 0.2) & (look > 0)).select(
        "request_id", look.alias("lookback_days"), sens.alias("sensitivity")
    )
    days = cut_lineage(timeseries.daily_features(sales))
    span = days.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    first, last = span.select("first").scalar(), span.select("last").scalar()
    anchor = F.lit(as_of).cast("date") if as_of is not None else last
    wanted = wanted.withColumn("since", F.greatest(F.date_add(F.date_sub(anchor, F.col("lookback_days")), 1), first))
    windows = wanted.select("since").distinct().where(F.col("since") <= last)
    in_window = windows.select("since", F.explode(F.sequence("since", last)).alias("date")).join(days, "date")
    scored = cut_lineage(anomalies.window_scores(in_window, "since", seed=seed))

    ordered = scored.groupBy("since").agg(F.sort_array(F.collect_list("anomaly_score")).alias("scores"))
    place = F.col("sensitivity") * (F.size("scores") - 1)
    low, high = (F.get("scores", f(place).cast("int")) for f in (F.floor, F.ceil))
    thresholds = wanted.select("since", "sensitivity").distinct().join(ordered, "since").select(
        "since", "sensitivity", (low + (high - low) * (place - F.floor(place))).alias("threshold"))
    flagged = scored.join(thresholds, "since").where("anomaly_score < threshold").join(days, "date")
    return wanted.join(flagged, ["since", "sensitivity"]).select(
        "request_id", "lookback_days", "sensitivity", F.date_format("date", "yyyy-MM-dd").alias("date"),
        F.col("total_amount_sum").alias("total_revenue"), F.col("total_amount_count").alias("transaction_count"), "anomaly_score")
