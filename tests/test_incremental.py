"""Incremental runs and streams must end where the batch queries are."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salesengine.operators import customers, metrics, timeseries
from salesengine.sources import ledger as ledger_src
from salesengine.streaming import incremental, live, state
from tests.compare import _close


def odd_ledger(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "transactions.parquet")
    return ledger_src.read_ledger(spark, path)


def cuts(df, n=3):
    return df.agg(F.percentile_approx("ingested_at", [i / n for i in range(1, n)], 1000)).first()[0]


def rows(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def same(a, b, key):
    ra, rb = rows(a, key), rows(b, key)
    assert ra.keys() == rb.keys()
    for k in ra:
        for c, v in rb[k].items():
            assert _close(ra[k][c], v) or (ra[k][c] == v), (k, c, ra[k][c], v)


def test_upsert_in_runs_equals_current(spark, tmp_path):
    lg = odd_ledger(spark)
    root = str(tmp_path / "current")
    for c in cuts(lg):
        incremental.upsert_current(lg.where(F.col("ingested_at") <= F.lit(c)), root)
    table = incremental.upsert_current(lg, root)
    want = ledger_src.current_transactions(lg)
    a = table.select(*[F.col(c) for c in want.columns])
    assert a.count() == want.count() == lg.select("txn_id").distinct().count()
    assert a.exceptAll(want).count() == 0 or a.subtract(want).where(~F.isnan("total_amount")).count() == 0
    again = incremental.upsert_current(lg, root)
    assert again.count() == a.count()


def test_a_current_table_of_one_commit_is_read_without_sorting_it_again(spark, tmp_path):
    lg, root = odd_ledger(spark), str(tmp_path / "current")
    first = incremental.upsert_current(lg.where(F.col("ingested_at") <= F.lit(cuts(lg, 2)[0])), root)
    assert "Window" not in first._jdf.queryExecution().executedPlan().toString()
    assert first.count() == first.select("txn_id").distinct().count()
    both = incremental.upsert_current(lg, root)
    assert both.count() == lg.select("txn_id").distinct().count()


def test_customer_history_in_runs_equals_batch(spark, tmp_path):
    lg = odd_ledger(spark)
    root = str(tmp_path / "history")
    for c in cuts(lg, 4):
        incremental.incremental_customer_history(lg.where(F.col("ingested_at") <= F.lit(c)), root, compact_every=2)
    got = incremental.incremental_customer_history(lg, root, compact_every=2)
    want = customers.customer_history(ledger_src.prepare_sales(ledger_src.current_transactions(lg)))
    same(got, want, ["customer_id"])
    rerun = incremental.incremental_customer_history(lg, root)
    same(rerun, want, ["customer_id"])


def _drop_chunks(lg, folder, n=5):
    edges = [None] + list(cuts(lg, n)) + [None]
    for i in range(n):
        part = lg
        if edges[i] is not None:
            part = part.where(F.col("ingested_at") > F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.where(F.col("ingested_at") <= F.lit(edges[i + 1]))
        part.coalesce(1).write.parquet(f"{folder}/chunk={i}")


def test_replayed_batch_is_not_applied_twice(spark, tmp_path):
    lg = odd_ledger(spark)
    root = str(tmp_path / "replay")
    for _ in range(2):
        live.record_changes(state.merge_run(lg, root, 0), root, 0, ("daily_revenue",))
    sales = ledger_src.prepare_sales(ledger_src.current_transactions(lg))
    same(live.daily_revenue_state(spark, root), timeseries.daily_revenue(sales), ["date"])
    assert state.read_current(spark, root).count() == lg.select("txn_id").distinct().count()
    live.compact_outputs(spark, root, 0, ("daily_revenue",))
    live.compact_outputs(spark, root, 0, ("daily_revenue",))
    same(live.daily_revenue_state(spark, root), timeseries.daily_revenue(sales), ["date"])


@pytest.fixture
def stops(monkeypatch):
    """Make writes of tables whose path contains a given text fail, either before or after their files are there."""
    from pyspark.sql import DataFrameWriter

    real = DataFrameWriter.parquet

    def arm(part: str, after: bool) -> None:
        def parquet(self, path, *args, **kwargs):
            if part not in path:
                return real(self, path, *args, **kwargs)
            if after:
                real(self, path, *args, **kwargs)
            raise RuntimeError("stopped for the test")

        monkeypatch.setattr(DataFrameWriter, "parquet", parquet)

    yield arm, lambda: monkeypatch.setattr(DataFrameWriter, "parquet", real)


@pytest.mark.parametrize("after", [False, True])
def test_a_stopped_append_leaves_no_rows_and_no_duplicates(spark, tmp_path, stops, after):
    from salesengine.sources.sinks import append_new, read_commits

    arm, disarm = stops
    table, rows_ = str(tmp_path / "sales"), spark.range(100).withColumn("year", F.col("id") % 3)
    for start in (rows_.where("id < 40"), rows_):
        arm("sales", after)
        with pytest.raises(RuntimeError):
            append_new(start, table, ["id"], ["year"])
        disarm()
        append_new(start, table, ["id"], ["year"])
        append_new(start, table, ["id"], ["year"])
        assert sorted(map(tuple, read_commits(spark, table).select("id", "year").collect())) == sorted(map(tuple, start.collect()))


@pytest.mark.parametrize("part", ["/ledger/", "/customer_days/", "/done/"])
def test_a_stopped_run_is_finished_by_the_next(spark, tmp_path, stops, part):
    arm, disarm = stops
    lg, root = odd_ledger(spark), str(tmp_path / "history")
    for upto in [*cuts(lg, 2), None]:
        landed = lg if upto is None else lg.where(F.col("ingested_at") <= F.lit(upto))
        arm(part, True)
        with pytest.raises(RuntimeError):
            incremental.incremental_customer_history(landed, root)
        disarm()
        got = incremental.incremental_customer_history(landed, root)
    same(got, customers.customer_history(ledger_src.prepare_sales(ledger_src.current_transactions(lg))), ["customer_id"])


def test_a_stopped_stream_loses_and_repeats_nothing(spark, tmp_path, monkeypatch):
    lg = odd_ledger(spark)
    chunks, root, ckpt, pub = (str(tmp_path / x) for x in ("chunks", "state", "ckpt", "pub"))
    _drop_chunks(lg, chunks, 3)
    calls = {"n": 0}
    real = state.commit

    def failing(df, table, name=None, partition_by=()):
        calls["n"] += 1
        real(df, table, name, partition_by)
        if calls["n"] in (2, 9):
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(state, "commit", failing)
    for attempt in range(4):
        stream = spark.readStream.schema(lg.schema).option("maxFilesPerTrigger", 1).parquet(f"{chunks}/*")
        query = live.start_ledger_stream(stream, root, ckpt, publish=pub, trigger={"availableNow": True})
        try:
            query.awaitTermination()
            break
        except Exception as error:
            assert "stopped for the test" in str(error)
    assert attempt == 2
    sales = ledger_src.prepare_sales(ledger_src.current_transactions(lg))
    same(live.daily_revenue_state(spark, root), timeseries.daily_revenue(sales), ["date"])
    got, want = live.latest_published(spark, pub).first().asDict(), metrics.key_metrics(sales).first().asDict()
    assert all(_close(got[k], v) for k, v in want.items()), (got, want)


def test_a_refresh_without_new_sales_writes_nothing_again(spark, sf_small, tmp_path):
    import glob

    from salesengine.plans import refresh

    lg, root = ledger_src.read_ledger(spark, f"{sf_small}/transactions.parquet"), str(tmp_path / "nightly")
    counted = refresh.daily_refresh(lg, root).collect()
    files = sorted(glob.glob(f"{root}/**/*.parquet", recursive=True))
    assert refresh.daily_refresh(lg, root).collect() == counted and len(counted) == 9
    assert sorted(glob.glob(f"{root}/**/*.parquet", recursive=True)) == files
    assert refresh.latest_report(spark, root, "metrics_report").count() == 1


def test_ledger_streams_keep_their_state_on_disk(spark, tmp_path):
    lg, provider = odd_ledger(spark), "spark.sql.streaming.stateStore.providerClass"
    _drop_chunks(lg, str(tmp_path / "chunks"), 2)
    stream = spark.readStream.schema(lg.schema).parquet(str(tmp_path / "chunks/*"))
    query = live.start_ledger_stream(
        stream, str(tmp_path / "state"), str(tmp_path / "ckpt"), ("daily_revenue",), trigger={"availableNow": True}
    )
    query.awaitTermination()
    assert any(name.startswith("rocksdb") for name in query.lastProgress["stateOperators"][0]["customMetrics"])
    assert spark.conf.get(provider, None) is None


@pytest.mark.parametrize(("output", "kept"), [("daily_revenue", {"date"}), ("live_metrics", {"product_id", "customer_id"})])
def test_state_holds_only_what_an_output_is_made_of(spark, output, kept):
    revisions = live.landed_revisions(odd_ledger(spark), (output,)).select(F.explode("revisions").alias("r")).select("r.*")
    columns = ["date", "product_id", "customer_id", "quantity"]
    filled = revisions.agg(*[F.count(c).alias(c) for c in columns]).first()
    assert {c for c in columns if filled[c]} == kept
