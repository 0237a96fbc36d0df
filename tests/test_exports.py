"""Exported folders hold the rows of the reports they are named after, and a new run replaces them."""

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from marketlens.plans import customers as pc
from marketlens.plans import exports as pe
from marketlens.plans import forecasting as pf
from marketlens.plans import quality as pq
from marketlens.plans import reports as pr
from marketlens.session import dataset_dir, job_dir
from marketlens.sources.files import write_csv
from marketlens.sources.tables import MarketTables


def _read(folder):
    rows = []
    for path in sorted(glob.glob(f"{folder}/*.csv")):
        with open(path, newline="") as f:
            rows += list(csv.DictReader(f))
    return rows


@pytest.fixture
def plans(monkeypatch):
    """The plan of each CSV folder that a test writes."""
    found = {}

    def write(df, path):
        found[os.path.basename(path)] = df._jdf.queryExecution().executedPlan().toString()
        return write_csv(df, path)

    monkeypatch.setattr(pe, "write_csv", write)
    return found


def test_dashboard_folders_equal_their_reports(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    written = {r.export_name: r.row_count
               for r in pe.export_dashboard(MarketTables(spark, data_dir), f"{tmp_path}/scratch", str(tmp_path)).collect()}
    assert len(written) == 11
    for name, job, key, value in (
            ("rfm_segment_summary", pc.rfm_segment_summary, "customer_segment", "avg_monetary_value"),
            ("seller_performance", pr.seller_performance, "seller_id", "total_revenue")):
        want = {r[key]: r[value] for r in job(spark, data_dir).collect()}
        assert {r[key]: float(r[value]) for r in _read(tmp_path / name)} == want
        assert written[name] == len(want)


def test_a_second_export_replaces_the_first(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    first = sorted(pe.export_eda_extracts(spark, data_dir).collect())
    folder = dataset_dir(spark, "extracts", data_dir)
    before = {name: _read(f"{folder}/{name}") for name, _ in first}
    assert sorted(pe.export_eda_extracts(spark, data_dir).collect()) == first
    assert sorted(os.listdir(folder)) == sorted(before) == [
        "master_sample", "monthly_cancellations", "monthly_sales", "rfm_segments"]
    assert {name: _read(f"{folder}/{name}") for name, _ in first} == before
    assert {name: len(rows) for name, rows in before.items()} == dict(first)
    months = [r["order_month"] for r in before["monthly_sales"]]
    assert months == [str(r.order_month) for r in pr.monthly_sales(spark, data_dir).collect()]
    assert not os.listdir(job_dir(spark, "scratch"))


def test_a_failed_export_leaves_the_old_folders(spark, tmp_path):
    old = spark.range(3)
    pe.publish(spark, {"a": old, "b": old}, f"{tmp_path}/1", f"{tmp_path}/out")
    broken = spark.range(3).select(F.raise_error(F.lit("made up for the test")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up for the test"):
        pe.publish(spark, {"a": spark.range(9), "b": broken}, f"{tmp_path}/2", f"{tmp_path}/out")
    assert [r["id"] for r in _read(tmp_path / "out" / "a")] == ["0", "1", "2"]
    pe.publish(spark, {"a": spark.range(0), "b": old}, f"{tmp_path}/3", f"{tmp_path}/out")
    assert _read(tmp_path / "out" / "a") == []


def test_only_tables_with_an_order_are_sorted(spark, tmp_path, plans):
    tables = {"ranked": spark.range(50).orderBy(F.desc("id")), "loose": spark.range(50).withColumn("text", F.lit(None).cast("string"))}
    written = dict(pe.publish(spark, tables, f"{tmp_path}/scratch", f"{tmp_path}/out", unordered={"loose"}).collect())
    assert written == {"ranked": 50, "loose": 50}
    assert "Sort" in plans["ranked"] and "Exchange" not in plans["loose"] and "Sort" not in plans["loose"]
    assert [int(r["id"]) for r in _read(tmp_path / "out" / "ranked")] == [*range(49, -1, -1)]
    loose = _read(tmp_path / "out" / "loose")
    assert sorted(int(r["id"]) for r in loose) == [*range(50)] and {*loose[0]} == {"id", "text"}


def test_the_dashboard_export_sorts_no_segments(spark, data_root, tmp_path, plans):
    data_dir = os.path.join(data_root, "sf0.001")
    pe.export_dashboard(MarketTables(spark, data_dir), f"{tmp_path}/scratch", str(tmp_path))
    assert "Exchange" not in plans["rfm_segments"]
    want = {r.customer_unique_id: r.customer_segment for r in pc.rfm_segments(spark, data_dir).collect()}
    rows = _read(tmp_path / "rfm_segments")
    assert len(rows) == len(want) and {r["customer_unique_id"]: r["customer_segment"] for r in rows} == want


def test_forecast_folders_equal_their_queries(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    written = dict(pe.export_forecast_tables(spark, data_dir).collect())
    assert set(written) == {"arima_grid", "model_leaderboard", "forecast_comparison", "future_forecast"}
    future = _read(f"{dataset_dir(spark, 'forecasts', data_dir)}/future_forecast")
    assert {(r["customer_state"], r["forecast_month"], float(r["forecast_revenue"])) for r in future} == {
        (r.customer_state, str(r.forecast_month), r.forecast_revenue) for r in pf.future_forecast(spark, data_dir).collect()}
    assert written["arima_grid"] == 15 * pf.prepare_series(spark, data_dir).select("customer_state").distinct().count()


def test_typed_tables_are_replaced_on_a_second_load(spark, data_root):
    odd = os.path.join(data_root, "odd")
    first = sorted(pq.load_raw_tables(spark, odd).collect())
    assert sorted(pq.load_raw_tables(spark, odd).collect()) == first and len(first) == 9
    folder = dataset_dir(spark, "typed_tables", odd)
    assert sorted(os.listdir(folder)) == [r.table_name for r in first]
    raw = MarketTables(spark, odd).raw("market_orders")
    assert {r.table_name: r.rows_written for r in first}["market_orders"] == raw.distinct().count()
    typed = spark.read.parquet(f"{folder}/market_orders")
    assert dict(typed.dtypes)["order_purchase_timestamp"] == "timestamp_ntz"
    assert typed.count() == raw.distinct().count()
