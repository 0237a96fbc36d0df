"""Streaming and incremental jobs must end equal to the batch result.

Tables are cut into several files that land in two waves; the job is stopped
after the first wave and restarted from its checkpoint for the second.
"""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlens.functions.expressions import parse_time
from marketlens.operators import facts as M
from marketlens.operators.series import acf
from marketlens.plans import incremental as I
from marketlens.plans import reports as pr
from marketlens.sources.tables import MarketTables
from marketlens.streaming import sales as ST

from helpers import frames, normalise, sort_key

TABLES = ("market_orders", "order_items", "order_reviews")


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    return path


def _land(src, dst, table, parts, which):
    t = pq.read_table(f"{src}/{table}.parquet")
    step = -(-t.num_rows // parts)
    for k in which:
        pq.write_table(t.slice(k * step, step), f"{dst}/{table}-{k}.parquet")


def _same(a, b):
    ra, rb = normalise(a.collect()), normalise(b.collect())
    assert sorted(ra, key=sort_key) == sorted(rb, key=sort_key)


def test_streams_survive_restart_and_match_batch(spark, odd):
    land = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = {t: f"{t}-*.parquet" for t in TABLES}
    # Items and reviews of the first wave arrive before most of their orders.
    _land(odd, land, "order_items", 4, [0, 1])
    _land(odd, land, "order_reviews", 4, [0, 1, 2])
    _land(odd, land, "market_orders", 4, [0])
    ST.run_bucketed_sales(spark, land, f"{work}/m", "month", files)
    ST.run_status_counts(spark, land, f"{work}/s", files["market_orders"])
    _land(odd, land, "market_orders", 4, [1, 2, 3])
    _land(odd, land, "order_items", 4, [2, 3])
    _land(odd, land, "order_reviews", 4, [3])
    ST.run_bucketed_sales(spark, land, f"{work}/m", "month", files)
    ST.run_status_counts(spark, land, f"{work}/s", files["market_orders"])
    _same(ST.monthly_sales_view(ST.latest_snapshot(spark, f"{work}/m")), pr.monthly_sales(spark, odd))
    _same(ST.status_counts_view(ST.latest_snapshot(spark, f"{work}/s")),
          pr.order_status_summary(spark, odd))


def test_daily_revenue_stream_reads_orders_and_items_only(spark, odd):
    land, work = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for wave in ([1, 2], [0, 3]):
        for table in ("order_items", "market_orders"):
            _land(odd, land, table, 4, wave if table == "order_items" else [3 - k for k in wave])
        ST.run_bucketed_sales(spark, land, work, "day", {t: f"{t}-*.parquet" for t in TABLES}, reviews=False)
    t = MarketTables(spark, odd)
    days = (t.table("market_orders", where=F.col("order_status") == "delivered").join(t.table("order_items"), "order_id")
            .groupBy(F.to_date("order_purchase_timestamp").alias("order_date")).agg(
                F.countDistinct("order_id"), F.sum(F.col("price") + F.col("freight_value")).cast("double")))
    _same(ST.daily_revenue_view(ST.latest_snapshot(spark, work)), days.where("order_date is not null"))


def test_streams_read_tables_stored_as_folders(spark, odd):
    land = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(f"{land}/market_orders.parquet")
    table = pq.read_table(f"{odd}/market_orders.parquet")
    for k in range(3):
        pq.write_table(table.slice(k * 100, 100 if k < 2 else None), f"{land}/market_orders.parquet/part-{k}.parquet")
    ST.run_status_counts(spark, land, f"{land}/state")
    _same(ST.status_counts_view(ST.latest_snapshot(spark, f"{land}/state")), pr.order_status_summary(spark, odd))


@pytest.mark.parametrize("batch_size, batches", [(ST.BATCH_SIZE, 1), (1, 6)])
def test_stream_batches_follow_size_not_files(spark, odd, batch_size, batches):
    land, work = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    files = {t: f"{t}-*.parquet" for t in TABLES}
    for table in TABLES:
        _land(odd, land, table, 6, range(6))
    ST.run_bucketed_sales(spark, land, f"{work}/m", "month", files, batch_size=batch_size)
    ST.run_status_counts(spark, land, f"{work}/s", files["market_orders"], batch_size)
    _same(ST.monthly_sales_view(ST.latest_snapshot(spark, f"{work}/m")), pr.monthly_sales(spark, odd))
    _same(ST.status_counts_view(ST.latest_snapshot(spark, f"{work}/s")), pr.order_status_summary(spark, odd))
    for job in "ms":
        assert len([f for f in os.listdir(f"{work}/{job}/snapshots") if f.startswith("batch_id=")]) == batches


def test_master_refresh_takes_up_new_rows(spark, odd):
    whole = MarketTables(spark, odd)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # At first a third of the rows of every order table is missing.
    early = {n: whole.raw(n).where(F.pmod(F.crc32(F.concat_ws("|", *whole.raw(n).columns)), F.lit(3)) > 0)
             for n in I.ORDER_TABLES}
    _same(I.refresh_master(whole.with_frames(**early), root, 4), M.master_table(whole.with_frames(**early)))
    _same(I.refresh_master(whole, root, 4), M.master_table(whole))
    # Another split of the same rows changes nothing.
    dealt = {n: whole.raw(n).repartition(7) for n in I.ORDER_TABLES}
    _same(I.refresh_master(whole.with_frames(**dealt), root, 4), M.master_table(whole))


def test_master_refresh_reads_new_files_only(spark, odd, monkeypatch):
    land, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for name in ("customers", "products", "sellers", "category_translation"):
        os.symlink(f"{odd}/{name}.parquet", f"{land}/{name}.parquet")
    for name in I.ORDER_TABLES:
        os.mkdir(f"{land}/{name}.parquet")

    def arrive(name, k):
        table = pq.read_table(f"{odd}/{name}.parquet")
        step = -(-table.num_rows // 3)
        pq.write_table(table.slice(k * step, step), f"{land}/{name}.parquet/{k}.parquet")

    def refreshed():
        return I.refresh_master(MarketTables(spark, land), root, 4)

    full = []
    fingerprints = I.order_fingerprints

    def watched(t):
        full.append(t.files("market_orders") is not None)
        return fingerprints(t)

    monkeypatch.setattr(I, "order_fingerprints", watched)
    for name, k in (("order_items", 0), ("order_items", 2), ("order_payments", 1), ("order_reviews", 0),
                    ("market_orders", 0), ("market_orders", 1)):
        arrive(name, k)
    _same(refreshed(), M.master_table(MarketTables(spark, land)))
    # Late items, payments and reviews of known orders, and orders whose items came first.
    for name, k in (("order_items", 1), ("order_payments", 0), ("order_payments", 2), ("order_reviews", 1),
                    ("market_orders", 2)):
        arrive(name, k)
    _same(refreshed(), M.master_table(MarketTables(spark, land)))
    assert full == [True, False]
    _same(refreshed(), M.master_table(MarketTables(spark, land)))
    assert full == [True, False]  # nothing new: no rows were read
    # A stopped refresh leaves an empty ledger and may lose a part of the master; the next one restores it.
    I._write_ledger(spark, f"{root}/files", set())
    part = next(p for p in os.listdir(f"{root}/master") if p.startswith("part="))
    os.rename(f"{root}/master/{part}", f"{root}/lost")
    arrive("order_reviews", 2)
    _same(refreshed(), M.master_table(MarketTables(spark, odd)))
    assert full == [True, False, True]


def test_time_text_with_a_line_break_is_no_time(spark):
    rows = spark.createDataFrame([("2021-01-01 00:00:00",), ("2021-01-01 00:00:00\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_time("t")).collect()] == [False, True]


def test_constant_series_has_no_autocorrelation(spark):
    rows = spark.createDataFrame([("a", i, 7.3) for i in range(12)], "k string, period int, value double")
    assert all(r.acf is None for r in acf(rows, ["k"]).collect())


def test_stream_rows_are_narrow_before_they_are_shuffled(spark):
    """Repeats are dropped over buckets, and not over the status and time text these are made from."""
    t = frames(spark, market_orders=[{"order_id": "o", "order_status": "delivered", "order_purchase_timestamp": "2020-01-05 10:00:00"}] * 2)
    events = ST.order_events(t.raw("market_orders"), t.raw("order_items"), t.raw("order_reviews"))
    plan = ST.order_deltas(events, "month")._jdf.queryExecution().optimizedPlan().toString()
    assert "first(bucket" in plan
    assert "first(purchase" not in plan and "first(order_status" not in plan
