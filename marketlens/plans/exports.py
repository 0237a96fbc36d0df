"""Export jobs: dashboard tables, analysis extracts and forecasting outputs as
CSV folders, plus reading the monthly sales export back.

Shared inputs are materialised once in a scratch folder (the master table as
Parquet, small model results as checkpoints) and every export reads from
there, so the raw tables are joined a single time per job. A job's reports are
all worked out before the first published folder is replaced: one that fails or
is stopped while it computes leaves the last export as it was.
"""

from __future__ import annotations

from collections.abc import Container

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import customers as C
from marketlens.operators import facts as M
from marketlens.operators import models as MO
from marketlens.operators import reports as R
from marketlens.operators import series as S
from marketlens.plans import forecasting as FP
from marketlens.session import dataset_dir, run_dir, scratch_dir
from marketlens.sources.files import MONTHLY_SALES_SCHEMA, read_csv_first, write_csv
from marketlens.sources.tables import MarketTables

_ORDER_COLS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp"]


def _stored_master(t: MarketTables, scratch: str) -> DataFrame:
    M.master_table(t).write.parquet(f"{scratch}/_master")
    return t.spark.read.parquet(f"{scratch}/_master")


def publish(spark: SparkSession, tables: dict[str, DataFrame], scratch: str, out_dir: str,
            unordered: Container[str] = ()) -> DataFrame:
    """Work out all ``tables``, then replace their CSV folders in ``out_dir``; return the row counts.

    Rows keep the order of their table. Tables named in ``unordered`` have none, so they aren't sorted.
    """
    placed = {name: df if name in unordered else df.withColumn("_row", F.monotonically_increasing_id())
              for name, df in tables.items()}
    for name, df in placed.items():
        df.write.parquet(f"{scratch}/{name}")
    written = []
    for name, df in placed.items():
        ready = spark.read.schema(df.schema).parquet(f"{scratch}/{name}")
        if name not in unordered:
            ready = ready.orderBy("_row").drop("_row")
        written.append((name, write_csv(ready, f"{out_dir}/{name}")))
    return spark.createDataFrame(written, "export_name string, row_count bigint")


def _rfm_segments(t: MarketTables) -> DataFrame:
    orders = t.table("market_orders", _ORDER_COLS)
    items = t.table("order_items", ["order_id", "order_item_id", "price", "freight_value"])
    customers = t.table("customers", ["customer_id", "customer_unique_id"])
    metrics = C.rfm_metrics(orders, items, customers).checkpoint()
    return C.rfm_segments(C.rfm_scores(metrics)).checkpoint()


def export_dashboard(t: MarketTables, scratch: str, out_dir: str) -> DataFrame:
    """Write the eleven dashboard tables as CSV folders and report their row counts."""
    master = _stored_master(t, scratch)
    facts = M.order_facts_from_master(master).checkpoint()
    segments = _rfm_segments(t)
    tables = {
        "kpi_summary": R.kpi_summary(facts, master),
        "order_status_summary": R.order_status_summary(t.table("market_orders",
                                                               ["order_id", "order_status"])),
        "monthly_sales": R.monthly_sales(t),
        "category_performance": R.category_performance(master),
        "seller_performance": R.seller_performance(master),
        "delivery_performance": R.delivery_performance(facts),
        "customer_state_analysis": R.customer_state_analysis(facts),
        "review_score_summary": R.review_score_summary(
            t.table("order_reviews", ["order_id", "review_id", "review_score"])),
        "rfm_segments": segments.withColumn("monetary_value",
                                            F.col("monetary_value").cast("double")),
        "rfm_segment_counts": C.rfm_segment_counts(segments),
        "rfm_segment_summary": C.rfm_segment_summary(segments),
    }
    return publish(t.spark, tables, scratch, out_dir, unordered={"rfm_segments"})


def export_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    with scratch_dir(spark, "scratch") as scratch:
        return export_dashboard(MarketTables(spark, data_dir), scratch, dataset_dir(spark, "dashboard", data_dir))


def export_extracts(t: MarketTables, scratch: str, out_dir: str) -> DataFrame:
    """Write a 5,000-row master sample, monthly sales, segments and cancellations."""
    master = _stored_master(t, scratch)
    sample = (M.master_output(master)
              .orderBy(F.asc_nulls_last("order_id"), F.asc_nulls_last("order_item_id"))
              .limit(5000))
    tables = {
        "master_sample": sample,
        "monthly_sales": R.monthly_sales(t),
        "rfm_segments": _rfm_segments(t).withColumn("monetary_value",
                                                    F.col("monetary_value").cast("double")),
        "monthly_cancellations": R.monthly_cancellations(
            t.table("market_orders", ["order_id", "order_status", "order_purchase_timestamp"])),
    }
    return publish(t.spark, tables, scratch, out_dir, unordered={"rfm_segments"})


def export_eda_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    with scratch_dir(spark, "scratch") as scratch:
        return export_extracts(MarketTables(spark, data_dir), scratch, dataset_dir(spark, "extracts", data_dir))


def export_forecasts(spark: SparkSession, data_dir: str, scratch: str, out_dir: str) -> DataFrame:
    """Write the model search, leaderboard, holdout comparison and future forecast.

    The prepared series and the fitted models are checkpointed once and
    every output reads them.
    """
    keys = FP.KEYS
    series = MO.spread_series(FP.state_series(spark, data_dir), keys)
    split = S.train_test_split(series, keys, FP.HORIZON).checkpoint()
    train_log = S.log_transform(split.filter(F.col("split") == "train").drop("split"))
    fit = S.ar1_fit(train_log, keys).checkpoint()
    arima = S.ar1_forecast(fit, keys, FP.HORIZON)
    grid = MO.arma_grid(train_log, keys)
    forecasts = {
        "naive": S.naive_forecast(split, keys),
        "moving_average": S.moving_average_forecast(split, keys),
        "holt": MO.holt_forecast(split, keys, FP.HORIZON),
        "arima": arima.drop("forecast_log_revenue"),
    }
    board = FP.rank_forecasts(split, forecasts, keys)
    whole_fit = S.ar1_fit(S.log_transform(series), keys)
    future = (S.ar1_forecast(whole_fit, keys, FP.HORIZON)
              .select(*keys, F.col("period").alias("forecast_month"), "forecast_log_revenue",
                      F.round("forecast_revenue", 2).alias("forecast_revenue")))
    tables = {
        "arima_grid": grid,
        "model_leaderboard": board,
        "forecast_comparison": S.forecast_comparison(split, arima, keys),
        "future_forecast": future,
    }
    return publish(spark, tables, scratch, out_dir)


def export_forecast_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    with scratch_dir(spark, "scratch") as scratch:
        return export_forecasts(spark, data_dir, scratch, dataset_dir(spark, "forecasts", data_dir))


def read_sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sales as CSV, then read it back from the first existing candidate."""
    out = run_dir(spark, "sales_export")
    write_csv(R.monthly_sales(MarketTables(spark, data_dir)), f"{out}/monthly_sales")
    return read_csv_first(spark, [f"{out}/missing_monthly_sales", f"{out}/monthly_sales"],
                          MONTHLY_SALES_SCHEMA).orderBy("order_month")
