"""Runnable customer analytics jobs over a dataset folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import customers as C
from marketlens.sources.tables import MarketTables

_ORDER_COLS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp"]


def _inputs(spark: SparkSession, data_dir: str, *extra: str):
    t = MarketTables(spark, data_dir)
    orders = t.table("market_orders", _ORDER_COLS + list(extra))
    customers = t.table("customers", ["customer_id", "customer_unique_id", "customer_state"])
    return t, orders, customers


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    _, orders, customers = _inputs(spark, data_dir)
    return C.repeat_buyers(orders, customers)


def retention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, orders, customers = _inputs(spark, data_dir)
    return C.retention_summary(orders, customers)


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    _, orders, customers = _inputs(spark, data_dir)
    return C.new_vs_returning(orders, customers)


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    t, orders, customers = _inputs(spark, data_dir)
    items = t.table("order_items", ["order_id", "order_item_id", "price", "freight_value"])
    return C.rfm_metrics(orders, items, customers)


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    # The metrics are ranked three times; a reliable checkpoint in the shared
    # folder keeps each ranking from recomputing the joins behind them.
    return C.rfm_segments(C.rfm_scores(_metrics(spark, data_dir).checkpoint()))


def _value_as_double(df: DataFrame) -> DataFrame:
    """Money stays decimal through every sum and turns double only in the result."""
    return df.withColumn("monetary_value", F.col("monetary_value").cast("double"))


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _value_as_double(_metrics(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _value_as_double(C.rfm_scores(_metrics(spark, data_dir).checkpoint()))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_value_as_double(_segments(spark, data_dir))
            .orderBy(F.desc("rfm_total_score"), "customer_unique_id"))


def rfm_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.rfm_segment_counts(_segments(spark, data_dir))


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.rfm_segment_summary(_segments(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's first-time buyers buy again in the months after."""
    t, orders, customers = _inputs(spark, data_dir)
    items = t.table("order_items", ["order_id", "order_item_id", "price", "freight_value"])
    return C.cohort_retention(orders, items, customers)


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    _, orders, customers = _inputs(spark, data_dir)
    return C.approx_monthly_buyers(orders, customers)


def approx_delivery_days_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    _, orders, customers = _inputs(spark, data_dir, "order_delivered_customer_date")
    return C.approx_delivery_days_quantiles(orders, customers)
