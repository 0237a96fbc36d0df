"""Runnable report jobs: each takes a session and a dataset folder holding the
raw tables and returns the report as a DataFrame with its published columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import facts as M
from marketlens.operators import reports as R
from marketlens.session import run_dir
from marketlens.sources.tables import MarketTables


def _delivered():
    return F.col("order_status") == "delivered"


ORDER_FACT_COLUMNS = ("order_id", "customer_id", "customer_unique_id", "order_value",
                      "avg_review_score", "delivery_days", "delivery_delay_days",
                      "is_late_delivery")


def tables(spark: SparkSession, data_dir: str) -> MarketTables:
    return MarketTables(spark, data_dir)


def _orders(t: MarketTables, *cols: str) -> DataFrame:
    return t.table("market_orders", ["order_id", *cols])


def _master(t: MarketTables, *cols: str) -> DataFrame:
    return M.master_table(t, ["order_id", "order_status", *cols], orders_where=_delivered())


# -- facts ---------------------------------------------------------------


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    df = M.payment_summary(t.table("order_payments", ["order_id", "payment_type",
                                                      "payment_installments", "payment_value"]))
    return df.withColumn("total_payment_value", F.col("total_payment_value").cast("double"))


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return M.review_summary(t.table("order_reviews", ["order_id", "review_score"]))


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    df = M.order_revenue(
        _orders(t, "customer_id", "order_status", "order_purchase_timestamp"),
        t.table("order_items", ["order_id", "order_item_id", "price", "freight_value"]))
    return df.select("order_id", "customer_id", "order_month",
                     *[F.col(c).cast("double").alias(c)
                       for c in ("order_value", "product_revenue", "freight_revenue")],
                     "total_items")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder under the shared work folder and return its rows."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the order fact table."""
    df = M.order_facts(tables(spark, data_dir))
    return _stored(df.withColumn("order_value", F.col("order_value").cast("double")).select(
        *ORDER_FACT_COLUMNS), "order_facts")


def master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the item-grain master table."""
    return _stored(M.master_output(M.master_table(tables(spark, data_dir))), "master_table")


# -- headline KPIs ---------------------------------------------------------


def kpi_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.kpi_overall(tables(spark, data_dir))


def kpi_executive(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return R.kpi_executive(_master(t, "customer_id", "seller_id", "product_id", "order_value",
                                   "avg_review_score"))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return R.kpi_summary(M.order_facts(t), _master(t, "seller_id", "product_id"))


# -- status and months -----------------------------------------------------


def order_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.order_status_summary(_orders(tables(spark, data_dir), "order_status"))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_trend(tables(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_sales(tables(spark, data_dir))


def monthly_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return R.monthly_cancellations(_orders(t, "order_status", "order_purchase_timestamp"))


# -- categories and sellers ------------------------------------------------


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_categories(tables(spark, data_dir))


def top_categories_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return R.top_categories_delivered(_master(
        t, "product_category_name", "product_category_name_english", "order_value", "price"))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return R.category_performance(_master(
        t, "product_category_name_english", "order_value", "avg_review_score"))


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_sellers(tables(spark, data_dir))


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return R.seller_performance(_master(
        t, "seller_id", "order_value", "avg_review_score", "delivery_days", "is_late_delivery"))


def payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return R.payment_methods(t.table("order_payments", ["order_id", "payment_type",
                                                        "payment_installments", "payment_value"]))


# -- delivery --------------------------------------------------------------

_DELIVERY_COLS = ("order_status", "order_purchase_timestamp", "order_delivered_customer_date",
                  "order_estimated_delivery_date")


def delivery_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.delivery_on_time(_orders(tables(spark, data_dir), *_DELIVERY_COLS))


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.delivery_summary(_orders(tables(spark, data_dir), *_DELIVERY_COLS))


def state_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return R.state_delay(_orders(t, "customer_id", *_DELIVERY_COLS),
                         t.table("customers", ["customer_id", "customer_state"]))


def state_delay_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return R.state_delay_by_item(_master(
        t, "customer_state", "order_delivered_customer_date", "order_estimated_delivery_date",
        "delivery_delay_days", "is_late_delivery"))


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.delivery_performance(M.order_facts(tables(spark, data_dir)))


def customer_state_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_state_analysis(M.order_facts(tables(spark, data_dir)))


# -- reviews ---------------------------------------------------------------


def _reviews(t: MarketTables) -> DataFrame:
    return t.table("order_reviews", ["order_id", "review_id", "review_score"])


def review_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.review_distribution(_reviews(tables(spark, data_dir)))


def review_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.review_score_summary(_reviews(tables(spark, data_dir)))


def category_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_reviews(tables(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """One table from which a dashboard reads right counts for any choice of month, state and category."""
    return R.sales_cube(tables(spark, data_dir))
