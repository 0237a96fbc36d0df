"""Runnable investigations over a dataset folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.expressions import DELIVERED
from marketlens.operators import investigations as I
from marketlens.operators.reports import product_categories
from marketlens.sources.tables import MarketTables

#: Orders bought from this day on are scored by the model of late deliveries; it learns from earlier ones.
RISK_SINCE = "2021-07-01"
#: Delivery promises come from orders bought before this day and are tested on later ones.
PROMISES_TESTED_SINCE = "2021-07-01"
#: Months whose change in revenue is explained.
CHANGE_MONTHS = ("2019-12-01", "2021-09-01")

_TIMES = ("order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")


def _delivered(t: MarketTables, *columns: str) -> DataFrame:
    return t.table("market_orders", ["order_id", "order_status", *columns],
                   where=F.col("order_status") == DELIVERED)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order whose payments and items disagree."""
    t = MarketTables(spark, data_dir)
    return I.payment_reconciliation(
        t.table("market_orders", ["order_id", "order_status"]),
        t.table("order_items", ["order_id", "order_item_id", "price", "freight_value"]),
        t.table("order_payments", ["order_id", "payment_sequential", "payment_value"]))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that share orders more or less often than chance."""
    t = MarketTables(spark, data_dir)
    return I.products_bought_together(
        _delivered(t), t.table("order_items", ["order_id", "order_item_id", "product_id"]))


def seller_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late deliveries per seller, split by late dispatch and transit."""
    t = MarketTables(spark, data_dir)
    return I.seller_delay_causes(
        _delivered(t, "order_delivered_carrier_date", *_TIMES),
        t.table("order_items", ["order_id", "order_item_id", "seller_id", "shipping_limit_date"]))


def delivery_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from seller to customer beside delivery time and delay."""
    t = MarketTables(spark, data_dir)
    return I.delivery_distance(
        _delivered(t, "customer_id", *_TIMES),
        t.table("order_items", ["order_id", "order_item_id", "seller_id"]),
        t.table("customers", ["customer_id", "customer_zip_code_prefix"]),
        t.table("sellers", ["seller_id", "seller_zip_code_prefix"]),
        t.raw("geolocation"))


def complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that mark one-star reviews."""
    t = MarketTables(spark, data_dir)
    return I.complaint_words(t.table("order_reviews", [
        "order_id", "review_id", "review_score", "review_comment_title", "review_comment_message"]))


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each recent order is to arrive late, judged when it is bought."""
    t = MarketTables(spark, data_dir)
    features = I.delay_features(
        t.table("market_orders", ["order_id", "customer_id", "order_status", *_TIMES]),
        t.table("order_items", ["order_id", "order_item_id", "seller_id", "price", "freight_value"]),
        t.table("customers", ["customer_id", "customer_state"]),
        t.table("sellers", ["seller_id", "seller_state"]))
    return I.late_delivery_risk(features, RISK_SINCE)


def delivery_promises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery times that routes between states can promise, beside the dates promised today."""
    t = MarketTables(spark, data_dir)
    return I.delivery_promises(
        _delivered(t, "customer_id", *_TIMES), t.table("order_items", ["order_id", "order_item_id", "seller_id"]),
        t.table("customers", ["customer_id", "customer_state"]), t.table("sellers", ["seller_id", "seller_state"]),
        PROMISES_TESTED_SINCE)


def revenue_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each category's revenue changed from month to month."""
    t = MarketTables(spark, data_dir)
    return I.revenue_change_causes(
        _delivered(t, "order_purchase_timestamp"),
        t.table("order_items", ["order_id", "order_item_id", "product_id", "price"]), product_categories(t),
        *CHANGE_MONTHS)


def review_score_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What late and slow delivery cost in review score, other things being equal."""
    t = MarketTables(spark, data_dir)
    return I.review_score_drivers(
        _delivered(t, *_TIMES), t.table("order_items", ["order_id", "order_item_id", "price", "freight_value"]),
        t.table("order_reviews", ["order_id", "review_score"]))
