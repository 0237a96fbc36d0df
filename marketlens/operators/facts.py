"""Order fact tables: per-order payment and review summaries, the item-grain
master table with calendar and delivery features, and order-grain facts.

All per-order work is keyed on ``order_id``; the deduplicated inputs are
hash-partitioned on it, so joins between them run without another shuffle
unless a customer join comes first. Dimension joins happen on the narrowest side that carries their key:
customers at order grain, products and sellers at item grain.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.joins import broadcast_if_small
from marketlens.functions.expressions import (
    DELIVERED, calendar_days, floor_days, month_start,
)
from marketlens.sources.tables import MarketTables

MASTER_COLUMNS: tuple[str, ...] = (
    "order_id", "order_item_id", "customer_id", "customer_unique_id", "customer_state",
    "order_status", "order_purchase_timestamp", "product_id", "product_category_name",
    "product_category_name_english", "seller_id", "seller_state", "price",
    "freight_value", "order_value", "total_payment_value", "payment_types",
    "avg_review_score", "order_year", "order_month", "order_weekday", "order_hour",
    "delivery_days", "delivery_delay_days", "is_late_delivery",
)

ORDER_COLUMNS = ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                 "order_delivered_customer_date", "order_estimated_delivery_date")

_CUSTOMER_COLS = {"customer_unique_id", "customer_state", "customer_city"}
_PRODUCT_COLS = {"product_category_name", "product_category_name_english"}
_SELLER_COLS = {"seller_state", "seller_city"}


def payment_summary(payments: DataFrame) -> DataFrame:
    """One row per paid order: exact total, mean installments, sorted distinct types."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"),
        F.avg("payment_installments").alias("avg_installments"),
        F.array_join(F.sort_array(F.collect_set("payment_type")), ", ").alias("payment_types"),
    )


def review_summary(reviews: DataFrame) -> DataFrame:
    """Mean of the non-null review scores of each reviewed order (NULL if none)."""
    return reviews.groupBy("order_id").agg(
        F.avg(F.col("review_score").cast("double")).alias("avg_review_score"))


def item_totals(items: DataFrame) -> DataFrame:
    """Per-order item totals with SQL NULL rules.

    ``order_value`` sums price + freight over rows where both are present;
    product and freight revenue sum what is present; ``total_items`` counts rows.
    """
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    return items.groupBy("order_id").agg(
        F.sum(F.when(both, F.col("price") + F.col("freight_value"))).alias("order_value"),
        F.sum("price").alias("product_revenue"),
        F.sum("freight_value").alias("freight_revenue"),
        F.count(F.lit(1)).alias("total_items"),
    )


def order_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Totals per delivered order that has items (money stays decimal)."""
    base = (orders.filter(F.col("order_status") == DELIVERED)
            .select("order_id", "customer_id",
                    month_start("order_purchase_timestamp").alias("order_month")))
    return base.join(item_totals(items), "order_id", "inner").select(
        "order_id", "customer_id", "order_month", "order_value", "product_revenue",
        "freight_revenue", "total_items")


def calendar_features(df: DataFrame, ts: str = "order_purchase_timestamp") -> DataFrame:
    """Year, first-of-month date, English weekday name and hour of the purchase."""
    return df.withColumns({
        "order_year": F.year(ts),
        "order_month": month_start(ts),
        "order_weekday": F.date_format(ts, "EEEE"),
        "order_hour": F.hour(ts),
    })


def delivery_features(df: DataFrame) -> DataFrame:
    """Floored 24-hour days to delivery and past the estimate, and the late flag.

    An order is late only when delivered at least a full day after the
    estimate; a missing delivery time is not late.
    """
    delay = floor_days("order_estimated_delivery_date", "order_delivered_customer_date")
    return df.withColumns({
        "delivery_days": floor_days("order_purchase_timestamp", "order_delivered_customer_date"),
        "delivery_delay_days": delay,
    }).withColumn("is_late_delivery",
                  F.when(F.col("delivery_delay_days") > 0, 1).otherwise(0).cast("int"))


def master_table(t: MarketTables, columns: Iterable[str] | None = None,
                 orders_where=None) -> DataFrame:
    """The item-grain wide order fact.

    One row per distinct item of a known order, plus one row with NULL item
    columns for an order without items. Customer, product, category and
    seller attributes, the order's payment and review summaries, calendar
    and delivery features are attached by left joins on unique keys, so no
    row is multiplied. Only the joins that feed the requested ``columns`` are
    planned, which is exact because every dimension key is unique.
    """
    want = list(columns or MASTER_COLUMNS)
    need = set(want)
    orders = t.table("market_orders", ORDER_COLUMNS, where=orders_where)
    if need & _CUSTOMER_COLS:
        customers = t.table("customers", ["customer_id", *sorted(_CUSTOMER_COLS & need)])
        orders = orders.join(customers, "customer_id", "left")

    item_cols = ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"]
    items = t.table("order_items", item_cols)
    if need & _PRODUCT_COLS:
        products = t.table("products", ["product_id", "product_category_name"])
        items = items.join(products, "product_id", "left")
        if "product_category_name_english" in need:
            translation = t.table("category_translation")
            items = items.join(broadcast_if_small(translation), "product_category_name", "left")
    if need & _SELLER_COLS:
        sellers = t.table("sellers", ["seller_id", *sorted(_SELLER_COLS & need)])
        items = items.join(sellers, "seller_id", "left")

    df = orders.join(items, "order_id", "left")
    if need & {"total_payment_value", "payment_types"}:
        pay = payment_summary(t.table("order_payments",
                                      ["order_id", "payment_type", "payment_installments",
                                       "payment_value"]))
        df = df.join(pay.drop("avg_installments"), "order_id", "left").withColumns({
            "total_payment_value": F.coalesce("total_payment_value", F.lit(0).cast("decimal(22,2)")),
            "payment_types": F.coalesce("payment_types", F.lit("")),
        })
    if "avg_review_score" in need:
        df = df.join(review_summary(t.table("order_reviews", ["order_id", "review_score"])),
                     "order_id", "left")
    df = df.withColumn("order_value", F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0)))
    df = delivery_features(calendar_features(df))
    extra = [c for c in want if c not in df.columns]
    if extra:
        raise ValueError(f"unknown master columns {extra}")
    return df.select(want)


def master_output(df: DataFrame) -> DataFrame:
    """Cast the master's money columns to doubles for storage and reports."""
    money = {"price", "freight_value", "order_value", "total_payment_value"}
    return df.select([F.col(c).cast("double").alias(c) if c in money else F.col(c)
                      for c in df.columns])


def order_facts(t: MarketTables) -> DataFrame:
    """Delivered orders collapsed to one row each.

    Equal to grouping the delivered master rows by order: value sums
    price + freight with NULLs as 0 (0 without items); review score is the
    order's mean; delivery days and delay are floored 24-hour days; the late
    flag is 1 only for a delay above 0. ``customer_state`` is attached for
    state reports (NULL for an unknown account). Built from order-grain
    inputs directly, so the product and seller joins of the master are
    skipped.
    """
    orders = t.table("market_orders", ORDER_COLUMNS,
                     where=F.col("order_status") == DELIVERED)
    customers = t.table("customers", ["customer_id", "customer_unique_id", "customer_state"])
    items = t.table("order_items", ["order_id", "order_item_id", "price", "freight_value"])
    value = items.groupBy("order_id").agg(
        F.sum(F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0)))
        .alias("order_value"))
    reviews = review_summary(t.table("order_reviews", ["order_id", "review_score"]))
    df = (orders.join(value, "order_id", "left")
          .join(reviews, "order_id", "left")
          .join(customers, "customer_id", "left"))
    df = delivery_features(df).withColumn(
        "order_value", F.coalesce("order_value", F.lit(0).cast("decimal(23,2)")))
    return df.select("order_id", "customer_id", "customer_unique_id", "order_value",
                     "avg_review_score", "delivery_days", "delivery_delay_days",
                     "is_late_delivery", "customer_state")


__all__ = [
    "MASTER_COLUMNS", "calendar_days", "calendar_features", "delivery_features",
    "item_totals", "master_output", "master_table", "order_facts", "order_revenue",
    "payment_summary", "review_summary",
]


def order_facts_from_master(master: DataFrame) -> DataFrame:
    """Order facts collapsed from a stored master table's delivered rows.

    Order attributes are constant within an order, so ``min`` picks them;
    values add up and the late flag is the maximum.
    """
    return (master.filter(F.col("order_status") == DELIVERED).groupBy("order_id")
            .agg(F.min("customer_id").alias("customer_id"),
                 F.min("customer_unique_id").alias("customer_unique_id"),
                 F.sum("order_value").alias("order_value"),
                 F.min("avg_review_score").alias("avg_review_score"),
                 F.min("delivery_days").alias("delivery_days"),
                 F.min("delivery_delay_days").alias("delivery_delay_days"),
                 F.max("is_late_delivery").alias("is_late_delivery"),
                 F.min("customer_state").alias("customer_state")))
