"""Business reports: headline KPIs, status mix, monthly sales and
cancellations, categories, sellers, payments, delivery and reviews.

Two families exist on purpose, because the dashboards use both:

* reports over the raw tables (``t``), which follow SQL rules: sums skip rows
  with a missing operand and orders without items drop out;
* reports over the master table or the order facts, which count an order
  without items as one row of value 0 and use floored 24-hour days.

Every aggregate is a partial-then-final hash aggregate, so hot keys (one
seller sells about a tenth of all units) are combined map-side. Top-n
reports sort with a full tie-break so they are deterministic.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.joins import broadcast_if_small
from marketlens.functions.expressions import (
    DELIVERED, calendar_days, cents, money_out, money_ratio, month_start,
    pct_half_up, ratio_half_up, round2, truncated_mean,
)
from marketlens.operators.facts import item_totals, order_revenue, review_summary
from marketlens.sources.tables import MarketTables


def _delivered() -> Column:
    return F.col("order_status") == DELIVERED


def _one_row_total(df: DataFrame, count_col: str, name: str = "grand_total") -> DataFrame:
    """Attach the column total of an aggregated frame as a broadcast one-row join."""
    total = df.agg(F.sum(count_col).alias(name))
    return df.crossJoin(F.broadcast(total))


def _metric_rows(row: DataFrame, labels: list[tuple[str, str]]) -> DataFrame:
    """Turn a one-row frame into ordered (metric, value double) rows."""
    cols = [F.struct(F.lit(i).alias("pos"), F.lit(label).alias("metric"),
                     F.col(c).cast("double").alias("value"))
            for i, (label, c) in enumerate(labels)]
    return (row.select(F.explode(F.array(*cols)).alias("m"))
            .select("m.pos", "m.metric", "m.value").orderBy("pos").drop("pos"))


def category_label(english: str = "product_category_name_english",
                   original: str = "product_category_name") -> Column:
    """English category name, else the original name, else ``Unknown``."""
    return F.coalesce(F.col(english), F.col(original), F.lit("Unknown"))


# ---------------------------------------------------------------------------
# Headline KPIs


def kpi_overall(t: MarketTables) -> DataFrame:
    """One row over delivered orders with items; sellers counted over all items."""
    orders = t.table("market_orders", ["order_id", "customer_id", "order_status"],
                     where=_delivered())
    items = t.table("order_items", ["order_id", "order_item_id", "product_id", "price",
                                    "freight_value"])
    rows = items.join(orders.select("order_id", "customer_id"), "order_id", "inner")
    counts = rows.agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.countDistinct("customer_id").alias("total_customers"),
        F.countDistinct("product_id").alias("total_products"),
        F.count(F.lit(1)).alias("total_items_sold"))
    per_order = (item_totals(items).join(orders.select("order_id"), "order_id", "inner")
                 .join(review_summary(t.table("order_reviews", ["order_id", "review_score"])),
                       "order_id", "left"))
    money = per_order.agg(
        F.sum("order_value").alias("revenue"),
        F.count("order_value").alias("valued"),
        F.avg("avg_review_score").alias("score"))
    # Repeated rows don't change a distinct count, so the stored rows will do.
    sellers = t.raw("order_items").agg(F.countDistinct("seller_id").alias("total_sellers"))
    return (counts.crossJoin(F.broadcast(sellers)).crossJoin(F.broadcast(money))
            .select("total_orders", "total_customers", "total_sellers", "total_products",
                    "total_items_sold",
                    money_out(F.col("revenue")).alias("total_revenue"),
                    money_ratio(cents("revenue"), F.col("valued")).alias("avg_order_value"),
                    round2(F.col("score")).alias("avg_review_score")))


def kpi_executive(master: DataFrame) -> DataFrame:
    """Eight measures over delivered master rows, unrounded, as metric rows."""
    rows = master.filter(_delivered())
    # An order has one account, so both are counted per order; items are only read for sellers and products.
    order_level = (rows.groupBy("order_id")
                   .agg(F.min("customer_id").alias("customer_id"), F.count(F.lit(1)).alias("items"),
                        F.sum("order_value").alias("value"), F.min("avg_review_score").alias("score"))
                   .agg(F.count("order_id").alias("orders"), F.countDistinct("customer_id").alias("customers"),
                        F.coalesce(F.sum("items"), F.lit(0)).alias("items"), F.sum("value").alias("revenue"),
                        F.avg(F.col("value").cast("double")).alias("aov"), F.avg("score").alias("score")))
    item_level = rows.agg(F.countDistinct("seller_id").alias("sellers"),
                          F.countDistinct("product_id").alias("products"))
    return _metric_rows(item_level.crossJoin(F.broadcast(order_level)), [
        ("Total delivered orders", "orders"),
        ("Total unique customers", "customers"),
        ("Total sellers", "sellers"),
        ("Total sold products", "products"),
        ("Total items sold", "items"),
        ("Total revenue", "revenue"),
        ("Average order value", "aov"),
        ("Average review score", "score"),
    ])


def kpi_summary(facts: DataFrame, master: DataFrame) -> DataFrame:
    """Nine delivered-order measures for the dashboard, rounded to 2 places."""
    f = facts.agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("customer_unique_id").alias("people"),
        F.sum("order_value").alias("revenue"),
        F.avg("avg_review_score").alias("score"),
        F.sum("delivery_days").alias("days_sum"),
        F.count("delivery_days").alias("days_n"),
        F.sum("is_late_delivery").alias("late"))
    m = master.filter(_delivered()).agg(
        F.countDistinct("seller_id").alias("sellers"),
        F.countDistinct("product_id").alias("products"))
    row = f.crossJoin(F.broadcast(m)).select(
        "orders", "people", "sellers", "products",
        money_out(F.col("revenue")).alias("revenue"),
        money_ratio(cents("revenue"), F.col("orders")).alias("aov"),
        round2(F.col("score")).alias("score"),
        ratio_half_up(F.col("days_sum"), F.col("days_n")).alias("days"),
        pct_half_up(F.col("late"), F.col("orders")).alias("late_pct"))
    return _metric_rows(row, [
        ("Total Delivered Orders", "orders"),
        ("Total Unique Customers", "people"),
        ("Total Sellers", "sellers"),
        ("Total Products Sold", "products"),
        ("Total Revenue", "revenue"),
        ("Average Order Value", "aov"),
        ("Average Review Score", "score"),
        ("Average Delivery Days", "days"),
        ("Late Delivery Rate (%)", "late_pct"),
    ])


# ---------------------------------------------------------------------------
# Status and monthly views


def order_status_summary(orders: DataFrame) -> DataFrame:
    """Orders and share per status (NULL is its own status), largest first."""
    counts = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("total_orders"))
    return (_one_row_total(counts, "total_orders")
            .select("order_status", "total_orders",
                    pct_half_up(F.col("total_orders"), F.col("grand_total")).alias("percentage"))
            .orderBy(F.desc("total_orders"), F.asc_nulls_first("order_status")))


def monthly_trend(t: MarketTables) -> DataFrame:
    """Delivered item rows per ``yyyy-MM``: orders, price-only revenue, freight, mean price."""
    orders = t.table("market_orders", ["order_id", "order_status", "order_purchase_timestamp"],
                     where=_delivered()).filter(F.col("order_purchase_timestamp").isNotNull())
    items = t.table("order_items", ["order_id", "order_item_id", "price", "freight_value"])
    rows = items.join(orders, "order_id", "inner")
    return (rows.groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("order_month"))
            .agg(F.countDistinct("order_id").alias("total_orders"),
                 F.sum("price").alias("revenue"),
                 F.sum("freight_value").alias("freight"),
                 F.count("price").alias("priced"))
            .select("order_month", "total_orders",
                    money_out(F.col("revenue")).alias("total_revenue"),
                    money_out(F.col("freight")).alias("total_freight"),
                    money_ratio(cents("revenue"), F.col("priced")).alias("avg_item_price"))
            .orderBy("order_month"))


def monthly_sales(t: MarketTables) -> DataFrame:
    """Monthly sales of delivered orders with items and a purchase time.

    Orders, revenue with and without freight, mean item price (product
    revenue over units), mean order value and the mean of per-order review
    means. Months without sales are absent.
    """
    orders = t.table("market_orders", ["order_id", "customer_id", "order_status",
                                       "order_purchase_timestamp"], where=_delivered())
    items = t.table("order_items", ["order_id", "order_item_id", "price", "freight_value"])
    scores = review_summary(t.table("order_reviews", ["order_id", "review_score"]))
    per_order = (order_revenue(orders, items)
                 .filter(F.col("order_month").isNotNull())
                 .join(scores, "order_id", "left"))
    return monthly_sales_from_orders(per_order)


def monthly_sales_from_orders(per_order: DataFrame) -> DataFrame:
    """Monthly roll-up of per-order revenue rows (see :func:`monthly_sales`)."""
    return (per_order.groupBy("order_month")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("order_value").alias("revenue"),
                 F.count("order_value").alias("valued"),
                 F.sum("product_revenue").alias("product"),
                 F.sum("freight_revenue").alias("freight"),
                 F.sum("total_items").alias("items"),
                 F.avg("avg_review_score").alias("score"))
            .select("order_month", "total_orders",
                    money_out(F.col("revenue")).alias("total_revenue"),
                    money_out(F.col("product")).alias("product_revenue"),
                    money_out(F.col("freight")).alias("freight_revenue"),
                    money_ratio(cents("product"), F.col("items")).alias("avg_item_price"),
                    money_ratio(cents("revenue"), F.col("valued")).alias("avg_order_value"),
                    round2(F.col("score")).alias("avg_review_score"))
            .orderBy("order_month"))


def monthly_cancellations(orders: DataFrame) -> DataFrame:
    """All dated orders per month split into delivered, canceled and other."""
    status = F.col("order_status")
    return (orders.filter(F.col("order_purchase_timestamp").isNotNull())
            .groupBy(month_start("order_purchase_timestamp").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.count_if(status == "delivered").alias("delivered_orders"),
                 F.count_if(status == "canceled").alias("canceled_orders"),
                 F.count_if(~status.isin("delivered", "canceled")).alias("other_status_orders"))
            .withColumns({
                "cancellation_rate_pct": pct_half_up(F.col("canceled_orders"), F.col("total_orders")),
                "delivery_rate_pct": pct_half_up(F.col("delivered_orders"), F.col("total_orders")),
            })
            .orderBy("order_month"))


# ---------------------------------------------------------------------------
# Categories and sellers


def top_categories(t: MarketTables, n: int = 10) -> DataFrame:
    """Top categories by price-only revenue over all item rows of any status."""
    items = t.table("order_items", ["order_id", "order_item_id", "product_id", "price"])
    products = t.table("products", ["product_id", "product_category_name"])
    translation = t.table("category_translation")
    rows = (items.join(products, "product_id", "inner")
            .join(broadcast_if_small(translation), "product_category_name", "left"))
    return (rows.groupBy(category_label().alias("category"))
            .agg(F.countDistinct("order_id").alias("total_orders"),
                 F.sum("price").alias("revenue"),
                 F.count("price").alias("priced"))
            .select("category", "total_orders",
                    money_out(F.col("revenue")).alias("total_revenue"),
                    money_ratio(cents("revenue"), F.col("priced")).alias("avg_price"))
            .orderBy(F.desc_nulls_last("total_revenue"), "category").limit(n))


def top_categories_delivered(master: DataFrame, n: int = 10) -> DataFrame:
    """Top categories by revenue with freight over delivered master rows, unrounded."""
    return (master.filter(_delivered())
            .groupBy(category_label().alias("category"))
            .agg(F.countDistinct("order_id").alias("total_orders"),
                 F.sum("order_value").cast("double").alias("total_revenue"),
                 F.avg(F.col("price").cast("double")).alias("avg_price"))
            .orderBy(F.desc_nulls_last("total_revenue"), "category").limit(n))


def category_performance(master: DataFrame) -> DataFrame:
    """Per translated category: revenue, orders, units and item-weighted score."""
    return (master.filter(_delivered() & F.col("product_category_name_english").isNotNull())
            .groupBy("product_category_name_english")
            .agg(F.sum("order_value").alias("revenue"),
                 F.countDistinct("order_id").alias("total_orders"),
                 F.count(F.lit(1)).alias("total_items_sold"),
                 F.avg("avg_review_score").alias("score"))
            .select("product_category_name_english",
                    money_out(F.col("revenue")).alias("total_revenue"),
                    "total_orders", "total_items_sold",
                    round2(F.col("score")).alias("avg_review_score"))
            .orderBy(F.desc_nulls_last("total_revenue"), "product_category_name_english"))


def top_sellers(t: MarketTables, n: int = 10) -> DataFrame:
    """Top sellers by price-only revenue, paired with every review of the order.

    An item counts once per review of its order (once if unreviewed), which
    overstates revenue of reviewed orders; the review score is an integer
    mean truncated toward zero. Reviews are counted per order first and
    multiplied in, so no item-review pairs are made.
    """
    orders = t.table("market_orders", ["order_id", "order_status"], where=_delivered())
    items = t.table("order_items", ["order_id", "order_item_id", "seller_id", "price"])
    sellers = t.table("sellers", ["seller_id", "seller_city", "seller_state"])
    reviews = t.table("order_reviews", ["order_id", "review_id", "review_score"])
    per_order = reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("decimal(10,0)").alias("times"),
        F.sum("review_score").alias("scores"), F.count("review_score").alias("scored"))
    rows = (items.join(orders.select("order_id"), "order_id", "inner")
            .join(per_order, "order_id", "left")
            .join(sellers, "seller_id", "inner"))
    return (rows.groupBy("seller_id", "seller_city", "seller_state")
            .agg(F.countDistinct("order_id").alias("total_orders"),
                 F.sum(F.col("price") * F.coalesce("times", F.lit(1))).alias("revenue"),
                 F.sum("scores").alias("score_sum"),
                 F.coalesce(F.sum("scored"), F.lit(0)).alias("score_n"))
            .select("seller_id", "seller_city", "seller_state", "total_orders",
                    money_out(F.col("revenue")).alias("total_revenue"),
                    truncated_mean(F.col("score_sum"), F.col("score_n"))
                    .cast("double").alias("avg_review_score"))
            .orderBy(F.desc_nulls_last("total_revenue"), "seller_id").limit(n))


def seller_performance(master: DataFrame) -> DataFrame:
    """Every seller's delivered revenue, orders, units, score, delivery days, late rate."""
    return (master.filter(_delivered() & F.col("seller_id").isNotNull())
            .groupBy("seller_id")
            .agg(F.sum("order_value").alias("revenue"),
                 F.countDistinct("order_id").alias("total_orders"),
                 F.count(F.lit(1)).alias("total_items_sold"),
                 F.avg("avg_review_score").alias("score"),
                 F.sum("delivery_days").alias("days_sum"),
                 F.count("delivery_days").alias("days_n"),
                 F.sum("is_late_delivery").alias("late"))
            .select("seller_id", money_out(F.col("revenue")).alias("total_revenue"),
                    "total_orders", "total_items_sold",
                    round2(F.col("score")).alias("avg_review_score"),
                    ratio_half_up(F.col("days_sum"), F.col("days_n")).alias("avg_delivery_days"),
                    pct_half_up(F.col("late"), F.col("total_items_sold")).alias("late_delivery_rate"))
            .orderBy(F.desc_nulls_last("total_revenue"), "seller_id"))


def payment_methods(payments: DataFrame) -> DataFrame:
    """Per payment type: orders using it, total and mean amount, mean installments."""
    return (payments.groupBy("payment_type")
            .agg(F.countDistinct("order_id").alias("total_orders"),
                 F.sum("payment_value").alias("value"),
                 F.count("payment_value").alias("value_n"),
                 F.sum("payment_installments").alias("inst"),
                 F.count("payment_installments").alias("inst_n"))
            .select("payment_type", "total_orders",
                    money_out(F.col("value")).alias("total_payment_value"),
                    money_ratio(cents("value"), F.col("value_n")).alias("avg_payment_value"),
                    ratio_half_up(F.col("inst"), F.col("inst_n"), 1).alias("avg_installments"))
            .orderBy(F.desc("total_orders"), F.asc_nulls_first("payment_type")))


# ---------------------------------------------------------------------------
# Delivery


def delivery_on_time(orders: DataFrame) -> DataFrame:
    """Delivered orders with both dates: on time against the estimate instant."""
    delivered_at = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    days = calendar_days("order_purchase_timestamp", "order_delivered_customer_date")
    return (orders.filter(_delivered() & delivered_at.isNotNull() & estimate.isNotNull())
            .agg(F.count(F.lit(1)).alias("total_delivered"),
                 F.count_if(delivered_at <= estimate).alias("on_time"),
                 F.count_if(delivered_at > estimate).alias("late"),
                 F.sum(days).alias("days_sum"), F.count(days).alias("days_n"))
            .select("total_delivered", "on_time", "late",
                    pct_half_up(F.col("on_time"), F.col("total_delivered")).alias("on_time_pct"),
                    truncated_mean(F.col("days_sum"), F.col("days_n")).alias("avg_delivery_days")))


def delivery_summary(orders: DataFrame) -> DataFrame:
    """Delivered orders with both dates at order grain, unrounded metric rows.

    Every known order has at least one master row and its delivery features
    are order attributes, so collapsing the master per order equals working
    on the orders themselves.
    """
    from marketlens.operators.facts import delivery_features
    df = delivery_features(orders.filter(
        _delivered() & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()))
    row = df.agg(F.count(F.lit(1)).alias("orders"),
                 F.avg("delivery_days").alias("days"),
                 F.sum("is_late_delivery").alias("late")).withColumn(
        "rate", F.try_divide(F.col("late") * F.lit(100.0), F.col("orders")))
    return _metric_rows(row, [
        ("Total delivered orders", "orders"),
        ("Average delivery days", "days"),
        ("Late deliveries", "late"),
        ("Late delivery rate (%)", "rate"),
    ])


def state_delay(orders: DataFrame, customers: DataFrame, n: int = 15) -> DataFrame:
    """States by integer mean calendar-day delay against the estimate, at order grain."""
    delivered_at = F.col("order_delivered_customer_date")
    delay = calendar_days("order_estimated_delivery_date", "order_delivered_customer_date")
    rows = (orders.filter(_delivered() & delivered_at.isNotNull())
            .join(customers.select("customer_id", "customer_state"), "customer_id", "inner"))
    return (rows.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum(delay).alias("d_sum"), F.count(delay).alias("d_n"),
                 F.count_if(delivered_at > F.col("order_estimated_delivery_date")).alias("late_orders"))
            .select("customer_state", "total_orders",
                    truncated_mean(F.col("d_sum"), F.col("d_n")).alias("avg_delay_days"),
                    "late_orders")
            .orderBy(F.desc_nulls_last("avg_delay_days"), "customer_state").limit(n))


def state_delay_by_item(master: DataFrame, n: int = 15) -> DataFrame:
    """States by item-weighted mean floored delay; late rate as a 0..1 fraction."""
    rows = master.filter(_delivered() & F.col("order_delivered_customer_date").isNotNull()
                         & F.col("order_estimated_delivery_date").isNotNull()
                         & F.col("customer_state").isNotNull())
    return (rows.groupBy("customer_state")
            .agg(F.countDistinct("order_id").alias("total_orders"),
                 F.avg("delivery_delay_days").alias("avg_delay_days"),
                 F.avg("is_late_delivery").alias("late_rate"))
            .orderBy(F.desc_nulls_last("avg_delay_days"), "customer_state").limit(n))


def delivery_performance(facts: DataFrame) -> DataFrame:
    """Late versus on-time-or-early orders: counts and mean days, delay and score."""
    status = F.when(F.col("is_late_delivery") == 1, "Late").otherwise("On Time / Early")
    return (facts.groupBy(status.alias("delivery_status"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("delivery_days").alias("dd"), F.count("delivery_days").alias("dn"),
                 F.sum("delivery_delay_days").alias("ld"),
                 F.count("delivery_delay_days").alias("ln"),
                 F.avg("avg_review_score").alias("score"))
            .select("delivery_status", "total_orders",
                    ratio_half_up(F.col("dd"), F.col("dn")).alias("avg_delivery_days"),
                    ratio_half_up(F.col("ld"), F.col("ln")).alias("avg_delay_days"),
                    round2(F.col("score")).alias("avg_review_score"))
            .orderBy("delivery_status"))


def customer_state_analysis(facts: DataFrame) -> DataFrame:
    """Per customer state: orders, persons, revenue, mean order value and score.

    ``facts`` must carry ``customer_state``; orders of unknown accounts
    (NULL state) drop out.
    """
    return (facts.filter(F.col("customer_state").isNotNull())
            .groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.countDistinct("customer_unique_id").alias("total_customers"),
                 F.sum("order_value").alias("revenue"),
                 F.count("order_value").alias("valued"),
                 F.avg("avg_review_score").alias("score"))
            .select("customer_state", "total_orders", "total_customers",
                    money_out(F.col("revenue")).alias("total_revenue"),
                    money_ratio(cents("revenue"), F.col("valued")).alias("avg_order_value"),
                    round2(F.col("score")).alias("avg_review_score"))
            .orderBy(F.desc_nulls_last("total_revenue"), "customer_state"))


# ---------------------------------------------------------------------------
# Reviews


def review_distribution(reviews: DataFrame) -> DataFrame:
    """Review rows per non-null score, by score."""
    return (reviews.filter(F.col("review_score").isNotNull())
            .groupBy("review_score").agg(F.count(F.lit(1)).alias("total_reviews"))
            .orderBy("review_score"))


def review_score_summary(reviews: DataFrame) -> DataFrame:
    """Reviews with an id per non-null score, and their share."""
    counts = (reviews.filter(F.col("review_score").isNotNull())
              .groupBy("review_score").agg(F.count("review_id").alias("total_reviews")))
    return (_one_row_total(counts, "total_reviews")
            .select("review_score", "total_reviews",
                    pct_half_up(F.col("total_reviews"), F.col("grand_total")).alias("percentage"))
            .orderBy("review_score"))


def category_reviews(t: MarketTables, threshold: int = 100) -> DataFrame:
    """Review statistics per category over review-and-item pairs of known orders.

    The pairs are counted, not made: reviews are summed per order and items
    per order and category, and the sums are multiplied.
    """
    orders = t.table("market_orders", ["order_id"])
    reviews = t.table("order_reviews", ["order_id", "review_id", "review_score"])
    items = t.table("order_items", ["order_id", "order_item_id", "product_id"])
    products = t.table("products", ["product_id", "product_category_name"])
    translation = t.table("category_translation")
    item_rows = (items.join(products, "product_id", "inner")
                 .join(broadcast_if_small(translation), "product_category_name", "left")
                 .groupBy("order_id", category_label().alias("category"))
                 .agg(F.count(F.lit(1)).alias("items")))
    score, items_n = F.col("review_score"), F.col("items")
    per_order = (reviews.join(orders, "order_id", "left_semi").groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("rows"), F.count(score).alias("scored"),
                      F.coalesce(F.sum(score), F.lit(0)).alias("scores"),
                      F.count_if(score == 5).alias("five"), F.count_if(score == 1).alias("one")))
    return (per_order.join(item_rows, "order_id", "inner").groupBy("category")
            .agg(F.sum(F.col("rows") * items_n).alias("total_reviews"),
                 F.sum(F.col("scores") * items_n).alias("scores"),
                 F.sum(F.col("scored") * items_n).alias("scored"),
                 F.sum(F.col("five") * items_n).alias("five_star"),
                 F.sum(F.col("one") * items_n).alias("one_star"))
            .filter(F.col("total_reviews") > threshold)
            .select("category", "total_reviews",
                    round2(F.try_divide("scores", "scored")).alias("avg_score"),
                    "five_star", "one_star")
            .orderBy(F.desc_nulls_last("avg_score"), "category"))


def sales_cube(t: MarketTables) -> DataFrame:
    """Delivered sales by month, customer state and category, with every subtotal; a summed-up dimension is NULL.

    Month, state and buyer belong to the order, so rows are summed per order and
    category first. One category of each order leads: where categories are
    summed up, the order is counted there only.
    """
    orders = t.table("market_orders", ["order_id", "customer_id", "order_status", "order_purchase_timestamp"],
                     where=_delivered())
    orders = (orders.filter(F.col("order_purchase_timestamp").isNotNull())
              .select("order_id", "customer_id", month_start("order_purchase_timestamp").alias("order_month")))
    items = t.table("order_items", ["order_id", "order_item_id", "product_id", "price", "freight_value"])
    leads = F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    # Partitioned on order_id alone, items are summed and meet orders and reviews without another shuffle.
    by_category = (items.join(product_categories(t), "product_id", "left")
                   .select("order_id", F.coalesce("category", F.lit("Unknown")).alias("category"),
                           (cents("price") + cents("freight_value")).alias("cents"))
                   .repartition("order_id")
                   .groupBy("order_id", "category").agg(F.count(F.lit(1)).alias("items"), F.sum("cents").alias("cents"))
                   .withColumn("leads", leads)
                   .join(orders, "order_id")
                   .join(review_summary(t.table("order_reviews", ["order_id", "review_score"])), "order_id", "left"))
    lead_score = F.when(F.col("leads"), F.col("avg_review_score"))
    by_buyer = (by_category.drop("order_id")
                .join(t.table("customers", ["customer_id", "customer_unique_id", "customer_state"]), "customer_id", "left")
                .groupBy("customer_unique_id", "order_month",
                         F.coalesce("customer_state", F.lit("Unknown")).alias("customer_state"), "category")
                .agg(F.count(F.lit(1)).alias("orders"), F.count_if("leads").alias("lead_orders"),
                     F.sum("items").alias("items"), F.sum("cents").alias("cents"),
                     F.sum("avg_review_score").alias("scores"), F.count("avg_review_score").alias("scored"),
                     F.sum(lead_score).alias("lead_scores"), F.count(lead_score).alias("lead_scored")))
    sums = ("orders", "lead_orders", "items", "cents", "scores", "scored", "lead_scores", "lead_scored")
    by_category_too = F.col("category").isNotNull()
    return (_cube_with_buyers(by_buyer, ("order_month", "customer_state", "category"), sums)
            .select("order_month", "customer_state", "category",
                    F.when(by_category_too, F.col("orders")).otherwise(F.col("lead_orders")).alias("total_orders"),
                    F.col("buyers").alias("total_customers"), F.col("items").alias("total_items"),
                    (F.coalesce("cents", F.lit(0)) / 100.0).alias("total_revenue"),
                    F.when(by_category_too, F.try_divide("scores", "scored"))
                    .otherwise(F.try_divide("lead_scores", "lead_scored")).alias("avg_review_score")))


def _cube_with_buyers(rows: DataFrame, dims: tuple[str, str, str], sums: tuple[str, ...]) -> DataFrame:
    """Every subtotal of ``sums`` over three non-null dimensions, with the number of distinct ``buyers``.

    ``rows`` holds one row per ``customer_unique_id`` and values of ``dims``. For
    each subtotal, one row of a buyer is marked per combination of its values.
    Marks add up, so buyers are shuffled once and not once per subtotal. A
    subtotal and the next finer one share a sort, which makes three of them; each
    has its own tasks, so that none keeps more than one in memory.
    """
    buyer = "customer_unique_id"
    rows = rows.repartition(buyer)

    def subtotals(order: tuple[str, ...], sizes: tuple[int, ...]) -> DataFrame:
        firsts = {f"first_{n}": F.row_number().over(Window.partitionBy(buyer, *order[:n]).orderBy(*order[n:])) == 1
                  for n in sizes if n < len(order)}
        buyers = {n: F.count(F.when(F.col(f"first_{n}"), F.col(buyer)) if n < len(order) else buyer) for n in sizes}
        kept = reduce(add, [F.col(d).isNotNull().cast("int") for d in dims])
        return (rows.withColumns(firsts).groupingSets([list(order[:n]) for n in sizes], *dims)
                .agg(*[F.sum(c).alias(c) for c in sums], *[count.alias(f"buyers_{n}") for n, count in buyers.items()])
                .select(*dims, *sums, F.coalesce(*[F.when(kept == n, F.col(f"buyers_{n}")) for n in sizes]).alias("buyers")))

    a, b, c = dims
    return (subtotals((c, a, b), (0, 1, 2, 3)).unionByName(subtotals((a, b, c), (1, 2)))
            .unionByName(subtotals((b, c, a), (1, 2))))


def product_categories(t: MarketTables) -> DataFrame:
    """``product_id`` and ``category`` (English name, else the original, else ``Unknown``) of every product."""
    return (t.table("products", ["product_id", "product_category_name"])
            .join(t.table("category_translation"), "product_category_name", "left")
            .select("product_id", category_label().alias("category")))
