"""Customer analytics: repeat buying, retention by month, RFM scoring and
segments, and approximate distinct buyers and delivery-time quantiles.

A person is a ``customer_unique_id``; one person may hold many checkout
accounts (``customer_id``). Orders are first reduced to (person, order) or
(person, month) pairs, so a very active person never fills one task with raw
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import (
    DELIVERED, floor_days, money_out, money_ratio, cents, month_start, pct_half_up,
    ratio_half_up,
)
from marketlens.functions.ranking import SortSpec, exact_ntile
from marketlens.operators.facts import item_totals

SEGMENT_ORDER = ("Best Customers", "Loyal Customers", "At Risk", "New Customers", "Others")


def _person_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders of known accounts with their person."""
    return orders.join(customers.select("customer_id", "customer_unique_id"), "customer_id",
                       "inner")


def _buyer_counts(person_orders: DataFrame) -> DataFrame:
    per_person = person_orders.groupBy("customer_unique_id").agg(
        F.countDistinct("order_id").alias("n"))
    return per_person.agg(
        F.count_if(F.col("n") == 1).alias("one_time_buyers"),
        F.count_if(F.col("n") > 1).alias("repeat_buyers"),
        F.count(F.lit(1)).alias("total_unique_customers"),
    ).withColumn("repeat_rate_pct",
                 pct_half_up(F.col("repeat_buyers"), F.col("total_unique_customers")))


def repeat_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One-time versus repeat buyers among persons, over orders of every status."""
    return _buyer_counts(_person_orders(orders, customers))


def retention_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The same four measures over delivered orders, as metric and value rows."""
    row = _buyer_counts(_person_orders(orders.filter(F.col("order_status") == DELIVERED),
                                       customers))
    labels = [("One-time buyers", "one_time_buyers"), ("Repeat buyers", "repeat_buyers"),
              ("Total unique customers", "total_unique_customers"),
              ("Repeat rate (%)", "repeat_rate_pct")]
    cols = [F.struct(F.lit(i).alias("pos"), F.lit(lbl).alias("metric"),
                     F.col(c).cast("double").alias("value")) for i, (lbl, c) in enumerate(labels)]
    return (row.select(F.explode(F.array(*cols)).alias("m"))
            .select("m.pos", "m.metric", "m.value").orderBy("pos").drop("pos"))


def new_vs_returning(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per ``yyyy-MM``: persons buying for the first time versus returning persons.

    Orders without a purchase time form one row with a NULL month where
    nobody is new or returning.
    """
    pairs = (_person_orders(orders.filter(F.col("order_status") == DELIVERED), customers)
             .select("customer_unique_id",
                     F.date_format("order_purchase_timestamp", "yyyy-MM").alias("order_month"))
             .distinct())
    # After the distinct a person has at most one row per month, so this window is small.
    first = F.min("order_month").over(Window.partitionBy("customer_unique_id"))
    return (pairs.withColumn("first_month", first)
            .groupBy("order_month")
            .agg(F.count_if(F.col("first_month") == F.col("order_month")).alias("new_customers"),
                 F.count_if(F.col("first_month") < F.col("order_month")).alias("returning_customers"),
                 F.count(F.lit(1)).alias("total_customers"))
            .orderBy(F.asc_nulls_first("order_month")))


def cohort_retention(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Buying of each month's first-time buyers in that month and every later one.

    Over delivered, dated orders of known accounts. A cohort has a row for
    every month up to the last one with any such order, also where none of
    its persons bought.
    """
    dated = orders.filter((F.col("order_status") == DELIVERED)
                          & F.col("order_purchase_timestamp").isNotNull())
    per_order = (dated.join(item_totals(items).select("order_id", "order_value"), "order_id", "left")
                 .select("customer_id", "order_value",
                         month_start("order_purchase_timestamp").alias("month")))
    active = (_person_orders(per_order, customers).groupBy("customer_unique_id", "month")
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_value").alias("revenue")))
    # A person has one row per month here, so this window is small.
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    found = (active.withColumn("cohort_month", first)
             .groupBy("cohort_month", since.alias("months_since"))
             .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("total_orders"),
                  F.sum("revenue").alias("revenue")))
    # From here on there are only months by months. A cohort is whole in its first month.
    last = F.max(F.add_months("cohort_month", F.col("months_since"))).over(Window.partitionBy())
    grid = (found.withColumn("_last", last).filter(F.col("months_since") == 0)
            .select("cohort_month", F.col("active_customers").alias("cohort_size"),
                    F.explode(F.sequence(F.lit(0), F.months_between("_last", "cohort_month").cast("int")))
                    .alias("months_since")))
    active_n = F.coalesce("active_customers", F.lit(0))
    return (grid.join(found, ["cohort_month", "months_since"], "left")
            .select("cohort_month", "months_since", "cohort_size", active_n.alias("active_customers"),
                    pct_half_up(active_n, F.col("cohort_size")).alias("retention_pct"),
                    F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
                    F.coalesce(money_out(F.col("revenue")), F.lit(0.0)).alias("total_revenue"))
            .orderBy("cohort_month", "months_since"))


def rfm_metrics(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per person.

    Over delivered orders with items and a known person. Recency runs to the
    last delivered purchase date of all orders, with or without items.
    """
    delivered_orders = orders.filter(F.col("order_status") == DELIVERED)
    last_day = delivered_orders.agg(
        F.max(F.to_date("order_purchase_timestamp")).alias("_ref"))
    per_order = (delivered_orders.select("order_id", "customer_id", "order_purchase_timestamp")
                 .join(item_totals(items).select("order_id", "order_value"), "order_id", "inner"))
    per_person = (_person_orders(per_order, customers)
                  .groupBy("customer_unique_id")
                  .agg(F.max(F.to_date("order_purchase_timestamp")).alias("_last"),
                       F.count(F.lit(1)).alias("frequency"),
                       F.sum("order_value").alias("monetary_value")))
    return (per_person.crossJoin(F.broadcast(last_day))
            .select("customer_unique_id",
                    F.datediff("_ref", "_last").cast("int").alias("recency_days"),
                    "frequency",
                    F.round("monetary_value", 2).alias("monetary_value")))


def rfm_scores(metrics: DataFrame, tiles: int = 5) -> DataFrame:
    """Equal-count tiles 1..tiles (5 best): recency descending, the others ascending.

    Ties are decided by ``customer_unique_id``; NULL metrics rank lowest.
    All persons are ranked together, exactly. ``metrics`` is read once per
    score and once for the result, so callers pass a stored or checkpointed frame.
    """
    return exact_ntile(metrics, {
        "recency_score": [SortSpec("recency_days", descending=True)],
        "frequency_score": [SortSpec("frequency")],
        "monetary_score": [SortSpec("monetary_value")]}, "customer_unique_id", tiles)


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Total score R+F+M and the first matching named segment, in no special order."""
    r, f, m = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    segment = (F.when((r >= 4) & (f >= 4) & (m >= 4), "Best Customers")
               .when((r >= 4) & (f >= 3), "Loyal Customers")
               .when((r <= 2) & (f >= 3), "At Risk")
               .when((r >= 4) & (f <= 2), "New Customers")
               .otherwise("Others"))
    return scores.withColumns({"rfm_total_score": (r + f + m).cast("int"),
                               "customer_segment": segment})


def rfm_segment_counts(segments: DataFrame) -> DataFrame:
    """Persons and share per segment, largest first."""
    counts = segments.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("total_customers"))
    total = counts.agg(F.sum("total_customers").alias("_all"))
    return (counts.crossJoin(F.broadcast(total))
            .select("customer_segment", "total_customers",
                    pct_half_up(F.col("total_customers"), F.col("_all")).alias("percentage"))
            .orderBy(F.desc("total_customers"), "customer_segment"))


def rfm_segment_summary(segments: DataFrame) -> DataFrame:
    """Profile per segment: size, mean recency and frequency, value, mean total score."""
    return (segments.groupBy("customer_segment")
            .agg(F.countDistinct("customer_unique_id").alias("total_customers"),
                 F.sum("recency_days").alias("r"), F.count("recency_days").alias("rn"),
                 F.sum("frequency").alias("f"), F.count("frequency").alias("fn"),
                 F.sum("monetary_value").alias("mv"), F.count("monetary_value").alias("mn"),
                 F.sum("rfm_total_score").alias("s"), F.count("rfm_total_score").alias("sn"))
            .select("customer_segment", "total_customers",
                    ratio_half_up(F.col("r"), F.col("rn")).alias("avg_recency_days"),
                    ratio_half_up(F.col("f"), F.col("fn")).alias("avg_frequency"),
                    money_out(F.col("mv")).alias("total_monetary_value"),
                    money_ratio(cents("mv"), F.col("mn")).alias("avg_monetary_value"),
                    ratio_half_up(F.col("s"), F.col("sn")).alias("avg_rfm_score"))
            .orderBy(F.desc("total_customers"), "customer_segment"))


def approx_monthly_buyers(orders: DataFrame, customers: DataFrame,
                          rsd: float = 0.01) -> DataFrame:
    """Approximate distinct persons (HyperLogLog++) and exact orders per month."""
    rows = _person_orders(orders.filter((F.col("order_status") == DELIVERED)
                                        & F.col("order_purchase_timestamp").isNotNull()),
                          customers)
    return (rows.groupBy(month_start("order_purchase_timestamp").alias("order_month"))
            .agg(F.approx_count_distinct("customer_unique_id", rsd).alias("buyers"),
                 F.count(F.lit(1)).alias("orders"))
            .orderBy("order_month"))


def approx_delivery_days_quantiles(orders: DataFrame, customers: DataFrame,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of floored delivery days per customer state.

    ``percentile_approx`` keeps a fixed-size sketch per state, so a state
    holding most orders costs no more memory than a small one; the rank error
    is at most n/accuracy.
    """
    d = floor_days("order_purchase_timestamp", "order_delivered_customer_date")
    rows = (orders.filter((F.col("order_status") == DELIVERED)
                          & F.col("order_purchase_timestamp").isNotNull()
                          & F.col("order_delivered_customer_date").isNotNull())
            .join(customers.select("customer_id", "customer_state"), "customer_id", "inner")
            .filter(F.col("customer_state").isNotNull())
            .withColumn("d", d))
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("customer_state", "orders",
                    F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"),
                    F.col("q")[2].cast("bigint").alias("p99"))
            .orderBy("customer_state"))
