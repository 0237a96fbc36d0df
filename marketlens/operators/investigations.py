"""Questions that follow from the reports: why deliveries are late, which
orders and payments disagree, what sells together and what buyers complain about.

Inputs are the typed, deduplicated tables. Everything is joined and counted
as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketlens.functions.expressions import DELIVERED, calendar_days, cents, floor_days, month_start
from marketlens.operators.facts import delivery_features, item_totals, review_summary

EARTH_RADIUS_KM = 6371.0
#: Points outside this box, drawn a little wider than the country, don't count towards a prefix's centre.
CENTER_BOX = {"lat_min": -34.0, "lat_max": 6.0, "lng_min": -74.0, "lng_max": -34.0}
#: A letter with the letters and combining marks that follow it.
REVIEW_WORD = r"\p{L}[\p{L}\p{M}]*"
#: What may lower or raise an order's review score.
SCORE_FACTORS = ("is_late_delivery", "delivery_days", "product_revenue", "freight_revenue", "total_items")


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments don't match their items, with the difference and its kind.

    Every order id in any of the tables is checked, whatever its status. The
    three tables are stacked and summed per order, so they need no outer joins.
    Missing amounts count as 0; a side without rows is NULL in the output.
    """
    zero = F.lit(0).cast("decimal(12,2)")
    none = F.lit(None)
    stacked = (orders.select("order_id", "order_status", F.lit(1).alias("known"),
                             none.cast("decimal(13,2)").alias("item"), none.cast("decimal(12,2)").alias("paid"))
               .unionByName(items.select(
                   "order_id", none.cast("string").alias("order_status"), none.cast("int").alias("known"),
                   (F.coalesce("price", zero) + F.coalesce("freight_value", zero)).alias("item"),
                   none.cast("decimal(12,2)").alias("paid")))
               .unionByName(payments.select(
                   "order_id", none.cast("string").alias("order_status"), none.cast("int").alias("known"),
                   none.cast("decimal(13,2)").alias("item"), F.coalesce("payment_value", zero).alias("paid"))))
    totals = stacked.groupBy("order_id").agg(
        F.max("order_status").alias("order_status"), F.max("known").alias("known"),
        F.sum("item").alias("item_value"), F.sum("paid").alias("paid_value"))
    difference = F.coalesce("paid_value", F.lit(0)) - F.coalesce("item_value", F.lit(0))
    finding = (F.when(F.col("known").isNull(), "unknown_order")
               .when(F.col("item_value").isNull(), "no_items")
               .when(F.col("paid_value").isNull(), "no_payment")
               .when(difference < 0, "underpaid")
               .when(difference > 0, "overpaid"))
    return (totals.select("order_id", "order_status", F.col("item_value").cast("double"),
                          F.col("paid_value").cast("double"), difference.cast("double").alias("difference"),
                          finding.alias("finding"))
            .filter(F.col("finding").isNotNull()))


def products_bought_together(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of products that share delivered orders, and their lift over chance.

    A product counts once per order. Lift above 1 means that the pair occurs
    more often than two products of their frequency would by chance. The pairs
    come from a join of each order's products with themselves, which Spark can
    split where one order is very large.
    """
    delivered = orders.filter(F.col("order_status") == DELIVERED).select("order_id")
    baskets = (items.select("order_id", "product_id").join(delivered, "order_id", "left_semi")
               .distinct())
    products = baskets.filter(F.col("product_id").isNotNull())
    sizes = products.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.agg(F.countDistinct("order_id").alias("_all"))
    left = products.withColumnRenamed("product_id", "product_a")
    right = products.withColumnRenamed("product_id", "product_b")
    pairs = (left.join(right, "order_id").filter(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("product_id").alias(f"product_{side}"),
                                        F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return (pairs.crossJoin(F.broadcast(total))
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * F.col("_all") / expected).alias("lift")))


def seller_delay_causes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: late deliveries after a late dispatch, and those that arose in transit.

    An order counts once per seller. Its dispatch is late when the carrier got
    it after the seller's latest shipping limit, and unknown when either time
    is missing; late orders with an unknown dispatch count in ``late_orders`` only.
    """
    shipped = (items.filter(F.col("seller_id").isNotNull()).groupBy("order_id", "seller_id")
               .agg(F.max("shipping_limit_date").alias("limit")))
    delivered = delivery_features(orders.filter(F.col("order_status") == DELIVERED))
    late = F.col("is_late_delivery") == 1
    late_dispatch = F.col("order_delivered_carrier_date") > F.col("limit")
    return (shipped.join(delivered, "order_id").groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.count_if(late_dispatch).alias("late_dispatches"),
                 F.count_if(late).alias("late_orders"),
                 F.count_if(late & late_dispatch).alias("late_after_late_dispatch"),
                 F.count_if(late & ~late_dispatch).alias("late_in_transit")))


def prefix_centers(geolocation: DataFrame, bounds: Mapping[str, float] = CENTER_BOX) -> DataFrame:
    """``prefix, lat, lng``: mean of a postal prefix's distinct points inside the country."""
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    inside = (lat.between(bounds["lat_min"], bounds["lat_max"])
              & lng.between(bounds["lng_min"], bounds["lng_max"]))
    return (geolocation.filter(inside)
            .select(F.col("geolocation_zip_code_prefix").alias("prefix"), lat.alias("lat"), lng.alias("lng"))
            .distinct().groupBy("prefix").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng")))


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine distance between two points given in degrees."""
    half_lat, half_lng = F.radians(lat2 - lat1) / 2, F.radians(lng2 - lng1) / 2
    a = (F.pow(F.sin(half_lat), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_lng), 2))
    # Rounding may carry ``a`` just above 1 for opposite points.
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.when(a > 1, 1.0).otherwise(a)))


def delivery_distance(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame,
                      geolocation: DataFrame) -> DataFrame:
    """Distance between customer and seller of delivered orders, beside delay and late flag.

    One row per order and seller. The distance is NULL where an account, a
    seller or the centre of a postal prefix is unknown.
    """
    centers = prefix_centers(geolocation)

    def located(df: DataFrame, key: str, prefix: str, side: str) -> DataFrame:
        points = centers.select(F.col("prefix").alias(prefix), F.col("lat").alias(f"lat_{side}"),
                                F.col("lng").alias(f"lng_{side}"))
        return df.select(key, prefix).join(points, prefix, "left").drop(prefix)

    delivered = delivery_features(orders.filter(F.col("order_status") == DELIVERED))
    rows = (delivered.join(items.filter(F.col("seller_id").isNotNull()).select("order_id", "seller_id")
                           .distinct(), "order_id")
            .join(located(customers, "customer_id", "customer_zip_code_prefix", "c"), "customer_id", "left")
            .join(located(sellers, "seller_id", "seller_zip_code_prefix", "s"), "seller_id", "left"))
    distance = great_circle_km(*[F.col(c) for c in ("lat_c", "lng_c", "lat_s", "lng_s")])
    return rows.select("order_id", "seller_id", distance.alias("distance_km"), "delivery_days",
                       "delivery_delay_days", "is_late_delivery")


def complaint_words(reviews: DataFrame) -> DataFrame:
    """Words of review texts with their scores and how strongly they mark one-star reviews.

    A word counts once per review, in lower case. ``one_star_lift`` compares
    the share of one-star reviews among those that hold the word with the
    share among all reviews that have a score and a text.
    """
    text = (F.col("review_comment_title"), F.col("review_comment_message"))
    counted = reviews.filter(F.col("review_score").isNotNull() & (text[0].isNotNull() | text[1].isNotNull()))
    found = [F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(REVIEW_WORD), F.lit(0)) for c in text]
    words = F.array_distinct(F.transform(F.concat(*found), F.lower))
    score = F.col("review_score")
    overall = counted.agg(F.try_divide(F.count_if(score == 1), F.count(F.lit(1))).alias("_share"))
    per_word = (counted.select(score, F.explode(words).alias("word")).groupBy("word")
                .agg(F.count(F.lit(1)).alias("total_reviews"), F.avg(score).alias("avg_score"),
                     F.count_if(score == 1).alias("one_star"), F.count_if(score == 5).alias("five_star")))
    return (per_word.crossJoin(F.broadcast(overall))
            .select("word", "total_reviews", "avg_score", "one_star", "five_star",
                    F.try_divide(F.col("one_star") / F.col("total_reviews"), F.col("_share"))
                    .alias("one_star_lift")))


def delay_features(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """What is known of an order when it is bought, as numbers without NULLs, and its outcome.

    ``promised_days`` runs from purchase to the estimated delivery. Items add
    their number, value and whether a seller ships from another state.
    ``known_late`` is 1 or 0 for delivered orders with both times, else NULL.
    """
    per_order = (items.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
                 .groupBy("order_id").agg(
                     F.count(F.lit(1)).alias("n_items"), F.sum("price").cast("double").alias("price"),
                     F.sum("freight_value").cast("double").alias("freight"),
                     F.min("seller_state").alias("_from"), F.max("seller_state").alias("_to")))
    state = F.col("customer_state")
    purchase, promised = F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date")
    days = F.timestamp_diff("HOUR", purchase, promised) / F.lit(24.0)
    late = floor_days("order_estimated_delivery_date", "order_delivered_customer_date") > 0
    known = (F.col("order_status") == DELIVERED) & late.isNotNull()
    return (orders.join(per_order, "order_id", "left")
            .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
            .select("order_id", purchase, "order_delivered_customer_date",
                    F.when(known, late.cast("int")).alias("known_late"),
                    F.when(days.isNull(), 1.0).otherwise(0.0).alias("no_promise"),
                    F.when(days.isNull(), 0.0).otherwise(F.greatest(F.least(days, F.lit(120.0)), F.lit(0.0)))
                    .alias("promised_days"),
                    F.coalesce(F.log1p(F.greatest("price", F.lit(0.0))), F.lit(0.0)).alias("log_price"),
                    F.coalesce(F.log1p(F.greatest("freight", F.lit(0.0))), F.lit(0.0)).alias("log_freight"),
                    F.coalesce("n_items", F.lit(0)).cast("double").alias("n_items"),
                    F.coalesce(((F.col("_from") != state) | (F.col("_to") != state)).cast("double"), F.lit(0.0))
                    .alias("other_state"))
            .withColumn("promised_squared", F.pow("promised_days", F.lit(2)) / 100))


DELAY_FEATURES = ("no_promise", "promised_days", "promised_squared", "log_price", "log_freight", "n_items",
                  "other_state")


def late_delivery_risk(features: DataFrame, since: str) -> DataFrame:
    """Chance of a late delivery of every order bought from ``since`` on, by logistic regression.

    It learns only from orders that were bought and delivered before that
    day. Where those don't hold both outcomes there is nothing to learn from,
    and every order gets their late rate, with one late and one timely order added.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    start = F.lit(since).cast("timestamp_ntz")
    purchase = F.col("order_purchase_timestamp")
    past = features.filter((purchase < start) & (F.col("order_delivered_customer_date") < start)
                           & F.col("known_late").isNotNull())
    vectors = VectorAssembler(inputCols=list(DELAY_FEATURES), outputCol="features")
    train = vectors.transform(past).select("features", F.col("known_late").cast("double").alias("label")).checkpoint()
    late, n = train.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count(F.lit(1))).first()
    new = features.filter(purchase >= start)
    if 0 < late < n:
        model = LogisticRegression(regParam=1e-4, maxIter=50).fit(train)
        # As an expression the plan holds numbers only, and no model object travels to the tasks.
        score = sum((F.col(c) * float(w) for c, w in zip(DELAY_FEATURES, model.coefficients)), F.lit(float(model.intercept)))
        scored = new.withColumn("late_probability", 1 / (1 + F.exp(-score)))
    else:
        scored = new.withColumn("late_probability", F.lit((late + 1) / (n + 2)))
    return scored.select("order_id", "late_probability", F.col("known_late").alias("is_late_delivery"))


def delivery_promises(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame,
                      since: str, percent: int = 95) -> DataFrame:
    """Per route between two states: the days within which ``percent`` % of past orders arrived, tested on later ones.

    Orders bought before the day ``since`` are the past. An order counts once for
    each state that its sellers are in. Orders are first counted per route and
    number of days, so the windows only see that histogram, however busy a route is.
    """
    route = ["seller_state", "customer_state"]
    states = (items.join(sellers.filter(F.col("seller_state").isNotNull()), "seller_id")
              .select("order_id", "seller_state").distinct())
    bought, arrived, promised = (F.col(f"order_{c}") for c in (
        "purchase_timestamp", "delivered_customer_date", "estimated_delivery_date"))
    past = bought < F.lit(since).cast("timestamp_ntz")
    shipped = (orders.filter((F.col("order_status") == DELIVERED) & bought.isNotNull() & arrived.isNotNull()
                             & promised.isNotNull())
               .join(customers.filter(F.col("customer_state").isNotNull()), "customer_id"))
    by_days = (shipped.join(states, "order_id").groupBy(*route, calendar_days(bought, arrived).alias("days"))
               .agg(F.count_if(past).alias("past"), F.count_if(~past).alias("test"),
                    F.count_if(~past & (F.to_date(arrived) <= F.to_date(promised))).alias("in_time"),
                    F.sum(F.when(~past, calendar_days(bought, promised))).alias("promised_days")))
    whole = Window.partitionBy(*route)
    so_far = whole.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    enough = ((F.col("past_orders") > 0)
              & (F.sum("past").over(so_far) * 100 >= F.col("past_orders") * percent))
    tested = (by_days.withColumn("past_orders", F.sum("past").over(whole))
              .withColumn("enough", enough)
              .withColumn("promise_days", F.min(F.when(F.col("enough"), F.col("days"))).over(whole)))
    test, hundred = F.sum("test"), F.lit(100.0)
    kept = F.sum(F.when(F.col("days") <= F.col("promise_days"), F.col("test")).otherwise(0))
    return tested.groupBy(*route).agg(
        F.sum("past").alias("past_orders"), F.min("promise_days").alias("promise_days"), test.alias("test_orders"),
        F.when(F.min("promise_days").isNotNull(), F.try_divide(hundred * kept, test)).alias("promise_kept_pct"),
        F.try_divide(hundred * F.sum("in_time"), test).alias("estimate_kept_pct"),
        F.try_divide(F.sum("promised_days").cast("double"), test).alias("avg_estimated_days"))


def revenue_change_causes(orders: DataFrame, items: DataFrame, categories: DataFrame,
                          first_month: str, last_month: str) -> DataFrame:
    """Each category's change in monthly revenue, split into volume, price and mix.

    Volume is the change in units at the category's earlier mean price; price is
    what products sold in both months gained per unit; mix is the rest. Without
    sales in the month before, all of the change is volume. ``categories`` has
    ``product_id`` and ``category``; items of other products are ``Unknown``.
    Every product's month is counted once as itself and once as the month before
    the next, so two groupings do and neither a window nor a self-join is needed.
    """
    sold = (orders.filter((F.col("order_status") == DELIVERED) & F.col("order_purchase_timestamp").isNotNull())
            .select("order_id", month_start("order_purchase_timestamp").alias("order_month")))
    monthly = (items.filter(F.col("price").isNotNull()).join(sold, "order_id").groupBy("product_id", "order_month")
               .agg(F.count(F.lit(1)).alias("units"), F.sum(cents("price")).alias("cents")))
    none = F.lit(0).cast("bigint")
    now = monthly.select("product_id", "order_month", "units", "cents", none.alias("units0"), none.alias("cents0"))
    before = monthly.select("product_id", F.add_months("order_month", 1).alias("order_month"), none.alias("units"),
                            none.alias("cents"), F.col("units").alias("units0"), F.col("cents").alias("cents0"))
    sums = [F.sum(c).alias(c) for c in ("units", "cents", "units0", "cents0")]
    products = (now.unionByName(before)
                .filter(F.col("order_month").between(F.lit(first_month).cast("date"), F.lit(last_month).cast("date")))
                .groupBy("product_id", "order_month").agg(*sums))
    dearer = F.when((F.col("units") > 0) & (F.col("units0") > 0),
                    F.col("cents") - F.col("units") * F.col("cents0") / F.col("units0")).otherwise(0.0)
    change = (F.col("cents") - F.col("cents0")).cast("double")
    new = F.col("units0") == 0
    volume = F.when(new, change).otherwise(
        (F.col("units") - F.col("units0")) * F.try_divide(F.col("cents0").cast("double"), F.col("units0")))
    per_category = (products.join(categories, "product_id", "left")
                    .groupBy(F.coalesce("category", F.lit("Unknown")).alias("category"), "order_month")
                    .agg(*sums, F.sum(dearer).alias("price"))
                    .withColumn("volume", volume))

    def amount(c: Column) -> Column:
        return F.round(c / 100.0, 6) + F.lit(0.0)  # no negative zero

    return per_category.select(
        "category", "order_month", F.col("units").alias("total_items"), (F.col("cents") / 100.0).alias("total_revenue"),
        (change / 100.0).alias("revenue_change"), amount(F.col("volume")).alias("volume_effect"),
        amount(F.when(new, 0.0).otherwise(F.col("price"))).alias("price_effect"),
        amount(F.when(new, 0.0).otherwise(change - F.col("volume") - F.col("price"))).alias("mix_effect"))


def _least_squares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Coefficients and standard errors from the moments of all orders."""
    for moments in batches:
        for row in moments.itertuples(index=False):
            k, n = len(SCORE_FACTORS), row.n
            coefficient = error = [None] * (k + 1)
            if n > k + 1:
                mean, both = np.array(row.means, float), np.array(row.covariances, float).reshape(k + 1, k + 1)
                spread = np.sqrt(np.diag(both)[:k])
                scale = np.where(spread > 0, spread, 1.0)
                correlation = both[:k, :k] / np.outer(scale, scale)
                if spread.min() > 0 and np.linalg.eigvalsh(correlation)[0] > 1e-9:
                    inverse = np.linalg.inv(correlation) / np.outer(scale, scale)
                    slopes = inverse @ both[:k, k]
                    rest = max(0.0, both[k, k] - slopes @ both[:k, k]) / (n - k - 1)
                    coefficient = [mean[k] - slopes @ mean[:k], *slopes]
                    error = [np.sqrt(rest * (1 + mean[:k] @ inverse @ mean[:k])), *np.sqrt(rest * np.diag(inverse))]
            yield pd.DataFrame({"factor": ["constant", *SCORE_FACTORS], "coefficient": pd.Series(coefficient, dtype=float),
                                "std_error": pd.Series(error, dtype=float), "total_orders": n})


def review_score_drivers(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """How much each factor changes an order's review score while the others are held equal.

    Ordinary least squares over delivered orders. Spark sums up means and
    covariances in one pass; what is left to solve has six unknowns, whatever
    the number of orders. Dependent factors or too few orders give NULLs.
    """
    times = ("order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")
    delivered = delivery_features(orders.filter(F.col("order_status") == DELIVERED).dropna(subset=list(times)))
    rows = (delivered.join(item_totals(items), "order_id")
            .join(review_summary(reviews).filter(F.col("avg_review_score").isNotNull()), "order_id"))
    names = [*SCORE_FACTORS, "avg_review_score"]
    rows = rows.select([F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in names])
    pairs = {(a, b): F.covar_pop(a, b) for i, a in enumerate(names) for b in names[i:]}
    moments = rows.agg(F.count(F.lit(1)).alias("n"), F.array(*[F.avg(c) for c in names]).alias("means"),
                       F.array(*[pairs.get((a, b), pairs.get((b, a))) for a in names for b in names])
                       .alias("covariances"))
    return moments.mapInPandas(_least_squares,
                               "factor string, coefficient double, std_error double, total_orders bigint")
