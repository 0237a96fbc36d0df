"""Total forecast, chosen models and the risk of late deliveries."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import investigations as I
from marketlens.operators import models as MO
from marketlens.operators import series as S
from marketlens.plans import forecasting as FP
from marketlens.plans import investigations as PV

from helpers import frames


def _series(spark, values):
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "i int, value double").select(
        F.add_months(F.lit("2020-01-01").cast("date"), F.col("i")).alias("period"), "value")


def test_total_forecast_needs_no_keys(spark):
    rows = FP.total_forecast(_series(spark, [100 + 10 * i + 7 * (-1) ** i for i in range(20)])).collect()
    assert {(r.stage, r.model) for r in rows} == {
        ("test", "naive"), ("test", "moving_average"), ("test", "holt"), ("test", "arima"), ("future", "arima")}
    naive = [r for r in rows if r.model == "naive"]
    assert {r.forecast_revenue for r in naive} == {100 + 160 + 7.0}
    mape = 100 * sum(abs(r.actual_revenue - r.forecast_revenue) / r.actual_revenue for r in naive) / 3
    assert all(math.isclose(r.MAPE_percent, mape) for r in naive)


def test_constant_total_has_no_fitted_forecast(spark):
    rows = FP.total_forecast(_series(spark, [5] * 12)).collect()
    assert {r.model for r in rows} == {"naive", "moving_average", "holt"}


def test_best_order_is_no_worse_than_first_order(spark):
    values = [3.0, 4.1, 3.7, 5.0, 4.4, 5.2, 4.9, 6.0, 5.1, 5.9, 5.5, 6.4, 5.8, 6.1, 6.6, 6.0]
    s = _series(spark, values).withColumn("k", F.lit("a")).unionByName(
        _series(spark, [2.0] * 16).withColumn("k", F.lit("flat")))
    best = {r.k: r for r in MO.best_arma(MO.arma_fits(s, ["k"], [(1, 0), (0, 1), (1, 1)]), ["k"]).collect()}
    first = {r.k: r for r in S.ar1_fit(s, ["k"]).collect()}
    assert best["a"].aic <= first["a"].aic + 0.01 and best["a"].status == "ok"
    assert len(best["a"].ar) == best["a"].p and len(best["a"].ma) == best["a"].q
    assert (best["flat"].status, best["flat"].p, best["flat"].n) == ("failed", None, 16)


def test_many_series_use_many_partitions(spark):
    s = spark.range(640).select(F.col("id").alias("k"), F.lit(1.0).alias("value"))
    assert MO.spread(s, ["k"]).rdd.getNumPartitions() == 40


def test_residuals_that_are_equal_have_no_autocorrelation(spark):
    flat = _series(spark, [0.5] * 9).withColumnRenamed("value", "residual")
    assert [(r.lag, r.acf, r.band) for r in S.residual_acf(flat, []).orderBy("lag").collect()] == [
        (k, None, None) for k in range(5)]


def test_risk_beats_the_plain_rate_and_ignores_the_outcome(spark, sf001):
    got = PV.late_delivery_risk(spark, sf001).toPandas()
    assert got.late_probability.between(0, 1).all() and got.order_id.is_unique
    known = got.dropna()
    y, p = known.is_late_delivery.astype(float), known.late_probability

    def loss(p):
        return -(y * p.map(math.log) + (1 - y) * (1 - p).map(math.log)).mean()

    assert loss(p) < 0.9 * loss(p * 0 + y.mean())


def test_risk_without_any_past_order(spark):
    row = spark.sql("SELECT 'o' AS order_id, TIMESTAMP_NTZ'2021-07-02 00:00:00' AS order_purchase_timestamp, "
                    "CAST(NULL AS TIMESTAMP_NTZ) AS order_delivered_customer_date, CAST(NULL AS INT) AS known_late, "
                    + ", ".join(f"0D AS {c}" for c in I.DELAY_FEATURES))
    assert I.late_delivery_risk(row, "2021-07-01").first().late_probability == pytest.approx(0.5)


def _score_drivers(t):
    return {r.factor: r for r in I.review_score_drivers(
        t.table("market_orders"), t.table("order_items"), t.table("order_reviews")).collect()}


def test_review_score_drivers_equal_plain_least_squares(spark):
    rng = random.Random(3)
    start = dt.datetime(2021, 3, 1, 9)
    orders, items, reviews, x, y = [], [], [], [], []
    for i in range(60):
        days, planned, n = rng.randint(1, 30), rng.randint(5, 25), rng.randint(1, 4)
        row = {"order_id": f"o{i}", "order_status": "delivered", "order_purchase_timestamp": str(start),
               "order_delivered_customer_date": str(start + dt.timedelta(days=days, hours=3)),
               "order_estimated_delivery_date": str(start + dt.timedelta(days=planned))}
        prices = [(rng.randint(100, 9000) / 100, rng.choice([None, 5.5, 12.25])) for _ in range(n)]
        scores = [rng.randint(1, 5) for _ in range(rng.randint(1, 2))]
        orders += [row] * rng.randint(1, 2)  # repeated rows count once
        items += [{"order_id": f"o{i}", "order_item_id": k, "price": p, "freight_value": f}
                  for k, (p, f) in enumerate(prices)]
        reviews += [{"order_id": f"o{i}", "review_id": f"r{i}-{k}", "review_score": v} for k, v in enumerate(scores)]
        reviews.append({"order_id": f"o{i}", "review_id": f"r{i}-none"})
        x.append([1, days > planned, days, sum(p for p, _ in prices), sum(f or 0 for _, f in prices), n])
        y.append(np.mean(scores))
    # Without a time, a review or items an order doesn't count.
    orders += [{**orders[0], "order_id": "late", "order_delivered_customer_date": "n/a"},
               {**orders[0], "order_id": "silent"}, {**orders[0], "order_id": "empty"}]
    items += [{"order_id": o, "order_item_id": 1, "price": 3} for o in ("late", "silent")]
    reviews += [{"order_id": o, "review_id": o, "review_score": 1} for o in ("late", "empty")]
    found = _score_drivers(frames(spark, market_orders=orders, order_items=items, order_reviews=reviews))
    x, y = np.array(x, float), np.array(y)
    inverse = np.linalg.inv(x.T @ x)
    slopes = inverse @ x.T @ y
    errors = np.sqrt(np.diag(inverse) * ((y - x @ slopes) ** 2).sum() / (len(y) - 6))
    rows = [found[name] for name in ("constant", *I.SCORE_FACTORS)]
    assert [r.coefficient for r in rows] == pytest.approx(slopes) and {r.total_orders for r in rows} == {60}
    assert [r.std_error for r in rows] == pytest.approx(errors)
    # One item in every order can't be told from the constant, and six orders are too few.
    single = frames(spark, market_orders=orders, order_reviews=reviews,
                    order_items=[i for i in items if i["order_item_id"] == 0])
    few = frames(spark, market_orders=[o for o in orders if o["order_id"] in {f"o{i}" for i in range(6)}],
                 order_items=items, order_reviews=reviews)
    for t, n in ((single, 60), (few, 6), (frames(spark), 0)):
        rows = _score_drivers(t).values()
        assert [(r.coefficient, r.std_error, r.total_orders) for r in rows] == [(None, None, n)] * 6
