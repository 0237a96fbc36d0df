"""Hand-built tables with worked-out answers for the rules that differ between reports."""

import datetime as dt
import re

from pyspark.sql import functions as F

from marketlens.operators import customers as C
from marketlens.operators import facts as M
from marketlens.operators import quality as Q
from marketlens.operators import reports as R
from marketlens.operators import series as S

from helpers import frames


def order(oid, cust="c1", status="delivered", bought="2021-01-10 10:00:00",
          delivered="2021-01-15 10:00:00", estimate="2021-01-20 00:00:00"):
    return {"order_id": oid, "customer_id": cust, "order_status": status,
            "order_purchase_timestamp": bought, "order_delivered_customer_date": delivered,
            "order_estimated_delivery_date": estimate}


def item(oid, n=1, price=10, freight=2, product="p1", seller="s1"):
    return {"order_id": oid, "order_item_id": n, "price": price, "freight_value": freight,
            "product_id": product, "seller_id": seller}


def customer(cid, person, state="AA"):
    return {"customer_id": cid, "customer_unique_id": person, "customer_state": state,
            "customer_city": "x"}


def test_revenue_with_and_without_freight(spark):
    t = frames(spark, market_orders=[order("o1")], order_items=[item("o1")])
    assert R.monthly_trend(t).first()["total_revenue"] == 10.0
    assert R.monthly_sales(t).first()["total_revenue"] == 12.0


def test_accounts_versus_persons(spark):
    t = frames(spark, market_orders=[order("o1", "c1"), order("o2", "c2")],
               order_items=[item("o1"), item("o2")],
               customers=[customer("c1", "p"), customer("c2", "p")])
    assert R.kpi_overall(t).first()["total_customers"] == 2
    kpi = {r["metric"]: r["value"] for r in R.kpi_summary(M.order_facts(t), M.master_table(t)).collect()}
    assert kpi["Total Unique Customers"] == 1


def test_calendar_versus_floored_days(spark):
    t = frames(spark, market_orders=[order("o1", bought="2021-01-10 23:00:00",
                                           delivered="2021-01-11 01:00:00")])
    orders = t.table("market_orders")
    assert R.delivery_on_time(orders).first()["avg_delivery_days"] == 1
    assert M.order_facts(t).first()["delivery_days"] == 0


def test_late_by_instant_versus_full_day(spark):
    early = order("o1", delivered="2021-01-19 18:00:00", estimate="2021-01-20 00:00:00")
    late6h = order("o2", delivered="2021-01-20 06:00:00", estimate="2021-01-20 00:00:00")
    t = frames(spark, market_orders=[early, late6h])
    facts = {r["order_id"]: r for r in M.order_facts(t).collect()}
    assert facts["o1"]["delivery_delay_days"] == -1
    assert facts["o2"]["is_late_delivery"] == 0
    assert R.delivery_on_time(t.table("market_orders")).first()["late"] == 1


def test_delivered_without_date(spark):
    t = frames(spark, market_orders=[order("o1", delivered=None)])
    orders = t.table("market_orders")
    assert R.delivery_on_time(orders).first()["total_delivered"] == 0
    perf = R.delivery_performance(M.order_facts(t)).collect()
    assert [(r["delivery_status"], r["total_orders"]) for r in perf] == [("On Time / Early", 1)]


def test_integer_mean_truncates_toward_zero(spark):
    a = order("o1", "c1", delivered="2021-01-17 10:00:00", estimate="2021-01-20 00:00:00")
    b = order("o2", "c2", delivered="2021-01-16 10:00:00", estimate="2021-01-20 00:00:00")
    t = frames(spark, market_orders=[a, b], customers=[customer("c1", "p1"), customer("c2", "p2")])
    row = R.state_delay(t.table("market_orders"), t.table("customers")).first()
    assert row["avg_delay_days"] == -3


def test_review_fan_out(spark):
    t = frames(spark, market_orders=[order("o1")], order_items=[item("o1")],
               order_reviews=[{"review_id": "r1", "order_id": "o1", "review_score": 4},
                              {"review_id": "r2", "order_id": "o1", "review_score": 5}],
               sellers=[{"seller_id": "s1", "seller_city": "x", "seller_state": "AA"}])
    row = R.top_sellers(t).first()
    assert (row["total_revenue"], row["avg_review_score"]) == (20.0, 4.0)
    assert M.review_summary(t.table("order_reviews")).first()["avg_review_score"] == 4.5


def test_category_threshold_is_strict(spark):
    items = [item(f"o{k}", product="pa") for k in range(100)] + \
            [item(f"q{k}", product="pb") for k in range(101)]
    orders = [order(i["order_id"]) for i in items]
    reviews = [{"review_id": f"r{i['order_id']}", "order_id": i["order_id"], "review_score": 5}
               for i in items]
    t = frames(spark, market_orders=orders, order_items=items, order_reviews=reviews,
               products=[{"product_id": "pa", "product_category_name": "a"},
                         {"product_id": "pb", "product_category_name": "b"}])
    assert [r["category"] for r in R.category_reviews(t).collect()] == ["b"]


def test_category_labels(spark):
    t = frames(spark, market_orders=[order("o1")],
               order_items=[item("o1", 1, product="p1"), item("o1", 2, product="p2")],
               products=[{"product_id": "p1", "product_category_name": "raw"},
                         {"product_id": "p2", "product_category_name": None}])
    assert sorted(r["category"] for r in R.top_categories(t).collect()) == ["Unknown", "raw"]
    assert R.category_performance(M.master_table(t)).count() == 0


def test_duplicate_keys_treat_nulls_as_equal(spark):
    rows = [{"review_id": k, "order_id": f"o{i}", "review_score": 3}
            for i, k in enumerate(["a", "a", None, None, "b"])]
    t = frames(spark, order_reviews=rows)
    counts = {r["key_column"]: r["duplicate_count"] for r in Q.duplicate_key_counts(t).collect()}
    assert counts["reviews.review_id"] == 2
    assert Q.duplicate_rows(t.raw("order_reviews")).count() == 4


def test_null_freight(spark):
    t = frames(spark, market_orders=[order("o1")], order_items=[item("o1", freight=None)])
    rev = M.order_revenue(t.table("market_orders"), t.table("order_items")).first()
    assert rev["order_value"] is None
    assert float(M.master_table(t).first()["order_value"]) == 10.0


def test_order_without_items(spark):
    t = frames(spark, market_orders=[order("o1"), order("o2")], order_items=[item("o1")])
    assert R.kpi_overall(t).first()["total_orders"] == 1
    kpi = {r["metric"]: r["value"] for r in R.kpi_executive(M.master_table(t)).collect()}
    assert kpi["Total delivered orders"] == 2 and kpi["Total items sold"] == 2


def test_equal_frequency_tiles_follow_id(spark):
    metrics = spark.createDataFrame([(f"id{k}", 10, 1, 1.0) for k in range(7)],
                                    "customer_unique_id string, recency_days int, frequency long, "
                                    "monetary_value double")
    scores = C.rfm_scores(metrics.repartition(3))
    got = [r["frequency_score"] for r in scores.orderBy("customer_unique_id").collect()]
    assert got == [1, 1, 2, 2, 3, 4, 5]


def test_mean_price_rounds_half_up(spark):
    t = frames(spark, market_orders=[order("o1")],
               order_items=[item("o1", 1, price="0.12"), item("o1", 2, price="0.13")])
    assert R.monthly_sales(t).first()["avg_item_price"] == 0.13


def test_gap_months(spark):
    t = frames(spark, market_orders=[order("o1", bought="2021-01-05 10:00:00"),
                                     order("o2", bought="2021-03-05 10:00:00")],
               order_items=[item("o1"), item("o2")])
    assert R.monthly_sales(t).count() == 2
    rows = spark.createDataFrame([("k", dt.date(2021, 1, 1), 5.0), ("k", dt.date(2021, 3, 1), 7.0)],
                                 "key string, m date, v double")
    s = S.prepare_series(rows, ["key"], "m", "v", "2021-01-01", "2021-03-01").orderBy("period")
    assert [r["value"] for r in s.collect()] == [5.0, 0.0, 7.0]


def test_failed_series_are_isolated(spark):
    base = dt.date(2020, 1, 1)
    data = [("flat", dt.date(2020 + (k // 12), k % 12 + 1, 1), 3.0) for k in range(12)]
    data += [("short", base, 1.0), ("short", dt.date(2020, 2, 1), 2.0)]
    data += [("good", dt.date(2020 + (k // 12), k % 12 + 1, 1), float(k % 5 + k)) for k in range(12)]
    s = spark.createDataFrame(data, "key string, period date, value double")
    fit = {r["key"]: r["status"] for r in S.ar1_fit(s, ["key"]).collect()}
    assert fit == {"flat": "failed", "short": "failed", "good": "ok"}


def test_accuracy_skips_zero_actuals(spark):
    comp = spark.createDataFrame([("k", "m", 0.0, 10.0), ("k", "m", 100.0, 90.0)],
                                 "key string, model string, actual_revenue double, forecast_revenue double")
    comp = comp.withColumn("forecast_error", F.col("actual_revenue") - F.col("forecast_revenue"))
    row = S.forecast_accuracy(comp, ["key"]).first()
    assert (row["MAE"], row["MAPE_percent"]) == (10.0, 10.0)
    zero = comp.filter(F.col("actual_revenue") == 0)
    assert S.forecast_accuracy(zero, ["key"]).first()["MAPE_percent"] is None


def test_unparseable_time_is_null(spark):
    t = frames(spark, market_orders=[order("o1", bought="not a date")])
    assert t.table("market_orders").first()["order_purchase_timestamp"] is None


def test_geolocation_profile(spark):
    # Made-up prefixes and points: one exact repeat, two spellings of one city,
    # a point far outside the country, and a row whose prefix is missing.
    def geo(prefix, lat, lng, city, state="AA"):
        return {"geolocation_zip_code_prefix": prefix, "geolocation_lat": lat,
                "geolocation_lng": lng, "geolocation_city": city, "geolocation_state": state}

    rows = [geo(1000, -10.0, -40.0, "São Paulo"), geo(1000, -10.0, -40.0, "São Paulo"),
            geo(1000, -12.0, -42.0, "sao  paulo"), geo(1000, 40.0, -40.0, "rio", "BB"),
            geo(None, -5.0, -50.0, "x")]
    t = frames(spark, geolocation=rows)
    got = {r["geolocation_zip_code_prefix"]: r
           for r in Q.geolocation_profile(t.raw("geolocation")).collect()}
    p = got[1000]
    assert (p["rows"], p["repeated_rows"], p["city_spellings"], p["city_names"]) == (4, 1, 3, 2)
    assert (p["top_city"], p["states"], p["out_of_bounds_rows"]) == ("sao paulo", 2, 1)
    assert (p["center_lat"], p["center_lng"]) == (-11.0, -41.0)
    assert got[None]["rows"] == 1 and got[None]["top_city"] == "x"


def test_new_and_returning_buyers(spark):
    # Person p1 buys with two accounts; p2 has an order without a purchase time; account c9 is unknown.
    t = frames(spark, customers=[customer("c1", "p1"), customer("c2", "p1"), customer("c3", "p2")],
               market_orders=[order("o1", "c1", bought="2021-01-31 23:59:59"), order("o2", "c2", bought="2021-03-01 00:00:00"),
                              order("o3", "c3", bought="n/a"), order("o4", "c3", bought="2021-03-05 08:00:00"),
                              order("o5", "c9"), order("o6", "c3", status="canceled", bought="2020-12-01 00:00:00")])
    orders, customers = t.table("market_orders"), t.table("customers")
    assert [tuple(r) for r in C.new_vs_returning(orders, customers).collect()] == [
        (None, 0, 0, 1), ("2021-01", 1, 0, 1), ("2021-03", 1, 1, 2)]
    assert [tuple(r) for r in C.retention_summary(orders, customers).collect()] == [
        ("One-time buyers", 0.0), ("Repeat buyers", 2.0), ("Total unique customers", 2.0), ("Repeat rate (%)", 100.0)]


def test_missing_values_per_column(spark):
    t = frames(spark, order_payments=[{"order_id": "", "payment_sequential": 1, "payment_type": "card",
                                       "payment_installments": 1, "payment_value": v} for v in (1, None, None)],
               geolocation=[{"geolocation_zip_code_prefix": 1, "geolocation_lat": v, "geolocation_lng": 1.0,
                             "geolocation_city": "x", "geolocation_state": "AA"} for v in (float("nan"), 2.0)],
               market_orders=[{**order("o1", bought="2021-02-30 00:00:00"), "order_approved_at": "2021-01-01 00:00:00",
                               "order_delivered_carrier_date": ""}])
    assert [tuple(r) for r in Q.missing_summary(t).collect()] == [
        ("geolocation", "geolocation_lat", 1, 50.0),
        ("market_orders", "order_delivered_carrier_date", 1, 100.0),
        ("market_orders", "order_purchase_timestamp", 1, 100.0),
        ("order_payments", "payment_value", 2, 66.67)]


def test_states_by_revenue(spark):
    t = frames(spark, customers=[customer("c1", "p1", "AA"), customer("c2", "p1", "BB"), customer("c3", "p2", "BB")],
               market_orders=[order("o1", "c1"), order("o2", "c2"), order("o3", "c3"), order("o4", "c9")],
               order_items=[item("o1"), item("o1", 2), item("o2", price=100), item("o4", price=999)],
               order_reviews=[{"order_id": "o2", "review_id": "r1", "review_score": 4},
                              {"order_id": "o3", "review_id": "r2", "review_score": 1}])
    # o3 has no items and so a value of 0; o4 belongs to no known account.
    assert [tuple(r) for r in R.customer_state_analysis(M.order_facts(t)).collect()] == [
        ("BB", 2, 2, 102.0, 51.0, 2.5), ("AA", 1, 1, 24.0, 24.0, None)]


def test_empty_tables_have_no_duplicate_keys(spark):
    assert {r.duplicate_count for r in Q.duplicate_key_counts(frames(spark)).collect()} == {0}


def test_executive_measures(spark):
    t = frames(spark, customers=[customer("c1", "p1"), customer("c2", "p1")],
               market_orders=[order("o1", "c1"), order("o2", "c2"), order("o3", "c2"), order("o4", status="shipped")],
               order_items=[item("o1"), item("o1", 2, product="p2"), item("o2", seller="s2"), item("o4", seller="s3")],
               order_reviews=[{"order_id": "o1", "review_id": "r1", "review_score": 2},
                              {"order_id": "o3", "review_id": "r2", "review_score": 5}])
    # The order without items is one row of value 0.
    assert [r["value"] for r in R.kpi_executive(M.master_table(t)).collect()] == [3, 2, 2, 2, 4, 36, 12, 3.5]
    assert [r["value"] for r in R.kpi_executive(M.master_table(frames(spark))).collect()] == [
        0, 0, 0, 0, 0, None, None, None]


def test_cube_counts_orders_and_buyers_once_per_subtotal(spark):
    """One buyer with accounts in two states, an order of two categories and an account without a customers row."""
    january, february = "2021-01-05 10:00:00", "2021-02-05 10:00:00"
    t = frames(
        spark,
        market_orders=[order("o1", "a1", bought=january), order("o1", "a1", bought=january), order("o2", "a2", bought=january),
                       order("o3", "a1", bought=february), order("o4", "gone", bought=february), order("o5", "b1", bought=february)],
        order_items=[item("o1", 1, product="toy"), item("o1", 1, product="toy"), item("o1", 2, product="toy"),
                     item("o1", 3, product="pen"), item("o2", product="toy"), item("o3", price=None), item("o4", product="toy")],
        order_reviews=[{"order_id": "o1", "review_id": "r1", "review_score": 5},
                       {"order_id": "o1", "review_id": "r2", "review_score": 4},
                       {"order_id": "o2", "review_id": "r3", "review_score": 1}],
        customers=[customer("a1", "A", "SP"), customer("a2", "A", "RJ"), customer("b1", "B", "SP")],
        products=[{"product_id": "toy", "product_category_name": "toys"}, {"product_id": "pen", "product_category_name": "pens"}])
    cube = R.sales_cube(t)
    rows = cube.collect()
    got = {(r.order_month and r.order_month.month, r.customer_state, r.category): tuple(r)[3:] for r in rows}
    assert len(got) == len(rows) == 27
    assert got[None, None, None] == (4, 1, 6, 60.0, 2.75)
    assert got[1, None, None] == (2, 1, 4, 48.0, 2.75)
    assert got[2, None, None] == (2, 1, 2, 12.0, None)
    assert got[None, "SP", None] == (2, 1, 4, 36.0, 4.5)
    assert got[None, "Unknown", None] == got[2, "Unknown", "toys"] == (1, 0, 1, 12.0, None)
    assert got[None, None, "toys"] == (3, 1, 4, 48.0, 2.75)
    assert got[1, None, "toys"] == (2, 1, 3, 36.0, 2.75)
    assert got[None, "SP", "pens"] == got[1, "SP", "pens"] == (1, 1, 1, 12.0, 4.5)
    assert got[2, "SP", "Unknown"] == (1, 1, 1, 0.0, None)
    # Buyers aren't copied for each subtotal before they are shuffled.
    plan = cube._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\([^)]*spark_grouping_id[^)]*customer_unique_id", plan)
    assert R.sales_cube(frames(spark)).count() == 0
