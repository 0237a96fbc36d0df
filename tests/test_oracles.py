"""Spark reports against their DuckDB statements on the sf0.01 tables."""

import os

import duckdb
import pytest

from marketlens.operators.sql import oracle_queries
from marketlens.plans import customers as pc
from marketlens.plans import investigations as pv
from marketlens.plans import quality as pq
from marketlens.plans import reports as pr

from helpers import normalise, sort_key

JOBS = {
    "monthly_sales": pr.monthly_sales,
    "order_status_summary": pr.order_status_summary,
    "build_order_revenue": pr.order_revenue,
    "payment_summary": pr.payment_summary,
    "review_summary": pr.review_summary,
    "monthly_cancellations": pr.monthly_cancellations,
    "monthly_trend": pr.monthly_trend,
    "kpi_overall": pr.kpi_overall,
    "top_categories": pr.top_categories,
    "payment_methods": pr.payment_methods,
    "review_distribution": pr.review_distribution,
    "review_score_summary": pr.review_score_summary,
    "delivery_on_time": pr.delivery_on_time,
    "state_delay": pr.state_delay,
    "repeat_buyers": pc.repeat_buyers,
    "table_row_counts": pq.table_row_counts,
    "duplicate_key_counts": pq.duplicate_key_counts,
    "category_reviews": pr.category_reviews,
    "top_sellers": pr.top_sellers,
    "geolocation_profile": pq.geolocation_profile,
    "cohort_retention": pc.cohort_retention,
    "payment_reconciliation": pv.payment_reconciliation,
    "products_bought_together": pv.products_bought_together,
    "seller_delay_causes": pv.seller_delay_causes,
    "delivery_distance": pv.delivery_distance,
    "delivery_promises": pv.delivery_promises,
    "revenue_change_causes": pv.revenue_change_causes,
    "sales_cube": pr.sales_cube,
    "complaint_words": pv.complaint_words,
}

TABLES = ("market_orders", "order_items", "order_payments", "order_reviews", "customers",
          "products", "sellers", "category_translation", "geolocation")


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_every_oracle_has_a_job():
    assert set(oracle_queries()) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder) if folder != "odd" else os.path.join(
        os.path.dirname(data_root.rstrip("/")), "testdata", "odd") \
        if not os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    got = JOBS[name](spark, path)
    con = _duck(path)
    expected = con.execute(oracle_queries()[name]).fetchall()
    got_rows = normalise(got.collect())
    exp_rows = normalise(expected)
    assert len(got_rows) == len(exp_rows)
    assert sorted(got_rows, key=sort_key) == sorted(exp_rows, key=sort_key)
