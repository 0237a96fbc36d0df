"""Runnable streaming jobs: they stream a dataset folder's order, item and
review tables through to the end of the available input and return the
maintained report. Each dataset folder gets its own state and sink folder
under the shared work folder, so a rerun resumes from its checkpoint.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import job_dir
from marketlens.streaming import sales as ST


def _work(spark: SparkSession, name: str, data_dir: str) -> str:
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return job_dir(spark, f"streams/{name}/{tag}")


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    work = _work(spark, "monthly_sales_by_order", data_dir)
    ST.run_bucketed_sales(spark, data_dir, work, "month")
    return ST.monthly_sales_view(ST.latest_snapshot(spark, work))


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    work = _work(spark, "daily_revenue_by_order", data_dir)
    ST.run_bucketed_sales(spark, data_dir, work, "day", reviews=False)
    return ST.daily_revenue_view(ST.latest_snapshot(spark, work))


def stream_order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    work = _work(spark, "status_counts", data_dir)
    ST.run_status_counts(spark, data_dir, work)
    return ST.status_counts_view(ST.latest_snapshot(spark, work))
