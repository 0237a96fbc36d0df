"""Runnable data-quality, loading and audit jobs over a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.expressions import bad_time, parse_time
from marketlens.operators import facts as M
from marketlens.operators import quality as Q
from marketlens.session import dataset_dir, run_dir
from marketlens.sources.tables import SCHEMAS, TABLE_NAMES, TIME_COLUMNS, MarketTables


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.table_row_counts(MarketTables(spark, data_dir))


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.table_overview(MarketTables(spark, data_dir))


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.missing_summary(MarketTables(spark, data_dir))


def duplicate_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_key_counts(MarketTables(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_rows(MarketTables(spark, data_dir).raw("order_reviews"))


def join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MarketTables(spark, data_dir)
    return Q.join_audit(M.master_table(t), t.raw("order_items").distinct())


def load_typed_tables(t: MarketTables, out_dir: str) -> DataFrame:
    """Write each raw table once, typed and without exact repeats, and report the counts.

    Row counts and unparseable time texts are gathered by observations on
    the write itself, so each table is read once. Writes overwrite, so a
    rerun after a failure ends in the same tables.
    """
    spark = t.spark
    stats = []
    for name in TABLE_NAMES:
        raw = t.raw(name)
        read_obs, write_obs = Observation(f"read_{name}"), Observation(f"write_{name}")
        times = TIME_COLUMNS.get(name, ())
        bad = sum((bad_time(c).cast("bigint") for c in times), F.lit(0).cast("bigint"))
        rows = raw.observe(read_obs, F.count(F.lit(1)).alias("n")).distinct()
        rows = rows.observe(write_obs, F.count(F.lit(1)).alias("n"), F.sum(bad).alias("bad"))
        typed = rows.select([parse_time(c).alias(c) if c in times else F.col(c)
                             for c in SCHEMAS[name].fieldNames()])
        typed.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        w = write_obs.get
        stats.append((name, int(read_obs.get["n"]), int(w["n"]), int(w["bad"] or 0)))
    return spark.createDataFrame(stats, "table_name string, rows_read bigint, rows_written bigint, "
                                        "bad_times bigint")


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_typed_tables(MarketTables(spark, data_dir), dataset_dir(spark, "typed_tables", data_dir))


def quarantine_orders(t: MarketTables, out_dir: str) -> DataFrame:
    """Split distinct order rows into a clean table and a quarantine table with reasons.

    The checked rows are written once as a staging table; both outputs are
    read from it, so the split is computed a single time. Returns the
    quarantine table: order id and broken rules.
    """
    checked = Q.order_violations(t.raw("market_orders"),
                                 t.table("customers", ["customer_id"]))
    checked.write.mode("overwrite").parquet(f"{out_dir}/checked")
    staged = t.spark.read.parquet(f"{out_dir}/checked")
    bad = F.size("reasons") > 0
    staged.filter(bad).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    staged.filter(~bad).drop("reasons").write.mode("overwrite").parquet(f"{out_dir}/clean")
    return t.spark.read.parquet(f"{out_dir}/quarantine").select("order_id", "reasons")


def quarantine_invalid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_orders(MarketTables(spark, data_dir), run_dir(spark, "order_quarantine"))


def geolocation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning profile of the postal-prefix coordinates, one row per prefix."""
    return Q.geolocation_profile(MarketTables(spark, data_dir).raw("geolocation"))
