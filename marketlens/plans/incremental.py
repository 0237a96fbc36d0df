"""Incremental refresh of the stored master table.

The raw order tables grow by new files, and an order's rows may arrive in any
of them. A ledger beside the stored master lists the files that it was built
from. A refresh takes the orders that occur in files missing there, gathers
all their rows and rebuilds them whole; without new files it reads no rows.

Each order's raw rows are also summed up in a fingerprint that is stored with
its master rows, so orders that only got repeated rows stay as they are. If a
listed file was replaced or removed, or if a refresh was stopped while it
replaced master rows, the next one compares the fingerprints of all orders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import facts as M
from marketlens.session import dataset_dir
from marketlens.sources.tables import SCHEMAS, MarketTables

ORDER_TABLES = ("market_orders", "order_items", "order_payments", "order_reviews")
#: Parts of the stored master, by a hash of the order; a refresh rewrites only those with changed orders.
PARTS = 64


def order_fingerprints(t: MarketTables) -> DataFrame:
    """``order_id`` and ``fingerprint`` of each order's distinct raw rows, whatever their order."""
    rows = [df.select("order_id", F.xxhash64(F.lit(name), *df.columns).alias("_row"))
            for name in ORDER_TABLES for df in [t.raw(name)]]
    orders = t.raw("market_orders").select("order_id").distinct()
    return (reduce(DataFrame.union, rows).distinct().groupBy("order_id")
            .agg(F.bit_xor("_row").alias("fingerprint")).join(orders, "order_id", "left_semi"))


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:  # nothing has been written yet
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _listing(t: MarketTables) -> set[tuple] | None:
    """Table, path, size and time of every file of the order tables; None if one isn't read from files."""
    files = {name: t.files(name) for name in ORDER_TABLES}
    if None in files.values():
        return None
    return {(name, *row) for name, found in files.items() for row in found.collect()}


def _write_ledger(spark: SparkSession, path: str, files: set[tuple]) -> None:
    (spark.createDataFrame(sorted(files), "table string, path string, length bigint, modified timestamp")
     .coalesce(1).write.mode("overwrite").parquet(path))


def _orders_in(t: MarketTables, files: set[tuple]) -> DataFrame:
    """The ids of all orders with a row in the given files."""
    paths = {name: [f[1] for f in files if f[0] == name] for name in ORDER_TABLES}
    rows = [t.spark.read.schema(SCHEMAS[name]).parquet(*found).select("order_id")
            for name, found in paths.items() if found]
    return reduce(DataFrame.union, rows).distinct()


def _only(t: MarketTables, orders: DataFrame) -> MarketTables:
    """The tables with the order rows of the given orders alone."""
    return t.with_frames(**{name: t.raw(name).join(orders.select("order_id"), "order_id", "left_semi")
                            .select(*SCHEMAS[name].fieldNames()) for name in ORDER_TABLES})


def refresh_master(t: MarketTables, root: str, parts: int = PARTS) -> DataFrame:
    """Bring the master table under ``root`` up to date with the raw tables and return it.

    Changes in customers, products and sellers alone don't cause an order to be
    rebuilt. ``parts`` must stay the same for one ``root``.
    """
    spark, path, ledger = t.spark, f"{root}/master", f"{root}/files"
    part = F.pmod(F.xxhash64("order_id"), F.lit(parts)).cast("int")
    # Files that land after this listing count as new next time, even if some of their rows are read now.
    files, stored, listed = _listing(t), _stored(spark, path), _stored(spark, ledger)
    seen = set() if listed is None else {tuple(row) for row in listed.collect()}
    scope = t
    if stored is not None and files and seen and seen <= files:
        if seen == files:
            return stored.drop("fingerprint", "part")
        scope = _only(t, _orders_in(t, files - seen).checkpoint())
    now = order_fingerprints(scope)
    known = now.limit(0) if stored is None else stored.select("order_id", "fingerprint").distinct()
    changed = now.join(known, ["order_id", "fingerprint"], "left_anti").checkpoint()
    if changed.isEmpty() and stored is not None:
        _write_ledger(spark, ledger, files or set())
        return stored.drop("fingerprint", "part")
    rebuilt = M.master_table(_only(t, changed)).join(changed, "order_id").withColumn("part", part)
    if stored is not None:
        touched = changed.select(part.alias("part")).distinct()  # at most ``parts`` rows
        kept = (stored.join(F.broadcast(touched), "part", "left_semi")
                .join(changed.select("order_id"), "order_id", "left_anti"))
        # These parts are replaced while they are read, so what stays is set aside first.
        rebuilt = rebuilt.unionByName(kept.select(*rebuilt.columns)).checkpoint()
    _write_ledger(spark, ledger, set())  # until the parts are replaced, nothing counts as taken up
    (rebuilt.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("part").parquet(path))
    _write_ledger(spark, ledger, files or set())
    return spark.read.parquet(path).drop("fingerprint", "part")


def refresh_master_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored master of a dataset folder and return it."""
    return M.master_output(refresh_master(MarketTables(spark, data_dir),
                                          dataset_dir(spark, "master_refresh", data_dir)))
