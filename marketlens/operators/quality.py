"""Data-quality profiling of the raw tables: row counts, shapes, missing
values, duplicate keys, repeated review ids, a join audit of the master table
and a quarantine split of invalid orders.

Profiles read the tables as stored, repeats included. Each profile is one
aggregate pass per table; per-table one-row results are combined with
``unionByName``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.expressions import bad_time, parse_time, pct_half_up
from marketlens.sources.tables import TABLE_NAMES, TIME_COLUMNS, MarketTables

# The five table keys checked for repeats: label, table, column.
KEY_CHECKS = (
    ("orders.order_id", "market_orders", "order_id"),
    ("customers.customer_id", "customers", "customer_id"),
    ("products.product_id", "products", "product_id"),
    ("sellers.seller_id", "sellers", "seller_id"),
    ("reviews.review_id", "order_reviews", "review_id"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def table_row_counts(t: MarketTables) -> DataFrame:
    """Rows of every raw table as stored."""
    return _union([t.raw(n).agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(n).alias("table_name"), "row_count") for n in TABLE_NAMES])


def table_overview(t: MarketTables) -> DataFrame:
    """Rows and stored column count of every table, largest first."""
    frames = []
    for n in TABLE_NAMES:
        ncols = len(t.spark.read.parquet(t.location(n)).columns) if n not in t._frames \
            else len(t.raw(n).columns)
        frames.append(t.raw(n).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(n).alias("table_name"), "rows", F.lit(ncols).alias("columns")))
    return _union(frames).orderBy(F.desc("rows"), "table_name")


def missing_summary(t: MarketTables) -> DataFrame:
    """Columns with missing values per table: NULL, NaN, or time text that does not parse."""
    frames = []
    for n in TABLE_NAMES:
        df = t.raw(n)
        times = set(TIME_COLUMNS.get(n, ()))
        counts = []
        for f in df.schema.fields:
            c = F.col(f.name)
            if f.name in times:
                miss = parse_time(c).isNull()
            elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                miss = c.isNull() | F.isnan(c)
            else:
                miss = c.isNull()
            counts.append(F.count_if(miss).alias(f.name))
        row = df.agg(F.count(F.lit(1)).alias("_rows"), *counts)
        long = row.unpivot("_rows", [f.name for f in df.schema.fields], "column_name",
                           "missing_count")
        frames.append(long.select(F.lit(n).alias("table_name"), "column_name",
                                  F.col("missing_count").cast("bigint").alias("missing_count"),
                                  "_rows"))
    return (_union(frames).filter(F.col("missing_count") > 0)
            .select("table_name", "column_name", "missing_count",
                    pct_half_up(F.col("missing_count"), F.col("_rows")).alias("missing_pct"))
            .orderBy("table_name", F.desc("missing_count"), "column_name"))


def duplicate_key_counts(t: MarketTables) -> DataFrame:
    """Rows beyond the first per key value, NULLs equal; NULL when the column is absent."""
    frames = []
    for label, table, col in KEY_CHECKS:
        stored = t._frames[table].columns if table in t._frames else t.spark.read.parquet(t.location(table)).columns
        if col not in stored:
            frames.append(t.spark.range(1).select(F.lit(label).alias("key_column"),
                                                  F.lit(None).cast("bigint").alias("duplicate_count")))
            continue
        df = t._frames[table] if table in t._frames else t.spark.read.parquet(t.location(table))
        distinct_values = F.count_distinct(col) + F.coalesce(F.max(F.col(col).isNull().cast("int")), F.lit(0))
        frames.append(df.agg((F.count(F.lit(1)) - distinct_values).alias("duplicate_count"))
                      .select(F.lit(label).alias("key_column"),
                              F.col("duplicate_count").cast("bigint")))
    return _union(frames)


def duplicate_rows(reviews: DataFrame, key: str = "review_id") -> DataFrame:
    """Every row whose key occurs in two or more rows, sorted by key; nothing removed.

    The repeated keys are found by a partial-then-final count and joined
    back with a null-safe semi join, so a key shared by many rows is
    combined map-side instead of being gathered into one window task.
    """
    repeated = (reviews.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).select(F.col(key).alias("_k")))
    return (reviews.join(repeated, reviews[key].eqNullSafe(repeated["_k"]), "left_semi")
            .orderBy(F.asc_nulls_first(key)))


def join_audit(master: DataFrame, items_distinct: DataFrame) -> DataFrame:
    """Rows, columns and distinct orders of the master beside distinct item rows."""
    m = master.agg(F.count(F.lit(1)).alias("master_rows"),
                   F.count_distinct("order_id").alias("unique_orders"))
    i = items_distinct.agg(F.count(F.lit(1)).alias("item_rows"))
    return m.crossJoin(i).select("master_rows", F.lit(len(master.columns)).alias("master_columns"),
                                 "unique_orders", "item_rows")


ORDER_RULES = ("bad_purchase_time", "bad_time_text", "unknown_customer",
               "delivered_without_date", "delivered_before_purchase")


def order_violations(orders_text: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct raw order rows with the sorted list of rules each one breaks.

    Rules: purchase time missing or unparseable; another time text that does
    not parse; account unknown; delivered without a delivery time; delivered
    before purchase. Valid rows get an empty list.
    """
    times = TIME_COLUMNS["market_orders"]
    other = [c for c in times if c != "order_purchase_timestamp"]
    known = customers.select(F.col("customer_id").alias("_cid"), F.lit(True).alias("_known"))
    rows = orders_text.distinct().join(known, orders_text["customer_id"] == known["_cid"], "left")
    purchase = parse_time("order_purchase_timestamp")
    delivered = parse_time("order_delivered_customer_date")
    checks = [
        F.when(purchase.isNull(), F.lit("bad_purchase_time")),
        F.when(reduce(lambda a, b: a | b, [bad_time(c) for c in other]), F.lit("bad_time_text")),
        F.when(F.col("_known").isNull(), F.lit("unknown_customer")),
        F.when((F.col("order_status") == "delivered") & delivered.isNull(),
               F.lit("delivered_without_date")),
        F.when(delivered < purchase, F.lit("delivered_before_purchase")),
    ]
    reasons = F.array_sort(F.filter(F.array(*checks), lambda x: x.isNotNull()))
    return rows.withColumn("reasons", reasons).drop("_cid", "_known")


# Bounding box of the marketplace's country (Brazil), in degrees: its extreme
# points are about 5.27 N, 33.75 S, 73.99 W and 34.79 W.
COUNTRY_BOUNDS = {"lat_min": -33.75, "lat_max": 5.27, "lng_min": -73.99, "lng_max": -34.79}

# Accented lower-case letters of Portuguese place names and their plain letters.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüç"
PLAIN = "aaaaaeeeeiiiiooooouuuuc"


def city_key(city: Column) -> Column:
    """City text folded for comparison: lower case, no accents, single spaces."""
    c = F.lower(F.trim(city))
    return F.translate(F.regexp_replace(c, r"\s+", " "), ACCENTED, PLAIN)


def geolocation_profile(geo: DataFrame, bounds: dict[str, float] | None = None) -> DataFrame:
    """Per postal prefix: repeats, city spellings and coordinates outside the country.

    The table maps each prefix to many points. A prefix is clean when its rows
    agree on one city and state and every point lies inside the country.
    ``top_city`` is the most frequent folded spelling (ties to the smaller
    text) and ``center_lat`` / ``center_lng`` average the distinct in-bounds
    points, the values a cleaned lookup keeps per prefix.

    Every step aggregates partially before its shuffle, and exact repeats are
    removed by a distinct on whole rows, so a prefix holding most of the rows
    is combined map-side rather than collected into one task.
    """
    b = {**COUNTRY_BOUNDS, **(bounds or {})}
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    inside = (lat.between(b["lat_min"], b["lat_max"]) & lng.between(b["lng_min"], b["lng_max"]))
    prefix = "geolocation_zip_code_prefix"
    base = geo.withColumns({"_city": city_key(F.col("geolocation_city")),
                            "_out": F.when(inside, 0).otherwise(1)})
    per_prefix = base.groupBy(prefix).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("geolocation_city").alias("city_spellings"),
        F.count_distinct("_city").alias("city_names"),
        F.count_distinct("geolocation_state").alias("states"),
        F.sum("_out").cast("bigint").alias("out_of_bounds_rows"))
    top = (base.filter(F.col("_city").isNotNull())
           .groupBy(prefix, "_city").agg(F.count(F.lit(1)).alias("_n"))
           .groupBy(prefix)
           .agg(F.min_by("_city", F.struct((-F.col("_n")).alias("n"), F.col("_city").alias("c")))
                .alias("top_city")))
    # Copies go first, then spellings: a point counts once in the centre however its city is written.
    points = (geo.distinct().groupBy(prefix, "geolocation_lat", "geolocation_lng")
              .agg(F.count(F.lit(1)).alias("_rows"))
              .groupBy(prefix).agg(
                  F.sum("_rows").alias("_distinct"),
                  F.avg(F.when(inside, lat)).alias("center_lat"),
                  F.avg(F.when(inside, lng)).alias("center_lng")))
    # Null-safe joins keep the rows whose prefix is missing as one group.
    points = points.withColumnRenamed(prefix, "_pp")
    top = top.withColumnRenamed(prefix, "_tp")
    return (per_prefix.join(points, per_prefix[prefix].eqNullSafe(points["_pp"]), "inner")
            .join(top, per_prefix[prefix].eqNullSafe(top["_tp"]), "left")
            .select(prefix, "rows", (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
                    "city_spellings", "city_names", "top_city", "states",
                    "out_of_bounds_rows", "center_lat", "center_lng")
            .orderBy(F.asc_nulls_first(prefix)))
