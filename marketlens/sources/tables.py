"""Typed, deduplicated access to the nine raw marketplace tables.

Every table is read with a declared schema and checked for missing columns.
Time columns arrive as text and are parsed strictly. The exports contain
exact repeated rows; each table names the key within which rows are known to
be copies, so deduplicating on the projected columns plus that key gives the
same rows as deduplicating whole rows, while reading only the columns a
report needs.

Tables keyed by order are partitioned on ``order_id`` before their distinct.
Copies share that key, so the distinct needs no shuffle of its own, and the
per-order aggregates and joins that follow reuse the same partitioning: each
order table moves once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.expressions import parse_time

S, I, D, M = T.StringType(), T.IntegerType(), T.DoubleType(), T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "market_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S)),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", M), ("freight_value", M)),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", M)),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", S), ("review_answer_timestamp", S)),
    "customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S)),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
        ("product_description_lenght", I), ("product_photos_qty", I),
        ("product_weight_g", I), ("product_length_cm", I), ("product_height_cm", I),
        ("product_width_cm", I)),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S),
        ("seller_state", S)),
    "category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", I), ("geolocation_lat", D),
        ("geolocation_lng", D), ("geolocation_city", S), ("geolocation_state", S)),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Columns holding time text, parsed to timestamp_ntz on read.
TIME_COLUMNS: dict[str, tuple[str, ...]] = {
    "market_orders": ("order_purchase_timestamp", "order_approved_at",
                      "order_delivered_carrier_date", "order_delivered_customer_date",
                      "order_estimated_delivery_date"),
    "order_items": ("shipping_limit_date",),
    "order_reviews": ("review_creation_date", "review_answer_timestamp"),
}

# Rows equal in these columns are copies of each other. An empty tuple means the
# table has no repeats at all; None means whole rows must be compared.
COPY_KEYS: dict[str, tuple[str, ...] | None] = {
    "market_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("order_id", "review_id"),
    "customers": (),
    "products": (),
    "sellers": (),
    "category_translation": (),
    "geolocation": None,
}


class MarketTables:
    """The raw tables of one dataset folder (``<path>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, path: str,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self._frames = dict(frames or {})
        self._checked: set[str] = set()

    def location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        """The table as stored, repeats included, with the declared schema."""
        if name in self._frames:
            return self._frames[name]
        schema = SCHEMAS[name]
        if name not in self._checked:
            stored = set(self.spark.read.parquet(self.location(name)).columns)
            missing = [f.name for f in schema.fields if f.name not in stored]
            if missing:
                raise ValueError(f"table {name} lacks declared columns {missing}")
            self._checked.add(name)
        return self.spark.read.schema(schema).parquet(self.location(name))

    def files(self, name: str) -> DataFrame | None:
        """``path``, ``length`` and ``modificationTime`` of the table's stored files, whose content isn't read.

        None for a table that was given as a frame.
        """
        if name in self._frames:
            return None
        return (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                .load(self.location(name)).select("path", "length", "modificationTime"))

    def table(self, name: str, columns: Iterable[str] | None = None,
              where: Callable[[DataFrame], Column] | Column | None = None) -> DataFrame:
        """Distinct rows of ``name`` restricted to ``columns``, times parsed.

        ``where`` is applied before deduplication; it may only test columns
        that are equal among copies, which every column is.
        """
        df = self.raw(name)
        key = COPY_KEYS[name] or ()
        cols = list(dict.fromkeys([*key, *(columns or df.columns)]))
        times = set(TIME_COLUMNS.get(name, ()))
        df = df.select([parse_time(c).alias(c) if c in times else F.col(c) for c in cols])
        if where is not None:
            df = df.filter(where(df) if callable(where) else where)
        if COPY_KEYS[name] == ():
            return df
        if "order_id" in key:
            df = df.repartition("order_id")
        return df.distinct()

    def with_frames(self, **frames: DataFrame) -> "MarketTables":
        """A copy whose named tables come from the given frames instead of files."""
        merged = {**self._frames, **frames}
        return MarketTables(self.spark, self.path, merged)


def delivered(df: DataFrame) -> Column:
    """Predicate for orders whose status is exactly ``delivered``."""
    return df["order_status"] == F.lit("delivered")
