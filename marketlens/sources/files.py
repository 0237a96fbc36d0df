"""File and database I/O: CSV report folders, reading an export back from the
first path that exists, and running a query at a JDBC source.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTHLY_SALES_SCHEMA = T.StructType([
    T.StructField("order_month", T.DateType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("total_revenue", T.DoubleType()),
    T.StructField("product_revenue", T.DoubleType()),
    T.StructField("freight_revenue", T.DoubleType()),
    T.StructField("avg_item_price", T.DoubleType()),
    T.StructField("avg_order_value", T.DoubleType()),
    T.StructField("avg_review_score", T.DoubleType()),
])


def write_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as a CSV folder with a header, replacing it; return the rows written.

    The count comes from an observation on the write itself, so the frame is
    computed once.
    """
    obs = Observation("rows")
    df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite") \
        .option("header", True).csv(path)
    return int(obs.get["n"])


def read_csv_first(spark: SparkSession, candidates: Iterable[str],
                   schema: T.StructType) -> DataFrame:
    """Read the first candidate CSV folder that exists, with a header and a declared schema."""
    tried = []
    for path in candidates:
        tried.append(path)
        try:
            df = spark.read.schema(schema).option("header", True).csv(path)
            df.schema  # resolves the path now, so a missing one is skipped here
            spark.read.text(path).limit(0).collect()
            return df
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
                continue
            raise
    raise FileNotFoundError(f"none of the candidate paths exists: {tried}")


def read_query(spark: SparkSession, url: str, query: str, preview_rows: int = 5,
               properties: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Run ``query`` at a JDBC source; return its rows and a short preview.

    The query runs at the source (``query`` option), so its filters and
    joins are done by the database; the preview is a ``limit`` of the same
    frame.
    """
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    rows = reader.load()
    return rows, rows.limit(preview_rows)
