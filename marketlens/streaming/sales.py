"""Continuously maintained sales reports over streaming order, item and review rows.

Rows may arrive in any order and late: an order's items can come before the
order row, a review weeks after. Nothing is dropped for lateness.

Design:

* The three streams are unioned into one stream of tagged rows keyed by
  ``order_id``. Repeated rows are dropped at any distance.
* One stateful aggregate keeps the short list of rows of each order, each with
  the time of the micro-batch that brought it. Whenever an order changes, the
  list without this batch's rows gives its previous contribution to a time
  bucket, which is retracted, and the whole list its new one, so a late row
  moves or updates the right month. All of this runs without Python, and the
  state lives in RocksDB, so it may outgrow an executor's memory.
* ``foreachBatch`` adds the deltas of a micro-batch to the previous snapshot
  and writes snapshot ``batch_id``. Replaying a batch after a failure rewrites
  the same snapshot, and the checkpointed offsets and state make a restart
  resume without loss or double counting.
* Micro-batches are cut by size, not by number of files: each has a fixed
  cost, so many small files mustn't mean many batches.

The final report reads the latest snapshot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from marketlens.functions.expressions import DELIVERED, cents, money_ratio, parse_time, pct_half_up, round2
from marketlens.sources.tables import SCHEMAS

#: Bytes of new files of a table that are taken into one micro-batch.
BATCH_SIZE = 1 << 30

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # One bound for all state stores of an executor; without it each partition has buffers of its own.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

SUMS = ("orders", "valued", "revenue_cents", "product_cents", "product_n", "freight_cents",
        "freight_n", "items", "score_sum", "scored")
SNAPSHOT_SCHEMA = "bucket date, " + ", ".join(
    f"{c} {'double' if c == 'score_sum' else 'long'}" for c in SUMS)


def read_stream(spark: SparkSession, folder: str, table: str, files: str | None = None,
                batch_size: int = BATCH_SIZE) -> DataFrame:
    """The files of ``table`` in ``folder`` as a stream of rows, in file order.

    ``files`` is a glob on names of files in ``folder``. By default the table is
    ``<table>.parquet``, one file or a folder of them. New files are picked up
    as they land, about ``batch_size`` bytes per micro-batch and one file at least.
    """
    stream = spark.readStream.schema(SCHEMAS[table]).option("maxBytesPerTrigger", batch_size)
    if files is None:
        # A stream refuses the plain path of a single file; a pattern takes files and folders alike.
        return stream.parquet(f"{folder}/{table}.parque[t]")
    return stream.option("pathGlobFilter", files).parquet(folder)


def order_events(orders: DataFrame, items: DataFrame, reviews: DataFrame | None = None) -> DataFrame:
    """Union the streams into one stream of tagged per-order rows."""
    n = F.lit(None)
    o = orders.select("order_id", F.lit("o").alias("kind"), "order_status",
                      F.col("order_purchase_timestamp").alias("purchase"),
                      n.cast("int").alias("item_id"), n.cast("long").alias("price_cents"),
                      n.cast("long").alias("freight_cents"), n.cast("string").alias("review_id"),
                      n.cast("int").alias("score"))
    i = items.select("order_id", F.lit("i").alias("kind"), n.cast("string").alias("order_status"),
                     n.cast("string").alias("purchase"), F.col("order_item_id").alias("item_id"),
                     cents("price").alias("price_cents"), cents("freight_value").alias("freight_cents"),
                     n.cast("string").alias("review_id"), n.cast("int").alias("score"))
    if reviews is None:
        return o.unionByName(i)
    r = reviews.select("order_id", F.lit("r").alias("kind"), n.cast("string").alias("order_status"),
                       n.cast("string").alias("purchase"), n.cast("int").alias("item_id"),
                       n.cast("long").alias("price_cents"), n.cast("long").alias("freight_cents"),
                       "review_id", F.col("review_score").alias("score"))
    return o.unionByName(i).unionByName(r)


def _contribution(rows: Column, sign: int) -> Column:
    """What an order with these rows adds to its time bucket, times ``sign``; null if it is outside the report."""
    def total(value: Callable[[Column], Column]) -> Column:
        return F.aggregate(rows, F.lit(0).cast("long"), lambda t, r: t + F.coalesce(value(r), F.lit(0)).cast("long"))

    def count(test: Callable[[Column], Column]) -> Column:
        return total(lambda r: test(r).cast("long"))

    bucket = F.get(F.filter(rows, lambda r: r["bucket"].isNotNull()), F.lit(0))["bucket"]
    items = count(lambda r: r["kind"] == "i")
    valued = count(lambda r: (r["price"] + r["freight"]).isNotNull())
    scores = count(lambda r: r["score"].isNotNull())
    sums = {
        "orders": F.lit(1), "valued": (valued > 0).cast("long"),
        "revenue_cents": total(lambda r: r["price"] + r["freight"]),
        "product_cents": total(lambda r: r["price"]), "product_n": count(lambda r: r["price"].isNotNull()),
        "freight_cents": total(lambda r: r["freight"]), "freight_n": count(lambda r: r["freight"].isNotNull()),
        "items": items,
        "score_sum": F.coalesce(F.try_divide(total(lambda r: r["score"]), scores), F.lit(0.0)),
        "scored": (scores > 0).cast("long"),
    }
    return F.when(bucket.isNotNull() & (items > 0), F.struct(
        bucket.alias("bucket"),
        *[(v * sign).cast("double" if c == "score_sum" else "long").alias(c) for c, v in sums.items()]))


def order_deltas(events: DataFrame, grain: str) -> DataFrame:
    """Per-order state over the event stream, emitting retract/add deltas per bucket of a ``month`` or ``day``.

    ``current_timestamp`` is the time of a micro-batch, the same for all its rows and when it is replayed.
    """
    day = F.when(F.col("order_status") == DELIVERED, F.to_date(parse_time("purchase")))
    key = ["order_id", "kind", "item_id", "review_id"]
    # The bucket takes the place of status and time text before rows are shuffled.
    rows = events.select(*key, (F.trunc(day, "month") if grain == "month" else day).alias("bucket"),
                         F.col("price_cents").alias("price"), F.col("freight_cents").alias("freight"), "score")
    orders = (rows.dropDuplicates(key).withColumn("seen", F.current_timestamp())
              .groupBy("order_id")
              .agg(F.collect_list(F.struct("seen", "kind", "bucket", "price", "freight", "score")).alias("rows"))
              .select("rows", F.filter("rows", lambda r: r["seen"] != F.current_timestamp()).alias("before")))
    return (orders.select(F.explode(F.array(_contribution(F.col("before"), -1), _contribution(F.col("rows"), 1)))
                          .alias("delta"))
            .where("delta is not null").select("delta.*"))


def _run(stream: DataStreamWriter, spark: SparkSession, work: str, schema: str,
         merged: Callable[[DataFrame], DataFrame]) -> None:
    """Run a stream over all available input; each micro-batch and the last snapshot are merged into a new one."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id:
            last = batch.sparkSession.read.schema(schema).parquet(f"{work}/snapshots/batch_id={batch_id - 1}")
            batch = batch.unionByName(last)
        # A snapshot has a row per month, day or status, so it is one small file.
        merged(batch).coalesce(1).write.mode("overwrite").parquet(f"{work}/snapshots/batch_id={batch_id}")

    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    try:
        for name, value in STATE_STORE.items():
            spark.conf.set(name, value)
        query = (stream.outputMode("update").foreachBatch(merge)
                 .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()


def run_bucketed_sales(spark: SparkSession, folder: str, work: str, grain: str,
                       files: dict[str, str] | None = None, reviews: bool = True,
                       batch_size: int = BATCH_SIZE) -> None:
    """Run the stream over all available input, updating the snapshot sink as it goes.

    ``files`` maps a table name to a file-name glob inside ``folder``. Without
    ``reviews`` their table isn't read and the score sums stay 0.
    """
    files = files or {}
    events = order_events(
        *[read_stream(spark, folder, name, files.get(name), batch_size)
          for name in ("market_orders", "order_items", "order_reviews")[:3 if reviews else 2]])
    _run(order_deltas(events, grain).writeStream, spark, work, SNAPSHOT_SCHEMA,
         lambda rows: rows.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in SUMS]))


def latest_snapshot(spark: SparkSession, work: str) -> DataFrame:
    snaps = spark.read.parquet(f"{work}/snapshots")
    last = snaps.agg(F.max("batch_id").alias("_last"))
    return snaps.join(F.broadcast(last), snaps["batch_id"] == last["_last"]).drop("_last", "batch_id")


def monthly_sales_view(snapshot: DataFrame) -> DataFrame:
    """The monthly sales report from a snapshot of bucket sums."""
    s = snapshot.filter(F.col("orders") > 0)
    return (s.select(
        F.col("bucket").alias("order_month"), F.col("orders").alias("total_orders"),
        F.when(F.col("valued") > 0, F.col("revenue_cents") / 100.0).alias("total_revenue"),
        F.when(F.col("product_n") > 0, F.col("product_cents") / 100.0).alias("product_revenue"),
        F.when(F.col("freight_n") > 0, F.col("freight_cents") / 100.0).alias("freight_revenue"),
        money_ratio(F.col("product_cents"), F.col("items")).alias("avg_item_price"),
        money_ratio(F.col("revenue_cents"), F.col("valued")).alias("avg_order_value"),
        round2(F.try_divide(F.col("score_sum"), F.col("scored"))).alias("avg_review_score"))
        .orderBy("order_month"))


def daily_revenue_view(snapshot: DataFrame) -> DataFrame:
    """Delivered orders and revenue per purchase day from a snapshot of bucket sums."""
    s = snapshot.filter(F.col("orders") > 0)
    return (s.select(F.col("bucket").alias("order_date"), F.col("orders").alias("total_orders"),
                     F.when(F.col("valued") > 0, F.col("revenue_cents") / 100.0)
                     .alias("total_revenue"))
            .orderBy("order_date"))


def run_status_counts(spark: SparkSession, folder: str, work: str,
                      files: str | None = None, batch_size: int = BATCH_SIZE) -> None:
    """Running order counts per status; repeated order rows count once at any distance."""
    orders = read_stream(spark, folder, "market_orders", files, batch_size)
    counts = (orders.select("order_id", "order_status").dropDuplicates(["order_id"])
              .groupBy("order_status").agg(F.count(F.lit(1)).alias("total_orders")))
    # Counts only grow, so the greatest one of a status is the latest.
    _run(counts.writeStream, spark, work, "order_status string, total_orders long",
         lambda rows: rows.groupBy("order_status").agg(F.max("total_orders").alias("total_orders")))


def status_counts_view(snapshot: DataFrame) -> DataFrame:
    """Orders and share per status from the latest counts snapshot."""
    counts = snapshot.select("order_status", "total_orders")
    total = counts.agg(F.sum("total_orders").alias("_all"))
    return (counts.crossJoin(F.broadcast(total))
            .select("order_status", "total_orders",
                    pct_half_up(F.col("total_orders"), F.col("_all")).alias("percentage"))
            .orderBy(F.desc("total_orders"), F.asc_nulls_first("order_status")))
