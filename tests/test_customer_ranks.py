"""Equal-count scores, segments and value sums on small tables."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.functions.ranking import SortSpec, exact_ntile, keys_at
from marketlens.operators import customers as C


def test_tiles_equal_ntile_with_ties_and_nulls(spark):
    rng = random.Random(5)
    rows = [(f"p{i:04d}", rng.choice([None, 1, 1, 1, 2, 9]), rng.randrange(50)) for i in range(1003)]
    df = spark.createDataFrame(rows, "id string, a int, b int").repartition(7).checkpoint()
    got = exact_ntile(df, {"up": [SortSpec("a")], "down": [SortSpec("b", True)]}, "id", 5)
    df.createOrReplaceTempView("ranked_rows")
    want = spark.sql("""SELECT id, ntile(5) OVER (ORDER BY a ASC NULLS FIRST, id) AS up,
                               ntile(5) OVER (ORDER BY b DESC NULLS LAST, id) AS down FROM ranked_rows""")
    assert sorted(got.select("id", "up", "down").collect()) == sorted(want.collect())


def test_tiles_of_fewer_rows_than_tiles(spark):
    df = spark.createDataFrame([("x", 3), ("y", 1), ("z", 2)], "id string, a int")
    got = exact_ntile(df, {"t": [SortSpec("a")]}, "id", 5)
    assert {r.id: r.t for r in got.collect()} == {"y": 1, "z": 2, "x": 3}
    assert exact_ntile(df.limit(0), {"t": [SortSpec("a")]}, "id", 5).count() == 0


def test_positions_span_partitions(spark):
    assert keys_at(spark.range(1000).repartition(9).toDF("k"), [1, 500, 1000]) == [0, 499, 999]


def test_segment_means_keep_cents(spark):
    rows = [(f"p{i}", 1, 1, Decimal("1.15"), 1, 1, 1) for i in range(3)]
    scores = spark.createDataFrame(
        rows, "customer_unique_id string, recency_days int, frequency long, monetary_value decimal(12,2), "
              "recency_score int, frequency_score int, monetary_score int")
    got = C.rfm_segment_summary(C.rfm_segments(scores)).first()
    assert (got.customer_segment, got.avg_monetary_value, got.total_monetary_value) == ("Others", 1.15, 3.45)


def test_metrics_scores_and_segments_of_one_order_each(spark):
    orders = spark.createDataFrame(
        [(f"o{i}", f"c{i}", "delivered", f"2021-01-{i + 1:02d} 10:00:00") for i in range(5)],
        "order_id string, customer_id string, order_status string, t string"
    ).withColumn("order_purchase_timestamp", F.col("t").cast("timestamp_ntz"))
    items = spark.createDataFrame([(f"o{i}", 1, Decimal(10 * (i + 1)), Decimal(1)) for i in range(5)],
                                  "order_id string, order_item_id int, price decimal(12,2), "
                                  "freight_value decimal(12,2)")
    people = spark.createDataFrame([(f"c{i}", f"p{i}") for i in range(5)],
                                   "customer_id string, customer_unique_id string")
    rows = C.rfm_segments(C.rfm_scores(C.rfm_metrics(orders, items, people).checkpoint())).collect()
    got = {r.customer_unique_id: (r.recency_days, r.recency_score, r.frequency_score, r.monetary_score,
                                  r.customer_segment) for r in rows}
    assert got == {"p0": (4, 1, 1, 1, "Others"), "p1": (3, 2, 2, 2, "Others"), "p2": (2, 3, 3, 3, "Others"),
                   "p3": (1, 4, 4, 4, "Best Customers"), "p4": (0, 5, 5, 5, "Best Customers")}
