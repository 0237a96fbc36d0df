"""Mix sources to target weights by repeating their documents.

Words are totalled per source, each source gets a target, and its repetition
rate is target over size. A document is taken floor(rate) times, plus once
more if a hash of its id, read as a number from 0 to 1, is below the fraction
of the rate. The draw depends on the id and the seed alone, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.text import checkpointed, read_table, stored, word_count

MAX_REPEATS = 3
WEIGHT_CYCLE = (1, 2, 3)


def cyclic_weights(sizes: DataFrame, cycle: tuple[int, ...] = WEIGHT_CYCLE) -> DataFrame:
    """Give sources in code point order, null last, the weights of ``cycle`` in turn.

    Sources are sorted over many tasks. A source's place is its place in its
    partition after the sources of all earlier ones; the window adds up one row
    per partition.
    """
    at = F.monotonically_increasing_id()  # the partition's number above 33 bits for the row in it
    placed = (checkpointed(sizes.orderBy(F.col("source").asc_nulls_last()))
              .withColumn("_part", F.shiftright(at, 33)).withColumn("_row", at.bitwiseAND((1 << 33) - 1)))
    before = F.sum(F.count(F.lit(1))).over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = placed.groupBy("_part").agg(F.coalesce(before, F.lit(0)).alias("_before"))
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    place = (F.col("_before") + F.col("_row")) % len(cycle) + 1
    return (placed.join(starts, "_part").withColumn("weight", F.element_at(weights, place.cast("int")))
            .select(*sizes.columns, "weight"))


def source_targets(weighted: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table of ``source``, ``source_size`` and ``weight``.

    The targets share the total size by weight. A target above ``max_repeats``
    times its source's size stops there, and what is left is shared again among
    the others, until none is above. Each round is one aggregate over the
    sources; rounds end because every one stops at least one more source. If no
    source has any words, all targets are 0.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    done = checkpointed(weighted.withColumn("capped", F.lit(False)))
    total = done.agg(F.sum("source_size")).first()[0] or 0
    share, stopped = 0.0, -1
    # The per-weight share only rises, so a source once above its cap stays above.
    while True:
        over = F.col("weight") * F.lit(share) > cap
        left = done.agg(
            F.sum(F.when(over, cap).otherwise(0.0)).alias("taken"),
            F.sum(F.when(over, 0.0).otherwise(F.col("weight"))).alias("weight"),
            F.count_if(over).alias("stopped")).first()
        if not left.weight or left.stopped == stopped:
            break
        stopped = left.stopped
        share = (total - left.taken) / left.weight
    return done.drop("capped").withColumn("target", F.least(F.col("weight") * F.lit(share), cap))


def _rates(sized: DataFrame, weights, max_repeats: float) -> DataFrame:
    """Per source: ``_source``, ``source_size``, ``target`` and ``_rate``.

    Stored as a table of known size, so Spark sends it to the documents only if it is small.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    return stored(source_targets(weights(sizes), max_repeats).select(
        F.col("source").alias("_source"), "source_size", "target", rate.alias("_rate")))


def _copies(seed: int) -> Column:
    """How often a row with ``doc_id`` and its source's ``_rate`` is taken."""
    draw = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit(seed)), 11) / F.lit(float(1 << 53))
    return (F.floor("_rate") + F.when(draw < F.col("_rate") - F.floor("_rate"), 1).otherwise(0)).cast("int")


def repetition_plan(docs: DataFrame, weights=cyclic_weights, max_repeats: float = MAX_REPEATS,
                    seed: int = 17) -> DataFrame:
    """Per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``.

    ``weights`` adds a ``weight`` column to a table of ``source`` and
    ``source_size``. A null text has size 0 and a null source counts as one
    source. Rows with one id share the draw, and so do those with a null id. An
    empty table gives no rows.
    """
    sized = checkpointed(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return (sized.join(_rates(sized, weights, max_repeats), F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "source", "size", "source_size", "target", _copies(seed).alias("copies")))


def mix(docs: DataFrame, weights=cyclic_weights, max_repeats: float = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """The mixed documents with the input's columns; a repeated document comes as equal rows.

    Every row is taken as often as ``repetition_plan`` says for it, also if its
    id is null or stands in several sources.
    """
    sized = docs.select("source", word_count(F.col("text")).alias("size"))
    rates = _rates(sized, weights, max_repeats).select("_source", "_rate")
    return (docs.join(rates, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), _copies(seed))))
            .select(*docs.columns))


def mixed_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    plan = repetition_plan(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"))
