"""Exact equal-count tiles over all rows without a single-partition window.

``ntile(k) OVER (ORDER BY x)`` makes Spark move every row into one task. A
tile is known as soon as the last key of each tile is, so the keys alone are
sorted by Spark's range-partitioned sort, the few keys at the tile ends are
looked up by position, and every row is compared with them. The sort key ends
in a unique id, so a metric value shared by most rows still spreads over many
partitions and ties are split by id.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: ``monotonically_increasing_id`` numbers a partition's rows in these low bits, the partition above.
_ROW_BITS = 33


@dataclass(frozen=True)
class SortSpec:
    """One component of a rank order: column, direction, and nulls treated as lowest."""

    column: str
    descending: bool = False


def _key(specs: Sequence[SortSpec], id_col: str) -> Column:
    parts = []
    for i, s in enumerate(specs):
        c = F.col(s.column)
        if s.descending:
            # Descending with nulls lowest puts nulls last: flag 1 sorts after 0.
            parts += [F.when(c.isNull(), 1).otherwise(0).alias(f"n{i}"),
                      (-c).alias(f"v{i}")]
        else:
            parts += [F.when(c.isNull(), 0).otherwise(1).alias(f"n{i}"), c.alias(f"v{i}")]
    parts.append(F.col(id_col).alias("id"))
    return F.struct(*parts)


def _literal(row: Row, key_type: T.StructType) -> Column:
    return F.struct(*[F.lit(row[i]).cast(f.dataType).alias(f.name)
                      for i, f in enumerate(key_type.fields)])


def keys_at(keys: DataFrame, positions: Sequence[int]) -> list[Row]:
    """The values at the given 1-based positions of a one-column frame in ascending order.

    The sorted column is checkpointed, so partitions and their rows stay put.
    The driver sees one count per partition and the values asked for.
    """
    (name,) = keys.columns
    placed = keys.orderBy(name).checkpoint().withColumn("_at", F.monotonically_increasing_id())
    counts = (placed.groupBy(F.shiftright("_at", _ROW_BITS).alias("part"))
              .agg(F.count(F.lit(1)).alias("rows")).orderBy("part").collect())
    wanted, before = set(), 0
    for part, rows in counts:
        wanted |= {(part << _ROW_BITS) + p - before - 1 for p in positions if before < p <= before + rows}
        before += rows
    if not wanted:
        return []
    return [r[0] for r in placed.filter(F.col("_at").isin(*wanted)).orderBy("_at").collect()]


def exact_ntile(df: DataFrame, orders: Mapping[str, Sequence[SortSpec]], id_col: str,
                tiles: int) -> DataFrame:
    """Add, per entry of ``orders``, a column equal to ``ntile(tiles)`` over that order.

    ``id_col`` must be unique; it decides ties. The first ``n mod tiles`` tiles
    hold one row more than the others.
    """
    n = df.count()
    ends = [t * (n // tiles) + min(t, n % tiles) for t in range(1, tiles)]
    columns = {}
    for name, specs in orders.items():
        keys = df.select(_key(specs, id_col).alias("key"))
        key_type = keys.schema["key"].dataType
        past = [(_key(specs, id_col) > _literal(end, key_type)).cast("int") for end in keys_at(keys, ends)]
        columns[name] = reduce(add, past, F.lit(1)).cast("int")
    return df.withColumns(columns)
