"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the space again and again by random directions. Vectors near a
split go to both sides, and trees differ, so close vectors share a leaf in at
least one tree nearly always. Vectors are compared within leaves only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.graph import components
from marketlens.llm.text import checkpointed, join_per_key, read_table

SIMILARITY = 0.93
TREES = 6
#: Most vectors that the forest is fitted on; all vectors are then placed in it.
SAMPLE_ROWS = 50_000
#: Vectors that a leaf should hold, and that are compared at once in larger leaves.
LEAF_ROWS, BLOCK_ROWS = 1_000, 2_000
#: Part of the expected gap between similar vectors that is covered on both sides of a split.
SPILL = 0.5


@dataclass
class Split:
    """Inner node of a tree, or a leaf if it has a number."""

    leaf: int = -1
    direction: np.ndarray | None = None
    at: float = 0.0
    low: Split | None = None
    high: Split | None = None

    def place(self, vectors: np.ndarray, rows: np.ndarray, spill: float) -> Iterator[tuple[int, np.ndarray]]:
        if self.leaf >= 0:
            yield self.leaf, rows
        elif len(rows):
            side = vectors[rows] @ self.direction - self.at
            yield from self.low.place(vectors, rows[side < spill], spill)
            yield from self.high.place(vectors, rows[side >= -spill], spill)


def grow_forest(sample: np.ndarray, leaf_rows: float, trees: int = TREES, seed: int = 7) -> list[Split]:
    """Trees whose leaves hold at most ``leaf_rows`` of the sample, numbered across all trees."""
    rng = np.random.default_rng(seed)
    leaves = iter(range(1 << 40))

    def grow(rows: np.ndarray) -> Split:
        if len(rows) <= leaf_rows:
            return Split(leaf=next(leaves))
        direction = rng.normal(size=sample.shape[1])
        direction /= np.linalg.norm(direction)
        side = sample[rows] @ direction
        at = float(np.median(side))
        if not (side < at).any():  # all alike: no split can part them
            return Split(leaf=next(leaves))
        return Split(-1, direction, at, grow(rows[side < at]), grow(rows[side >= at]))

    return [grow(np.arange(len(sample))) for _ in range(trees)]


def _unit(vectors: list) -> np.ndarray:
    x = np.array(vectors, np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _usable(vector: Column) -> Column:
    """No null, no component null or not finite, and not zero."""
    def fine(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, fine) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _compare(group: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links of each vector in a leaf, and the first vector that they lead to there."""
    leaf = group["leaf"].iat[0]
    group = group.sort_values(["node", "block"], ignore_index=True)
    nodes, weights, blocks = (group[c].to_numpy() for c in ("node", "n", "block"))
    vectors = np.frombuffer(b"".join(group["vector"]), np.float64).reshape(len(group), -1)
    linked = vectors @ vectors.T >= similarity
    np.fill_diagonal(linked, False)
    if (blocks != blocks[0]).any():  # pairs within a block are compared in that block's own group
        linked &= blocks[:, None] != blocks[None, :]
    first = np.arange(len(group))
    while True:
        least = np.minimum(first, np.where(linked, first[None, :], len(group)).min(axis=1))
        if (least == first).all():
            break
        first = least
    # A pair may share several leaves; only the one with the least number counts it.
    a, b = np.nonzero(linked)
    width = max(map(len, group["leaves"]))
    places = np.full((len(group), width), -1, np.int64)
    for row, own in enumerate(group["leaves"]):
        places[row, :len(own)] = own
    counted = np.ones(len(a), bool)
    for k in range(width):
        mine = places[a, k]
        earlier = (mine >= 0) & (mine < leaf)
        at = np.flatnonzero(earlier & counted)
        counted[at] = ~(places[b[at]] == mine[at, None]).any(axis=1)
    links = np.bincount(a[counted], weights=weights[b[counted]], minlength=len(group)).astype(np.int64)
    return pd.DataFrame({"node": nodes, "links": links, "first": nodes[first]})


def similar_groups(vectors: DataFrame, similarity: float = SIMILARITY, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """Per vector: ``vec_id, n_links, component_id, kept``.

    Needs ``vec_id``, ``embedding`` and ``label``; other columns are left out.
    Vectors are linked if their labels are equal and their cosine is at least
    ``similarity``. A null label or embedding, a zero vector, or one with a null
    or non-finite component links with nothing, nor do vectors of different
    lengths. Equal vectors are compared once. ``kept`` marks the least id of
    each linked group.
    """
    size = F.size("embedding")
    ok = _usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    # Two 64-bit hashes stand for a label and vector.
    key = F.when(ok, F.concat_ws(":", F.xxhash64("label", "embedding"), F.xxhash64(F.lit(1), "embedding", "label")))
    rows = vectors.select("vec_id", "label", "embedding", key.alias("key"))
    nodes = checkpointed(rows.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("n"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")).withColumn("size", size))
    leaves = None
    for length, total in sorted((r["size"], r["count"]) for r in nodes.groupBy("size").count().collect()):
        own = nodes.where(F.col("size") == length)
        sample = own.orderBy(F.xxhash64("node")).limit(SAMPLE_ROWS).select("embedding").toArrow()
        unit = _unit(sample["embedding"].to_pylist())
        forest = grow_forest(unit, max(8, leaf_rows * len(unit) / total))
        placed = _placed(own, forest, SPILL * np.sqrt(2 * (1 - similarity) / length))
        leaves = placed if leaves is None else leaves.unionByName(placed)
    if leaves is None:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    counts = leaves.groupBy("place").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    # Each block of a large leaf meets every other block in a group of its own.
    blocked = (join_per_key(leaves, counts, "place")
               .withColumn("block", F.pmod(F.hash("node"), F.col("blocks")))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    kind = vectors.schema["vec_id"].dataType.simpleString()
    found = checkpointed(
        blocked.groupBy("place", F.least("block", "other").alias("b1"), F.greatest("block", "other").alias("b2"))
        .applyInPandas(lambda group: _compare(group, similarity), f"node {kind}, links bigint, first {kind}"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = components(found.where("node <> first").select("node", "first"))
    named = checkpointed(nodes.select("key", "node", "n").join(links, "node")
                         .join(linked, F.col("node") == F.col("id"), "left")
                         .select("key", (F.col("links") + F.col("n") - 1).alias("links"),
                                 F.coalesce("component", "node").alias("component")))
    component = F.coalesce("component", "vec_id")
    return (join_per_key(rows.select("vec_id", "key"), named, "key", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
                    component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")))


def _placed(nodes: DataFrame, forest: list[Split], spill: float) -> DataFrame:
    """One row for each vector and leaf, with all leaves of the vector."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _unit(batch["embedding"].to_pylist())
            found = [(leaf, rows) for tree in forest for leaf, rows in tree.place(unit, np.arange(len(unit)), spill)]
            row = np.concatenate([rows for _, rows in found])
            leaf = np.repeat([leaf for leaf, _ in found], [len(rows) for _, rows in found])
            own = [leaf[row == r].tolist() for r in range(len(unit))]
            yield pa.RecordBatch.from_arrays(
                [batch["node"].take(pa.array(row)), batch["n"].take(pa.array(row)),
                 batch["label"].take(pa.array(row)), pa.array(leaf, pa.int64()),
                 pa.array([own[r] for r in row], pa.list_(pa.int64())),
                 pa.array([unit[r].tobytes() for r in row], pa.binary()), batch["size"].take(pa.array(row))],
                ["node", "n", "label", "leaf", "leaves", "vector", "size"])

    schema = nodes.schema
    return (nodes.mapInArrow(place, f"node {schema['node'].dataType.simpleString()}, n bigint, "
                                    f"label {schema['label'].dataType.simpleString()}, leaf bigint, "
                                    "leaves array<bigint>, vector binary, size int")
            .withColumn("place", F.concat_ws(":", "size", "leaf", F.col("label").cast("string"))).drop("size"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and linked groups of all embeddings."""
    return similar_groups(read_table(spark, data_dir, "embeddings"))
