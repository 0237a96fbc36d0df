"""Which corpus filters do work that no other filter does, whatever their order.

Word counts come from a sparse document-term matrix. Texts are cut into shards;
each shard lists its distinct words once, a dictionary over all shards gives every
word one number, and the shard's rows are held in compressed sparse form with those
numbers. A row's sum is a text's length in words, its number of entries the
distinct words. With the other conditions each document gets a set of filters that it fails,
and the 32 possible sets are all that the 120 orders of five filters need.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.text import join_per_key, read_table, stored, text_blocks

#: Text of one matrix shard; a longer document has a shard of its own.
SHARD_BYTES = 1 << 20
#: Shards are read in whole files, so this bounds what a task holds.
SHARDS_PER_FILE = 128
#: The filters: too short, repetitive, too many capitals, symbols, copy of an earlier text.
FILTERS = "ABCDE"


def _local_shards(docs: DataFrame, carried: list[str]) -> DataFrame:
    """Shards with the document rows, the matrix over the shard's own words, and those words."""
    docs = docs.select(*carried, "text")
    rows = T.ArrayType(T.StructType([docs.schema[c] for c in carried]))
    schema = T.StructType([T.StructField("shard", T.LongType()), T.StructField("rows", rows),
                           *T.StructType.fromDDL("starts array<int>, columns array<int>, counts array<int>, "
                                                 "words array<binary>").fields])

    def one_list(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, block in text_blocks(batch["text"], size=SHARD_BYTES):
                begins, ends = block.words
                _, first, column = np.unique(block.word_hashes, return_index=True, return_inverse=True)
                entries, counts = np.unique(block.word_rows * max(1, len(first)) + column, return_counts=True)
                entry_rows, columns = np.divmod(entries, max(1, len(first)))
                starts = np.searchsorted(entry_rows, np.arange(block.rows + 1))
                data = block.data.tobytes()
                words = [data[a:b] for a, b in zip(begins[first].tolist(), ends[first].tolist())]
                held = batch.slice(start, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard], pa.int64()),
                     one_list(pa.StructArray.from_arrays([held[c] for c in carried], carried)),
                     *[one_list(pa.array(a, pa.int32())) for a in (starts, columns, counts)],
                     one_list(pa.array(words, pa.binary()))],
                    ["shard", "rows", "starts", "columns", "counts", "words"])
                shard += 1

    return docs.mapInArrow(build, schema)


def _word_numbers(shards: DataFrame, bits: int) -> tuple[Callable[[Column], Column], DataFrame]:
    """A number for every word of all shards, as an expression, and the dictionary ``word, term``.

    A word's number is its hash, so shards are encoded where they lie. The dictionary
    shows which words share a hash. With 63 bits that hardly happens, and all but one of them
    get negative numbers of their own.
    """
    def hashed(word: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(word), 64 - bits)

    words = shards.select(F.explode("words").alias("word")).distinct()
    terms = words.select("word", hashed(F.col("word")).alias("term"))
    shared = [r.term for r in terms.groupBy("term").agg(F.count(F.lit(1)).alias("n")).where("n > 1").collect()]
    if not shared:
        return hashed, terms
    least, others = {}, []
    for row in terms.where(F.col("term").isin(shared)).orderBy("word").collect():
        if least.setdefault(row.term, row.word) is not row.word:
            others.append(row.word)
    own = F.create_map(*[F.lit(v) for i, word in enumerate(others) for v in (bytes(word).hex(), -1 - i)])

    def number(word: Column) -> Column:
        return F.coalesce(F.try_element_at(own, F.lower(F.hex(word))).cast("bigint"), hashed(word))

    return number, words.select("word", number(F.col("word")).alias("term"))


def document_term_matrix(docs: DataFrame, carried: list[str], bits: int = 63) -> tuple[DataFrame, DataFrame]:
    """The matrix in shards, and the dictionary ``word, term`` of its columns.

    Row ``i`` of a shard stands for the document in ``rows[i]``, which holds its
    ``carried`` columns; its entries are ``terms`` and ``counts`` from ``starts[i]``
    to ``starts[i + 1]``. Words are bytes, case-sensitive. Repeated rows have a
    matrix row each; a null or empty text has an empty one.
    """
    shards = stored(_local_shards(docs, carried), SHARDS_PER_FILE)
    number, dictionary = _word_numbers(shards, bits)
    terms = F.transform("columns", lambda column: number(F.get("words", column)))
    return shards.select("shard", "rows", "starts", "counts", terms.alias("terms")), dictionary


def word_totals(matrix: DataFrame) -> DataFrame:
    """Per document its carried columns, ``n_words`` (row sum) and ``n_distinct`` (entries of the row)."""
    carried = matrix.schema["rows"].dataType.elementType.names

    def totals(row: Column, i: Column) -> Column:
        start, size = F.get("starts", i), F.get("starts", i + 1) - F.get("starts", i)
        n_words = F.aggregate(F.slice("counts", start + 1, size), F.lit(0).cast("bigint"), lambda n, count: n + count)
        return F.struct(*[row[c].alias(c) for c in carried], n_words.alias("n_words"),
                        size.cast("bigint").alias("n_distinct"))

    return matrix.select(F.inline(F.transform("rows", totals)))


def failed_filters(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, part, fails``: the filters it fails as bits, filter A being bit 0.

    A: under 200 words. B: distinct words under half of all. C: over 2% of the
    characters are capitals A to Z. D: any of ``#$%&*|``. E: a row with a smaller
    ``doc_id`` has the same text. A null text counts as an empty one. ``part`` is the
    source, empty for null. Rows without an id never fail E.
    """
    text = F.coalesce("text", F.lit(""))
    flagged = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text)).alias("capitals"),
        text.rlike("[#$%&*|]").alias("symbols"), F.unhex(F.sha2(text, 256)).alias("digest"))
    matrix, _ = document_term_matrix(flagged, ["doc_id", "part", "capitals", "symbols", "digest"])
    counted = stored(word_totals(matrix))
    earliest = counted.groupBy("digest").agg(F.min("doc_id").alias("earliest"))
    conditions = [F.col("n_words") < 200, 100 * F.col("n_distinct") < 50 * F.col("n_words"), F.col("capitals"),
                  F.col("symbols"), F.coalesce(F.col("doc_id") > F.col("earliest"), F.lit(False))]
    bits = [F.when(c, F.lit(1 << i)).otherwise(0) for i, c in enumerate(conditions)]
    return join_per_key(counted, earliest, "digest").select("doc_id", "part", sum(bits[1:], bits[0]).alias("fails"))


def _steps() -> list[dict]:
    """Every step of every order, with the filters before it and its own as bits."""
    steps = []
    for order in permutations(range(len(FILTERS))):
        for i, own in enumerate(order):
            steps.append({"filter_order": "".join(FILTERS[f] for f in order), "step": i + 1,
                          "before": sum(1 << f for f in order[:i]), "own": 1 << own})
    return steps


def _documents(groups: Column, count: str, chosen) -> Column:
    """Sum of ``count`` over the groups of documents whose set of failed filters is ``chosen``."""
    return F.aggregate(F.filter(groups, lambda g: chosen(g["fails"])), F.lit(0).cast("bigint"),
                       lambda total, g: total + g[count])


def order_effects(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What each step of every order of the filters does to each part.

    ``failed`` comes from :func:`failed_filters`. ``labels`` marks good and toxic
    documents; documents without a label count as neither, and of repeated labels one
    mark is enough. An empty table gives no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.when(F.col("quality") == 1, 1)).alias("good"),
                                         F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic"))
    groups = (failed.join(marks, "doc_id", "left").groupBy("part", "fails")
              .agg(F.count(F.lit(1)).alias("n"), F.count("good").alias("good"), F.count("toxic").alias("toxic")))
    # At most one group for each of the 32 sets of filters.
    parts = groups.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("groups"))
    steps = parts.select("part", "groups", F.inline(F.from_json(
        F.lit(json.dumps(_steps())), "array<struct<filter_order string, step int, before int, own int>>")))
    groups, before, own = F.col("groups"), F.col("before"), F.col("own")

    def removed(fails: Column) -> Column:
        return (fails.bitwiseAND(before) == 0) & (fails.bitwiseAND(own) != 0)

    # Each filter that a document fails comes first among them in an equal part of all orders.
    shares = F.aggregate(F.filter(groups, lambda g: g["fails"].bitwiseAND(own) != 0), F.lit(0).cast("bigint"),
                         lambda total, g: total + g["n"] * (F.lit(120) / F.bit_count(g["fails"])).cast("bigint"))
    return steps.select(
        "part", "filter_order", "step",
        _documents(groups, "n", lambda f: f.bitwiseAND(before.bitwiseOR(own)) == 0).alias("kept"),
        _documents(groups, "n", removed).alias("removed"),
        _documents(groups, "n", lambda f: (f.bitwiseAND(before) != 0) & (f.bitwiseAND(own) != 0)).alias("redundant"),
        _documents(groups, "n", lambda f: f == own).alias("unique_fails"),
        _documents(groups, "good", removed).alias("good_lost"),
        _documents(groups, "toxic", removed).alias("toxic_lost"),
        shares.alias("shapley"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effects of all orders of the five filters on each source of the corpus."""
    return order_effects(failed_filters(read_table(spark, data_dir, "documents")),
                         read_table(spark, data_dir, "labels"))
