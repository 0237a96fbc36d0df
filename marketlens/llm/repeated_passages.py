"""Remove passages that occur earlier in the corpus, by levels of doubling length.

Windows of a few words are counted over all documents. A window seen once is
reported back to its document; the others alone are extended to twice their
length and counted again, until the wanted length is reached or none is left.
Of each repeated passage the first occurrence stays.

No level lists every position. Of the short windows inside each long one, only
the one with the least hash is counted. Equal long windows choose the same one,
so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text import (TextBlock, checkpointed, covered, mixed, read_table, repeated_in_row,
                                 text_blocks)

WINDOW_WORDS = 20
#: The first level's windows have at least this many words, if the wanted length has twice as many.
SHORTEST = 5


def _levels(window: int) -> list[int]:
    """Lengths that double up to ``window``, which is left out."""
    levels = []
    while window % 2 == 0 and window // 2 >= SHORTEST:
        window //= 2
        levels.insert(0, window)
    return levels


def _anchors(block: TextBlock, length: int, full: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows of ``length`` words, and for each window of ``full`` words its first
    word and the place, among those hashes, of the least one inside it."""
    hashes, first = block.windows(length)
    _, starts = block.windows(full)
    if not len(starts):
        return hashes, starts, starts
    place = np.searchsorted(first, starts)
    least, inside = hashes[place], place.copy()
    for i in range(1, full - length + 1):
        other = hashes[place + i]
        lower = other < least
        least = np.where(lower, other, least)
        inside = np.where(lower, place + i, inside)
    return hashes, starts, inside


def _hash_rows(ids: pa.Array, rows: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array(hashes.view(np.int64))],
                                      ["doc_id", "hash"])


def _lists(column: pa.Array, start: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of every entry of a column of lists."""
    part = column.slice(start, rows)
    counts = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(rows), counts), part.flatten().to_numpy(zero_copy_only=False).view(np.uint64)


def _listed(rows: np.ndarray, hashes: np.ndarray, list_rows: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """Which hashes stand in the list of their own row."""
    def key(r: np.ndarray, h: np.ndarray) -> np.ndarray:
        return mixed(r.astype(np.uint64) + np.uint64(1)) ^ h

    return np.isin(key(rows, hashes), key(list_rows, listed))


def _candidates(block: TextBlock, start: int, single: pa.Array, levels: list[int],
                window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every full window whose shorter ones of all ``levels`` were seen more than once."""
    full, starts = block.windows(window)
    rows, listed = block.word_rows[starts], _lists(single, start, block.rows)
    alone = np.zeros(len(starts), bool)
    for length in levels:
        hashes, _, inside = _anchors(block, length, window)
        alone |= _listed(rows, hashes[inside], *listed)
    return full[~alone], starts[~alone]


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: ``doc_id, n_words, n_removed, text``, the text being its kept words, spaced singly.

    A word goes if a window of ``window`` words covers it whose
    words also begin earlier: in a document with a smaller id, or earlier in the
    same one. All windows are judged on the input. Null and empty texts have no
    words and give an empty text. Ids are whole numbers and should not repeat;
    rows that share one count as the same document. Texts without an id stay whole
    and take nothing from others. Other columns are left out.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    hashed = f"doc_id {id_type}, hash bigint"

    def shorter(length: int, before: list[int]):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, block in text_blocks(batch["text"]):
                    hashes, starts, inside = _anchors(block, length, window)
                    if before:
                        _, left = _candidates(block, start, batch["single"], before, window)
                        inside = inside[np.isin(starts, left)]
                    chosen = np.unique(inside)
                    rows = block.word_rows[block.windows(length)[1][chosen]]
                    # Two rows are enough to say that a document repeats a window itself.
                    new, times = repeated_in_row(rows, hashes[chosen])
                    again = new & (times > 1)
                    yield _hash_rows(batch["doc_id"].slice(start, block.rows),
                                     np.concatenate([rows[new], rows[again]]),
                                     np.concatenate([hashes[chosen][new], hashes[chosen][again]]))
        return count

    def per_document(rows: DataFrame, name: str) -> DataFrame:
        # A document's list is no longer than its text.
        return rows.groupBy("doc_id").agg(F.collect_list("hash").alias(name))

    levels, seen_once = _levels(window), None
    texts = docs.withColumn("single", F.lit(None).cast("array<bigint>"))
    for i, length in enumerate(levels):
        last = i == len(levels) - 1
        counted = texts.mapInArrow(shorter(length, levels[:i]), hashed).groupBy("hash").agg(
            F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id"))
        if not last:
            counted = checkpointed(counted)
        once = counted.where("n = 1").select("doc_id", "hash")
        seen_once = once if seen_once is None else seen_once.unionByName(once)
        texts = docs.join(per_document(seen_once, "single"), "doc_id", "left")
        # The last level runs as part of the result, so that Spark moves the texts to their ids once for both.
        if not last and counted.where("n > 1").isEmpty():
            levels = levels[:i + 1]
            break

    def wholes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in text_blocks(batch["text"]):
                hashes, first = _candidates(block, start, batch["single"], levels, window)
                rows = block.word_rows[first]
                new, _ = repeated_in_row(rows, hashes)
                yield _hash_rows(batch["doc_id"].slice(start, block.rows), rows[new], hashes[new])

    original = per_document(texts.mapInArrow(wholes, hashed).groupBy("hash").agg(
        F.min("doc_id").alias("doc_id")), "original")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in text_blocks(batch["text"]):
                hashes, first = _candidates(block, start, batch["single"], levels, window)
                rows = block.word_rows[first]
                new, _ = repeated_in_row(rows, hashes)
                stays = new & _listed(rows, hashes, *_lists(batch["original"], start, block.rows))
                no_id = batch["doc_id"].slice(start, block.rows).is_null().to_numpy(zero_copy_only=False)
                gone = covered(first[~stays], window, len(block.word_rows)) & ~no_id[block.word_rows]
                counts = np.bincount(block.word_rows, minlength=block.rows)
                cuts = np.concatenate([[0], np.cumsum(counts)])
                kept = []
                for row, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    words = block.data[block.offsets[row]:block.offsets[row + 1]].tobytes().split()
                    if gone[a:b].any():
                        words = [w for w, out in zip(words, gone[a:b].tolist()) if not out]
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(start, block.rows), pa.array(counts, pa.int64()),
                     pa.array(np.bincount(block.word_rows[gone], minlength=block.rows), pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return (texts.join(original, "doc_id", "left")
            .mapInArrow(remove, f"doc_id {id_type}, n_words bigint, n_removed bigint, text string"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document, with a digest of what is kept."""
    kept = without_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
