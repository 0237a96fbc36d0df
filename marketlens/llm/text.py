"""Shared pieces of the text operators: words, hashes, table access, joins on hot keys.

A word is a maximal run of characters other than space and the five ASCII
control characters from tab to carriage return. All of these are single bytes
in UTF-8, so words are found in the bytes of a whole column at once.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Text handled at once in a task; a longer document is handled alone.
BLOCK_BYTES = 1 << 17

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the shared folder in ``spark.checkpoint.dir``. Without it, only a local session gets a temporary one."""
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder and not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="marketlens-"))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, without its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """``df`` written to a new Parquet folder beside the checkpoints and read back: compact, without lineage.

    Set ``rows_per_file`` for rows of a megabyte or so, since a file is read in batches of thousands.
    """
    ensure_checkpoint_dir(df.sparkSession)
    path = f"{df.sparkSession.sparkContext.getCheckpointDir().rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit mix in which every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < length:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(max(length, BLOCK_BYTES), base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


@dataclass
class TextBlock:
    """Neighbouring rows of a text column as one run of UTF-8 bytes; a null text is empty."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _sums(self) -> np.ndarray:
        up, _ = _power_tables(len(self.data))
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * up[:len(self.data)], out=sums[1:])
        return sums

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each stretch of bytes; the same bytes hash alike anywhere."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        _, down = _power_tables(len(self.data))
        return mixed((self._sums[ends] - self._sums[starts]) * down[starts])

    def stretches(self, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of bytes not in ``apart``, cut at row ends."""
        inside = ~apart[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        before, after = np.ones_like(inside), np.ones_like(inside)
        before[1:] = ~inside[:-1]
        after[:-1] = ~inside[1:]
        starts = np.flatnonzero(inside & (before | edge[:-1]))
        ends = np.flatnonzero(inside & (after | edge[1:])) + 1
        return starts, ends

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return self.stretches(_IS_SPACE)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    @cached_property
    def word_rows(self) -> np.ndarray:
        return self.row_of(self.words[0])

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(*self.words)

    def per_row(self, marks: np.ndarray) -> np.ndarray:
        """How many of the marked bytes each row has."""
        sums = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(marks, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``length`` words within a row, and each one's first word."""
        hashes, rows = self.word_hashes, self.word_rows
        n = len(hashes) - length + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        out = hashes[:n].copy()
        for i in range(1, length):
            out *= _BASE
            out += hashes[i:i + n]
        first = np.flatnonzero(rows[:n] == rows[length - 1:])
        return mixed(out[first]), first


def text_blocks(column: pa.Array, lower: bool = False,
                size: int = BLOCK_BYTES) -> Iterator[tuple[int, TextBlock]]:
    """Cut a text column into blocks of about ``size`` bytes, each with the number of its first row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        end = min(max(end, start + 1), len(column))
        part = data[offsets[start]:offsets[end]]
        yield start, TextBlock(_LOWER[part] if lower else part, offsets[start:end + 1] - offsets[start])
        start = end


def repeated_in_row(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items of rows: whether each is the first of its kind in its row, and how often it is there."""
    if not len(rows):
        return np.zeros(0, bool), np.zeros(0, np.int64)
    keys = mixed(rows.astype(np.uint64) + np.uint64(1)) ^ hashes
    _, first, kind, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(rows), bool)
    is_first[first] = True
    return is_first, times[kind]


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a run of ``length`` words that begins at one of ``starts``."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + length, -1)
    return np.cumsum(steps[:-1]) > 0


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join rows with a table of one row per key that was just aggregated by that key.

    Joining on the key alone would reuse the aggregate's partitioning, and
    Spark can split a hot key's rows over several tasks only where both sides
    of a join are shuffled for it. The second join column asks for that.
    """
    shard = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 20))
    return (rows.withColumn("_shard", shard)
            .join(per_key.withColumn("_shard", shard), [key, "_shard"], how)
            .drop("_shard"))
