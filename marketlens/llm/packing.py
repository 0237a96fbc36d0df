"""Pack tokenized documents into training sequences of a fixed length.

Documents are cut only where they are longer than a sequence. Pieces are
packed online by bounded-space best fit: a task keeps a fixed number of open
sequences in a bitset keyed by free space, puts each piece into the fullest
one that takes it, and closes the fullest when a new one would be too many.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlens.llm.text import byte_letters, read_table, stored

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 1024
#: Tokens that one packing task gets: what stays open at its end is then a small part.
TOKENS_PER_TASK = 50_000_000
END_OF_TEXT = 0
#: Words whose ids a task keeps at hand; beyond that it starts afresh.
KEPT_WORDS = 300_000

_LETTERS_THEN_MARKS = re.compile(r"([^\W\d_]+)([!-/:-@\[-`{-~]*)")


class WordIds(dict):
    """Token ids of words, as bytes of unsigned 32-bit numbers, worked out when first asked for.

    It serves tokenizers that drop white space and split text into runs of
    letters, digits or marks, so that a text's ids are those of its words in
    turn. Plain Latin words go straight to the vocabulary's merges, which
    saves most of the time; any other word takes the tokenizer's full path.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_str(spec)
        self._merge = self._tokenizer.model.tokenize
        self._letters = byte_letters()

    def _of_letters(self, word: str) -> bytes | None:
        low = unicodedata.normalize("NFC", word).lower()
        if not low.isalpha() or max(low) > "\u024f":
            return None
        tokens = self._merge(low if low.isascii() else low.encode().decode("latin-1").translate(self._letters))
        return np.array([t.id for t in tokens], "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        parts = _LETTERS_THEN_MARKS.fullmatch(text)
        ids = None
        if parts and parts[2]:
            ids = self[parts[1].encode()] + self[parts[2].encode()]
        elif parts:
            ids = self._of_letters(text)
        if ids is None:
            ids = np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def of_text(self, text: bytes | None) -> bytes:
        if len(self) > KEPT_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split())) if text else b""


def token_pieces(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS,
                 end_id: int = END_OF_TEXT, digest: bool = False) -> DataFrame:
    """Pieces ``doc_id, piece, start, length, ids`` of every document.

    ``ids`` holds little-endian unsigned 32-bit token ids; with ``digest`` their
    CRC-32 comes instead, as ``ids_crc32``. Each document ends in ``end_id``; an
    empty or null text is that id alone. The tokenizer file is read here and
    sent along, so executors need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    last, step = np.array([end_id], "<u4").tobytes(), 4 * sequence_tokens
    ids_field = ("ids_crc32", pa.int64(), "bigint") if digest else ("ids", pa.binary(), "binary")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = WordIds(spec)
        for batch in batches:
            rows, pieces, starts, lengths, ids = [], [], [], [], []
            for row, text in enumerate(batch["text"].cast(pa.large_binary())):
                tokens = ids_of.of_text(text.as_py()) + last
                for piece, start in enumerate(range(0, len(tokens), step)):
                    part = tokens[start:start + step]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start // 4)
                    lengths.append(len(part) // 4)
                    ids.append(zlib.crc32(part) if digest else part)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, ids_field[1])],
                ["doc_id", "piece", "start", "length", ids_field[0]])

    return docs.select("doc_id", "text").mapInArrow(
        tokenize, f"doc_id {id_type}, piece int, start bigint, length bigint, {ids_field[0]} {ids_field[2]}")


class OpenSequences:
    """Best fit over a bounded number of open sequences."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.by_free: dict[int, list[int]] = {}
        self.free_bits = 0
        self.open = 0
        self.opened = 0

    def _take(self, free: int) -> int:
        stack = self.by_free[free]
        sequence = stack.pop()
        if not stack:
            self.free_bits &= ~(1 << free)
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset for a piece of ``length`` tokens."""
        fitting = self.free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open >= self.limit:
                # The fullest open sequence has the least free space: the lowest set bit.
                self._take((self.free_bits & -self.free_bits).bit_length() - 1)
            free, sequence = self.capacity, self.opened
            self.opened += 1
        if free > length:
            self.by_free.setdefault(free - length, []).append(sequence)
            self.free_bits |= 1 << (free - length)
            self.open += 1
        return sequence, self.capacity - free


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS,
         open_sequences: int = OPEN_SEQUENCES, tokens_per_task: int = TOKENS_PER_TASK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id, piece, length``.

    Every other column passes through. No piece may be longer than a sequence.
    Pieces are dealt to tasks by a hash of document and piece, and come in hash
    order there, so a task that runs again packs them the same way. ``pieces``
    is read twice; pass a stored table if it is costly.
    """
    total = pieces.agg(F.sum("length")).first()[0] or 0
    tasks = max(1, round(total / tokens_per_task))
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()),
                         StructField("offset", LongType())])
    order = F.xxhash64("piece", "doc_id")
    dealt = (pieces.repartition(tasks, "doc_id", "piece")
             .sortWithinPartitions(order, "doc_id", "piece"))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        base = TaskContext.get().partitionId() << 40
        bins = OpenSequences(sequence_tokens, open_sequences)
        for frame in frames:
            placed = np.array([bins.place(n) for n in frame["length"].tolist()],
                              dtype=np.int64).reshape(-1, 2)
            yield frame.assign(sequence_id=placed[:, 0] + base, offset=placed[:, 1])

    return dealt.mapInPandas(place, schema)


def packed_pieces(docs: DataFrame, tokenizer_file: str, digest: bool = False) -> DataFrame:
    """Every piece of ``docs`` with its ids, or their digest, and its place in a sequence.

    Only numbers and lengths of pieces go through the packing tasks; their places
    are joined back. Repeated rows are packed as often as they come. An empty
    table gives no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, digest=digest)
                    .withColumn("_number", F.monotonically_increasing_id()))
    places = pack(pieces.select("doc_id", "piece", "length", "_number")).select("_number", "sequence_id", "offset")
    return pieces.join(places, "_number").drop("_number")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a digest of its ids."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_file, digest=True)
