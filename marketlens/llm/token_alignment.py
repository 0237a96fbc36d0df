"""Align the tokens of two tokenizers, to carry a vocabulary or a model's scores from one to the other.

Copies are tokenized once: documents are grouped by their full text, each distinct
text is aligned, and its links count as often as the text occurs.

Two tokens are linked where their bytes end at the same place. The shorter one
is then the end of the longer one, so the number of different linked pairs has a
bound that the two vocabularies set: at most one partner for each possible ending of each token.
Their counts therefore fit in memory whatever the size of the corpus.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text import byte_letters, join_per_key, read_table, stored

#: Words whose alignment a task keeps at hand; beyond that it starts afresh.
KEPT_WORDS = 300_000
#: How the byte-level tokenizer cuts a text before it merges bytes.
WORD_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space beside other white space, where tokens may reach over the edge of a word.
_WIDE_GAP = re.compile(r"(?:^|\s) | (?:\s|$)")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


#: What is known of a stretch of text: its numbers of tokens (the first tokenizer's in the upper 32 bits), the
#: linked pairs as unsigned 32-bit numbers (first id in the upper half), and its groups as text, each with a semicolon.
Aligned = tuple[int, bytes, bytes]
NOTHING: Aligned = (0, b"", b"")


class Aligner:
    """Tokenizes texts both ways and finds the places where both end a token.

    Both start a new token at a space between two words, so a word's tokens are the same
    wherever it stands, and a task works them out once. Texts with wider gaps are read whole.

    ``byte_level`` is the JSON of a byte-level tokenizer whose ids follow the order of its
    merges, ``pieces`` the model of one that marks spaces and falls back to bytes.
    Special tokens' names in a text are plain text.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        spec = json.loads(byte_level)
        special = {t["id"] for t in spec["added_tokens"]}
        bytes_of = {letter: bytes([b]) for b, letter in byte_letters().items()}
        ranks = {b"".join(map(bytes_of.__getitem__, token)): i
                 for token, i in spec["model"]["vocab"].items() if i not in special}
        self._a = Encoding("byte level", pat_str=WORD_PARTS, mergeable_ranks=ranks, special_tokens={})
        self._b = SentencePieceProcessor(model_proto=pieces)
        self._b_bytes = []
        for i in range(self._b.get_piece_size()):
            piece = self._b.id_to_piece(i)
            byte = _BYTE_PIECE.fullmatch(piece) if self._b.is_byte(i) else None
            self._b_bytes.append(bytes([int(byte[1], 16)]) if byte else piece.replace("\u2581", " ").encode())
        self._a_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self._a_lengths[list(ranks.values())] = [len(t) for t in ranks]
        self._b_lengths = np.array([len(t) for t in self._b_bytes])
        self._known: dict[str, Aligned | None] = {}
        # How each id is written, inside a group's half and at its end.
        n_a, n_b = len(self._a_lengths), len(self._b_bytes)
        self._written = [b"%d%s" % (i, after) for n, marks in ((n_a, (b",", b"|")), (n_b, (b",", b";")))
                         for after in marks for i in range(n)]

    def _align(self, text: str, cuts: np.ndarray) -> list[Aligned] | None:
        """The text with a space before it, in parts that end at the given byte positions.

        Both tokenizers must end a token at each of them. None if the pieces don't
        give the text back byte by byte.
        """
        pieces = self._b.encode(text)
        if b"".join(map(self._b_bytes.__getitem__, pieces)) != b" " + text.encode():
            return None
        a, b = self._a.encode_to_numpy(" " + text).astype(np.int64), np.array(pieces, np.int64)
        a_ends, b_ends = np.cumsum(self._a_lengths[a]), np.cumsum(self._b_lengths[b])
        partner = np.searchsorted(b_ends, a_ends)
        a_last = b_ends[partner] == a_ends
        b_last = np.zeros(len(b), bool)
        b_last[partner[a_last]] = True
        # A group's first half moves past the second halves before it, its second half past its first.
        a_stops, b_starts = np.flatnonzero(a_last) + 1, np.concatenate([[0], np.flatnonzero(b_last) + 1])
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + b_starts[np.cumsum(a_last) - a_last]] = a + a_last * len(self._a_lengths)
        order[np.arange(len(b)) + a_stops[np.cumsum(b_last) - b_last]] = (
            2 * len(self._a_lengths) + b + b_last * len(self._b_bytes))
        written = list(map(self._written.__getitem__, order.tolist()))
        links = (a[a_last] << 16 | b[b_last]).astype("<u4").tobytes()
        a_cuts, b_cuts = np.searchsorted(a_ends, cuts) + 1, np.searchsorted(b_ends, cuts) + 1
        link_cuts = 4 * np.searchsorted(a_stops, a_cuts, side="right")
        parts, i, j, k = [], 0, 0, 0
        for to_a, to_b, to_link in zip(a_cuts.tolist(), b_cuts.tolist(), link_cuts.tolist()):
            parts.append(((to_a - i) << 32 | (to_b - j), links[k:to_link], b"".join(written[i + j:to_a + to_b])))
            i, j, k = to_a, to_b, to_link
        return parts

    def _whole(self, text: str) -> Aligned | None:
        parts = self._align(text, np.array([len(text.encode()) + 1]))
        return parts and parts[0]

    def _learn(self, words: list[str]) -> None:
        """Align new words in one go; if the pieces don't give one of them back, its half is tried again."""
        parts = self._align(" ".join(words), np.cumsum([len(w.encode()) + 1 for w in words]))
        if parts is None and len(words) > 1:
            self._learn(words[::2])
            self._learn(words[1::2])
        else:
            self._known.update(zip(words, parts or [None]))

    def align(self, texts: list[str]) -> list[Aligned]:
        """Alignment of each text, read with a space before it."""
        if len(self._known) > KEPT_WORDS:
            self._known.clear()
        split = [None if _WIDE_GAP.search(text) else text.split(" ") for text in texts]
        new = set().union(*filter(None, split)).difference(self._known)
        if new:
            self._learn(list(new))
        found = []
        for text, words in zip(texts, split):
            if words is None:
                found.append(self._whole(text) or NOTHING)
                continue
            parts = [self._known[w] for w in words]
            found.append(NOTHING if None in parts else (
                sum([p[0] for p in parts]), b"".join([p[1] for p in parts]), b"".join([p[2] for p in parts])))
        return found


def _in_blocks(column: pa.Array) -> Iterator[list[str]]:
    """Texts of a column, about a million characters at a time."""
    block, size = [], 0
    for text in column:
        block.append(text.as_py())
        size += len(block[-1])
        if size > 1_000_000:
            yield block
            block, size = [], 0
    yield block


def aligned_texts(docs: DataFrame, byte_level_file: str, pieces_file: str, digest: bool = False) -> DataFrame:
    """Each distinct text once: ``digest, copies, n_a, n_b, n_links, links, groups``.

    ``digest`` is the SHA-256 of the text. ``groups`` writes the token ids between
    places where both tokenizers end a token, like ``a1,a2|b1;a3|b2,b3``; with ``digest``
    as an argument its SHA-256 comes instead. ``links`` holds the linked pairs as
    unsigned 32-bit numbers. Null and empty texts are left out.
    """
    with open(byte_level_file, encoding="utf-8") as f:
        byte_level = f.read()
    with open(pieces_file, "rb") as f:
        pieces = f.read()
    texts = docs.where("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level, pieces)
        for batch in batches:
            found = [a for block in _in_blocks(batch["text"]) for a in aligner.align(block)]
            tokens = np.array([n for n, _, _ in found], np.int64)
            groups = [g[:-1] for _, _, g in found]
            yield pa.RecordBatch.from_arrays(
                [batch["digest"], batch["copies"], pa.array(tokens >> 32), pa.array(tokens & 0xFFFFFFFF),
                 pa.array([len(p) // 4 for _, p, _ in found], pa.int64()),
                 pa.array([p for _, p, _ in found], pa.binary()),
                 pa.array([sha256(g).hexdigest() if g and digest else g.decode() for g in groups], pa.string())],
                ["digest", "copies", "n_a", "n_b", "n_links", "links", "groups"])

    return texts.select(F.unhex(F.sha2("text", 256)).alias("digest"), "copies", "text").mapInArrow(
        align, "digest binary, copies bigint, n_a bigint, n_b bigint, n_links bigint, links binary, groups string")


def _flat_links(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All links of a batch in turn, and how many each text has."""
    texts = column.to_pylist()
    return np.frombuffer(b"".join(texts), "<u4"), np.array([len(t) // 4 for t in texts], np.int64)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the whole corpus hold each pair: ``a, b, links``, copies of texts included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, sizes = _flat_links(batch["links"])
            pairs, place = np.unique(pairs, return_inverse=True)
            totals = np.zeros(len(pairs), np.int64)
            np.add.at(totals, place, np.repeat(batch["copies"].to_numpy(), sizes))
            yield pa.RecordBatch.from_arrays(
                [pa.array((pairs >> 16).astype(np.int32)), pa.array((pairs & 0xFFFF).astype(np.int32)),
                 pa.array(totals)], ["a", "b", "links"])

    return (aligned.select("links", "copies").mapInArrow(count, "a int, b int, links bigint")
            .groupBy("a", "b").agg(F.sum("links").alias("links")))


def _with_counts(aligned: DataFrame, counts: pa.Table) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to aligned texts."""
    a, b, links = (counts[c].to_numpy() for c in ("a", "b", "links"))
    order = np.lexsort((b, a))
    a, b, links = a[order], b[order], links[order]
    most = np.zeros(1 << 16, np.int64)
    np.maximum.at(most, b, links)
    table = aligned.sparkSession.sparkContext.broadcast(
        ((a.astype(np.uint32) << np.uint32(16)) | b.astype(np.uint32), links, links == most[b]))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, totals, best = table.value
        for batch in batches:
            found, sizes = _flat_links(batch["links"])
            place, cuts = np.searchsorted(pairs, found), np.concatenate([[0], np.cumsum(sizes)])
            sums = [np.concatenate([[0], np.cumsum(values[place])])[cuts] for values in (best, totals)]
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in ("digest", "n_a", "n_b", "n_links", "groups")],
                 *[pa.array(np.diff(s).astype(np.int64)) for s in sums]],
                ["digest", "n_a", "n_b", "n_links", "groups", "n_best", "count_sum"])

    return aligned.select("digest", "n_a", "n_b", "n_links", "groups", "links").mapInArrow(
        add, "digest binary, n_a bigint, n_b bigint, n_links bigint, groups string, n_best bigint, count_sum bigint")


def alignment_measures(docs: DataFrame, byte_level_file: str, pieces_file: str, digest: bool = False) -> DataFrame:
    """Per document the numbers of tokens, groups and links, and how usual its links are.

    ``n_best`` counts the links whose pair is the most frequent one of its second
    token in the corpus, ties included; ``count_sum`` adds up the frequencies of
    all its pairs. Every row counts, repeated ones too. Texts that are null, empty or not
    given back byte by byte have no tokens: zeros and empty ``groups``.
    Other columns are left out; an empty table gives no rows.
    """
    aligned = stored(aligned_texts(docs, byte_level_file, pieces_file, digest))
    measures = _with_counts(aligned, pair_counts(aligned).toArrow())
    rows = docs.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))

    def filled(column: str):
        return F.coalesce(column, F.lit(0).cast("bigint")).alias(column)

    return join_per_key(rows, measures, "digest", "left").select(
        "doc_id", filled("n_a"), filled("n_b"), filled("n_links").alias("n_groups"), filled("n_links"),
        filled("n_best"), filled("count_sum"), F.coalesce("groups", F.lit("")).alias("groups"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of a byte-level and a word-piece tokenizer over all documents, with a digest of the groups."""
    folder = os.environ["TOKENIZER_DIR"]
    measures = alignment_measures(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                  os.path.join(folder, "piece_bpe_32k.model"), digest=True)
    return measures.withColumnRenamed("groups", "groups_sha256")
