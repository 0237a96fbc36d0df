"""Quality rules whose cutoffs follow the data of each language and source.

Each document gets a few shares, such as symbols per character. Their spread is
kept in quantile sketches per language and source. Sketches merge, so a group's
cutoffs can lean on those of its language, and these on those of all documents:
the more, the fewer documents it has. They also bound them, since in a source
with much junk the upper quartile is junk too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text import (TextBlock, checkpointed, covered, read_table, repeated_in_row,
                                 text_blocks)

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
#: Documents a group needs for cutoffs of its own; with fewer they are blended with those of its language.
MIN_GROUP = 200
SKETCH_SIZE = 400
#: A cutoff lies this many quartile distances above the upper quartile.
FENCE = 4.0

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals")


def _bytes_in(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOL = _bytes_in("#*$%&|<>")
_MARK = _bytes_in("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
_CAPITAL = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_NEWLINE = _bytes_in("\n")
_WORD_START = ~_bytes_in(" \t\n\v\f\r")
_WORD_START[0x80:0xC0] = False  # bytes that continue a character

#: Each share as numerator and denominator, with the least distance from quartile
#: to cutoff, so that a group of nearly equal documents rejects no small differences.
SHARES = {
    "symbols": ("n_symbols", "word_chars", 0.04),
    "marks": ("n_marks", "word_chars", 0.10),
    "capitals": ("n_capitals", "word_chars", 0.25),
    "repeated": ("n_repeat_words", "n_words", 0.10),
}


def _share(name: str) -> Column:
    part, whole, _ = SHARES[name]
    return F.try_divide(part, whole)


def _counts(block: TextBlock) -> dict[str, np.ndarray]:
    rows, n = block.word_rows, block.rows
    starts, ends = block.stretches(_NEWLINE)
    # A line counts only if a word starts in it.
    begins = np.searchsorted(block.words[0], starts)
    filled = begins < np.searchsorted(block.words[0], ends)
    lines = block.row_of(starts[filled])
    first_line, _ = repeated_in_row(lines, block.hashes(starts[filled], ends[filled]))
    hashes, first_word = block.windows(WINDOW)
    _, times = repeated_in_row(rows[first_word], hashes)
    repeated = covered(first_word[times > 1], WINDOW, len(rows))
    return {
        "n_words": np.bincount(rows, minlength=n),
        "word_chars": block.per_row(_WORD_START[block.data]),
        "n_symbols": block.per_row(_SYMBOL[block.data]),
        "n_dup_lines": np.bincount(lines[~first_line], minlength=n),
        "n_repeat_words": np.bincount(rows[repeated], minlength=n),
        "n_marks": block.per_row(_MARK[block.data]),
        "n_capitals": block.per_row(_CAPITAL[block.data]),
    }


def text_counts(docs: DataFrame) -> DataFrame:
    """Columns ``doc_id, lang, source`` and the counts of each whole text; a null text has none."""
    docs = docs.select("doc_id", "lang", "source", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_counts(block) for _, block in text_blocks(batch["text"])]
            columns = [np.concatenate([p[c] for p in parts]).astype(np.int64) if parts
                       else np.zeros(0, np.int64) for c in _COUNTS]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["lang"], batch["source"], *map(pa.array, columns)],
                ["doc_id", "lang", "source", *_COUNTS])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema.fields[:3])
    return docs.mapInArrow(count, f"{kept}, " + ", ".join(f"{c} bigint" for c in _COUNTS))


def cutoffs(counts: DataFrame, min_group: int = MIN_GROUP, fence: float = FENCE) -> DataFrame:
    """Columns ``lang, source`` and ``max_<share>`` for every group, nulls being a group too.

    Groups are summarised by partial sketches before any shuffle, so a source
    that holds most documents is no burden to one task. Only documents that
    pass the base rules count.

    No cutoff lies farther above its group's lower quartile than the language's
    cutoff above the language's, and so on for languages and all documents. Junk
    may thus fill up to three quarters of a source, but only a quarter of all.
    """
    passed = counts.where(~base_failed())
    sketched = checkpointed(passed.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(_share(name), F.lit(SKETCH_SIZE)).alias(name) for name in SHARES]))

    def merged(*keys: str) -> DataFrame:
        return sketched.groupBy(*keys).agg(
            F.sum("n").alias("_n"), *[F.kll_merge_agg_double(s).alias(f"_{s}") for s in SHARES])

    def quartiles(sketch: str) -> tuple[Column, Column]:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return low, high

    def own_limit(sketch: str, least: float) -> Column:
        low, high = quartiles(sketch)
        return high + F.greatest((high - low) * fence, F.lit(least))

    def limit(sketch: str, least: float, n: str, wider: Column, wider_sketch: str) -> Column:
        """The group's cutoff, given that of the wider group around it."""
        bound = wider + (quartiles(sketch)[0] - quartiles(wider_sketch)[0])
        own = F.least(own_limit(sketch, least), bound)
        return F.when(F.col(n) >= min_group, own).otherwise(wider + (own - wider) * F.col(n) / min_group)

    overall = merged().select(*[F.col(f"_{s}").alias(f"_all_{s}") for s in SHARES])
    # One row per language.
    by_lang = merged("lang").crossJoin(overall).select(
        F.col("lang").alias("_lang"), *[f"_{s}" for s in SHARES],
        *[limit(f"_{s}", least, "_n", own_limit(f"_all_{s}", least), f"_all_{s}").alias(f"_max_{s}")
          for s, (_, _, least) in SHARES.items()])
    return (sketched.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")))
            .select("lang", "source", *[limit(s, least, "n", F.col(f"_max_{s}"), f"_{s}").alias(f"max_{s}")
                                        for s, (_, _, least) in SHARES.items()]))


def base_failed() -> Column:
    """Too few words, or too many of them in windows that repeat."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def judge(docs: DataFrame, **options) -> DataFrame:
    """Per document: its counts, ``base_failed`` and ``kept``.

    A document is kept if it passes the base rules and none of its shares lies
    above its group's cutoff. Empty and null texts fail the base rules. Columns
    other than ``doc_id, lang, source, text`` are left out. Rows with equal
    values get equal verdicts; an empty table gives no rows.
    """
    counts = checkpointed(text_counts(docs))
    limits = cutoffs(counts, **options).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    within = F.lit(True)
    for name in SHARES:
        within &= F.coalesce(_share(name) <= F.col(f"max_{name}"), F.lit(True))
    joined = counts.join(limits, F.col("lang").eqNullSafe(F.col("_lang"))
                         & F.col("source").eqNullSafe(F.col("_source")), "left")
    return joined.select("doc_id", *_COUNTS[:5], base_failed().alias("base_failed"),
                         (~base_failed() & within).alias("kept"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge(read_table(spark, data_dir, "documents"))
