"""Language of web pages by Bayes' rule over several kinds of evidence.

The text speaks through the likelihood of its byte triples in each language.
The language that the markup declares counts by how well such declarations
agreed with texts so far. The host gives a prior, smoothed by that of its
address suffix, which is smoothed by that of all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text import checkpointed, join_per_key, read_table
from marketlens.llm.url_filter import address_parts

BUCKETS = 4096
#: Neighbouring triples overlap, so each counts as a part of an independent one.
TRIPLE_WEIGHT = 0.3
#: Pages that a prior counts for when it smooths the next finer one.
PRIOR_PAGES = 5.0

_MARKUP = re.compile(r"(?is)<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^>]*>".encode())


def _triples(text: bytes) -> np.ndarray:
    """Bucket of every run of three bytes; digits and white space count as one kind of gap."""
    data = np.frombuffer(text.lower(), np.uint8)
    data = np.where(data < 0x41, 0x20, data).astype(np.uint32)
    return ((data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * np.uint32(2654435761) >> np.uint32(20)) % BUCKETS


def train(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and log-probabilities of byte triples, from the whole texts of all labelled documents.

    ``docs`` has ``text`` and ``lang``, with few distinct languages. What comes
    to the driver is one count for each language and bucket.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.large_binary())):
                if len(text := text.as_py()) > 2:
                    found = np.bincount(_triples(text), minlength=BUCKETS)
                    totals[lang] = totals.get(lang, 0) + found
        for lang, found in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * BUCKETS), pa.array(range(BUCKETS), pa.int32()), pa.array(found, pa.int64())],
                ["lang", "bucket", "n"])

    rows = (docs.select("lang", "text").where("lang is not null and text is not null")
            .mapInArrow(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n")).collect())
    languages = sorted({r[0] for r in rows})
    counts = np.full((len(languages), BUCKETS), 0.5)
    for lang, bucket, n in rows:
        counts[languages.index(lang), bucket] += n
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def text_evidence(pages: DataFrame, model: np.ndarray) -> DataFrame:
    """``page_id``, ``url``, the ``declared`` language, log-likelihoods and their shares per language."""
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    pages = pages.select("page_id", "url", F.coalesce(declared, F.lit("")).alias("declared"), "html")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros((batch.num_rows, len(model)))
            for row, html in enumerate(batch["html"].fill_null("").cast(pa.large_binary())):
                text = _MARKUP.sub(b" ", html.as_py())
                if len(text) > 2:
                    scores[row] = TRIPLE_WEIGHT * (model @ np.bincount(_triples(text), minlength=BUCKETS))
            scores -= scores.max(axis=1, keepdims=True)
            shares = np.exp(scores)
            shares /= shares.sum(axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(list(scores), pa.list_(pa.float64())),
                 pa.array(list(shares), pa.list_(pa.float64()))],
                ["page_id", "url", "declared", "scores", "shares"])

    return pages.mapInArrow(weigh, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, "
                                   "declared string, scores array<double>, shares array<double>")


def identify(pages: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """Per page: ``page_id, lang, probability, text_lang, declared``.

    Needs ``page_id``, ``url`` and ``html``; other columns are left out. Where
    the text is null or empty, host and markup decide. A null address counts as
    an empty host. Each page's own text is taken out of the statistics that
    judge it. Without languages to choose from, ``lang`` is null.
    """
    if not languages:
        none = F.lit(None)
        return pages.select("page_id", none.cast("string").alias("lang"), none.cast("double").alias("probability"),
                            none.cast("string").alias("text_lang"), F.lit("").alias("declared"))
    host, _ = address_parts(F.col("url"))
    rows = checkpointed(text_evidence(pages, model).withColumn("host", host)
                        .withColumn("suffix", F.substring_index("host", ".", -1)).drop("url"))
    n = range(len(languages))

    def totals(key: str) -> DataFrame:
        return rows.groupBy(key).agg(F.array(*[F.sum(F.col("shares")[i]) for i in n]).alias(f"by_{key}"))

    overall = rows.agg(*[F.sum(F.col("shares")[i]) for i in n]).first()
    pages_in_all = sum(x or 0.0 for x in overall) or 1.0
    base = [((x or 0.0) + 1) / (pages_in_all + len(languages)) for x in overall]
    joined = rows
    for key in ("host", "suffix", "declared"):
        joined = join_per_key(joined, totals(key), key)

    names = np.array(languages)

    def fuse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prior = np.array(base)
        for batch in batches:
            scores, shares, host, suffix, declared = (
                batch[c].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(base))
                for c in ("scores", "shares", "by_host", "by_suffix", "by_declared"))

            def smoothed(totals: np.ndarray, coarser: np.ndarray) -> np.ndarray:
                others = np.maximum(totals - shares, 0)
                return (others + PRIOR_PAGES * coarser) / (others.sum(axis=1, keepdims=True) + PRIOR_PAGES)

            # A declaration speaks for a language by how much commoner it is with that language than overall.
            logs = scores + np.log(smoothed(host, smoothed(suffix, prior))) + np.log(smoothed(declared, prior) / prior)
            weights = np.exp(logs - logs.max(axis=1, keepdims=True))
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], pa.array(names[logs.argmax(axis=1)], pa.string()),
                 pa.array(weights.max(axis=1) / weights.sum(axis=1)),
                 pa.array(names[shares.argmax(axis=1)], pa.string()), batch["declared"]],
                ["page_id", "lang", "probability", "text_lang", "declared"])

    return joined.mapInArrow(fuse, f"page_id {pages.schema['page_id'].dataType.simpleString()}, lang string, "
                                   "probability double, text_lang string, declared string")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every page, learnt from the documents' language labels."""
    return identify(read_table(spark, data_dir, "pages"), *train(read_table(spark, data_dir, "documents")))
