"""Toxic text found by how well two zstandard dictionaries compress it.

One dictionary holds ordinary text. The other adds what toxic text has and
ordinary text lacks. A window that the second compresses clearly better speaks
for toxicity; the thresholds are calibrated on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text import read_table

#: Most labelled documents of each class that training reads.
SAMPLE_PER_CLASS = 2500
WINDOW_BYTES, WINDOW_STEP = 96, 80
ORDINARY_BYTES, TOXIC_BYTES = 32_768, 4_096
GRAM = 5
#: Share of toxic texts that must have a run of bytes before it can mark toxicity.
TELLING_SHARE = 0.03


def folded(text: str | None) -> bytes:
    """A text as the dictionaries know it: lower case in every script; a null text is empty."""
    return (text or "").lower().encode()


def _windows(text: bytes) -> list[bytes]:
    return [text[i:i + WINDOW_BYTES] for i in range(0, max(1, len(text)), WINDOW_STEP)]


def _grams(text: bytes) -> np.ndarray:
    """Every run of ``GRAM`` bytes as one number."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    n = max(0, len(data) - GRAM + 1)
    out = np.zeros(n, np.uint64)
    for i in range(GRAM):
        out = (out << np.uint64(8)) | data[i:i + n]
    return out


def _telling(toxic: list[bytes], ordinary: list[bytes]) -> np.ndarray:
    """The runs of bytes that several toxic texts have and no ordinary text has."""
    runs, texts = np.unique(np.concatenate([np.unique(_grams(t)) for t in toxic]), return_counts=True)
    often = runs[texts >= max(2, TELLING_SHARE * len(toxic))]
    return np.setdiff1d(often, np.unique(np.concatenate([np.unique(_grams(t)) for t in ordinary])))


def _stretches(text: bytes, runs: np.ndarray) -> bytes:
    """The stretches of a text that are made of the given runs of bytes."""
    found = np.flatnonzero(np.isin(_grams(text), runs))
    if not len(found):
        return b""
    parts = np.split(found, np.flatnonzero(np.diff(found) > GRAM) + 1)
    return b" ".join(text[p[0]:p[-1] + GRAM] for p in parts)


def _dictionary(samples: list[bytes], size: int, segment: int) -> bytes:
    """Dictionary text of at most ``size`` bytes; few samples are taken whole."""
    distinct = b" ".join(dict.fromkeys(samples))
    if len(distinct) <= size:
        return distinct
    try:
        return zstandard.train_dictionary(size, samples, k=segment, d=6).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: take it as it is
        return b" ".join(samples)[-size:]


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the weights that turn a text's gains into a score."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]

    def compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        options = zstandard.ZstdCompressionParameters.from_level(
            3, write_content_size=False, write_checksum=False, write_dict_id=False, min_match=5,
            strategy=zstandard.STRATEGY_GREEDY)

        def compressor(content: bytes) -> zstandard.ZstdCompressor:
            held = zstandard.ZstdCompressionDict(content or b"\0" * 8,
                                                 dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(compression_params=options)
            return zstandard.ZstdCompressor(dict_data=held, compression_params=options)

        return compressor(self.ordinary), compressor(self.ordinary + self.toxic)


def _features(text: bytes, plain, toxic) -> list[float]:
    """Largest gains over all windows of a whole text, and the share of windows with a clear gain."""
    gains = np.array([len(plain.compress(w)) - len(toxic.compress(w)) for w in _windows(text)])
    top = np.sort(gains)[::-1][:3]
    return [1.0, top[0] / 8, top.sum() / 24, np.sqrt((gains >= 4).mean()), np.log1p((gains >= 4).sum())]


def _fit(x: np.ndarray, y: np.ndarray, steps: int = 25, ridge: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - y) + ridge * w)
    return w


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
          per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel | None:
    """Learn from at most ``per_class`` labelled documents of each class, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and ``toxic``; ``usable`` is a condition on
    ``doc_id`` that training rows must meet. Without labelled documents of both
    classes there is no model. Two thirds of the sample make the dictionaries,
    the rest calibrates the weights.
    """
    rows = labels.where("doc_id is not null and toxic in (0, 1)")
    if usable is not None:
        rows = rows.where(usable)
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    classes = [rows.where(F.col("toxic") == c).select("doc_id", "toxic").distinct().orderBy(*order).limit(per_class)
               for c in (0, 1)]
    # The sample has a fixed greatest size, so it may be sent to every task.
    sample = F.broadcast(classes[0].unionByName(classes[1]))
    found = sorted((r.doc_id, r.toxic, folded(r.text))
                   for r in docs.select("doc_id", "text").join(sample, "doc_id").collect())
    rng = np.random.default_rng(5)
    texts = {c: [t for _, label, t in found if label == c and t] for c in (0, 1)}
    if not texts[0] or not texts[1]:
        return None
    for group in texts.values():
        rng.shuffle(group)
    learn = {c: t[:max(1, 2 * len(t) // 3)] for c, t in texts.items()}
    check = {c: t[len(learn[c]):] or t for c, t in texts.items()}
    telling = _telling(learn[1], learn[0])
    ordinary = _dictionary([w for t in learn[0] for w in _windows(t)], ORDINARY_BYTES, 64)
    marked = [m for t in learn[1] if (m := _stretches(t, telling))]
    toxic = _dictionary(marked or learn[1], TOXIC_BYTES, 24)
    model = ToxicityModel(ordinary, toxic, ())
    plain, other = model.compressors()
    x = np.array([_features(t, plain, other) for c in (0, 1) for t in check[c]])
    y = np.repeat([0.0, 1.0], [len(check[0]), len(check[1])])
    return ToxicityModel(ordinary, toxic, tuple(_fit(x, y)))


def _scores(model: ToxicityModel | None, column: pa.Array, compressors) -> np.ndarray:
    if model is None:
        return np.zeros(len(column))
    x = np.array([_features(folded(t.as_py()), *compressors) for t in column]).reshape(len(column), -1)
    return 1 / (1 + np.exp(-np.clip(x @ np.array(model.weights), -30, 30)))


def score(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; a null text scores as an empty one.

    Without a model all scores are 0. Other columns are left out.
    """
    docs = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model and model.compressors()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(_scores(model, batch["text"], compressors))], ["doc_id", "score"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model and model.compressors()
        for batch in batches:
            yield batch.filter(pc.less(pa.array(_scores(model, batch["text"], compressors)), threshold))

    return docs.mapInArrow(run, docs.schema)


def _held_out() -> Column:
    """A fifth of the documents, fixed by a checksum of the id, that training never sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the fold that was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs, read_table(spark, data_dir, "labels"), ~_held_out())
    return score(docs, model).select("doc_id", _held_out().alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))
