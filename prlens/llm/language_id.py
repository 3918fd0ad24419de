"""Language identification from averaged hashed subword embeddings.

A text is the average of the embeddings of its hashed letter n-grams; a
linear softmax over that average gives the language. Both are trained by
stochastic gradient descent on a bounded sample, and a temperature fitted on
held-back sample rows calibrates the probabilities. ``reject_below`` is the
calibrated probability under which a prediction should not be trusted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prlens.llm.frames import byte_views, documents
from prlens.llm.quality import held_out

BUCKETS = 4096
DIMENSIONS = 16
SAMPLE_PER_LANGUAGE = 800  # bound on the learning sample
UNKNOWN = "und"

_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def subword_counts(text: np.ndarray) -> np.ndarray:
    """Counts of the hashed 2-, 3- and 4-byte pieces of a lower-cased text's words."""
    clean = b" " + b" ".join(text.tobytes().translate(_LETTERS).split()) + b" "
    codes = np.frombuffer(clean, np.uint8).astype(np.uint32)
    total, gram = np.zeros(BUCKETS), codes
    for length in (2, 3, 4):
        if len(gram) < 2:
            break
        gram = (gram[:-1] << 8) | codes[length - 1:]
        total += np.bincount(((gram + np.uint32(length)) * np.uint32(2654435761)) >> 20, minlength=BUCKETS)
    return total


@dataclass
class LanguageModel:
    """``weights`` holds each subword bucket's embedding times the softmax layer."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        share = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
        return _softmax((share @ self.weights + self.bias) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def learning_sample(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[np.ndarray, list[str]]:
    """Subword counts and languages of at most ``per_language`` documents of each language.

    Rows with the smallest hashes of their id are picked, so every run picks the
    same ones. A bound on the hash, four times as high as needed, leaves only few
    rows of a common language to be put in order.
    """
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", F.xxhash64("doc_id").alias("_hash"))
    bounds = rows.groupBy("lang").agg((F.lit(4.0 * per_language) / F.count(F.lit(1)) - 0.5).alias("_bound"))
    order = Window.partitionBy("lang").orderBy("_hash", "doc_id")
    chosen = (rows.join(F.broadcast(bounds), "lang").where(F.col("_hash") / 2.0**64 <= F.col("_bound"))
              .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_language).select("doc_id").distinct())
    rows = docs.where(F.col("lang").isNotNull()).join(F.broadcast(chosen), "doc_id", "left_semi").select(F.lower("text").alias("text"), "lang")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [zlib.compress(subword_counts(t).astype(np.float32).tobytes(), 1) for t in byte_views(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), batch.column(1)], ["counts", "lang"])

    found = rows.mapInArrow(counted, "counts binary, lang string").toArrow()
    counts = np.frombuffer(b"".join(map(zlib.decompress, found["counts"].to_pylist())), np.float32).reshape(-1, BUCKETS)
    order = np.lexsort((counts @ np.arange(BUCKETS), found["lang"].to_numpy(zero_copy_only=False)))
    return counts[order], [found["lang"][int(i)].as_py() for i in order]


def fit_languages(counts: np.ndarray, lang: list[str], epochs: int = 12, batch: int = 32, rate: float = 0.3,
                  seed: int = 11, tolerated_error: float = 0.01) -> LanguageModel:
    """Train embeddings and softmax; a fifth of the rows only calibrates.

    ``reject_below`` becomes the lowest probability at which the accepted
    calibration rows are wrong at most ``tolerated_error`` of the time.
    """
    languages = sorted(set(lang))
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1)), np.zeros(1))
    rng = np.random.default_rng(seed)
    y = np.searchsorted(languages, lang)
    x = np.sqrt(BUCKETS) * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    embed = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    mixed = rng.permutation(len(y))
    checks, learns = mixed[:len(y) // 5], mixed[len(y) // 5:]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for part in np.array_split(rng.permutation(learns), max(1, len(learns) // batch)):
            mean = x[part] @ embed
            error = _softmax(mean @ layer + bias)
            error[np.arange(len(part)), y[part]] -= 1
            error /= len(part)
            embed, layer, bias = (embed - step * x[part].T @ (error @ layer.T), layer - step * mean.T @ error,
                                  bias - step * error.sum(axis=0))
    model = LanguageModel(languages, np.sqrt(BUCKETS) * embed @ layer, bias)
    if len(checks):
        logits = x[checks] @ embed @ layer + bias
        truth = np.arange(len(checks)), y[checks]
        model.temperature = float(min(np.geomspace(0.2, 5, 60), key=lambda t: -np.log(_softmax(logits / t)[truth] + 1e-12).sum()))
        sure = _softmax(logits / model.temperature)
        order = np.argsort(-sure.max(axis=1))
        wrong = np.cumsum(sure.argmax(axis=1)[order] != y[checks][order]) / np.arange(1, len(order) + 1)
        fine = np.flatnonzero(wrong <= tolerated_error)
        model.reject_below = float(sure.max(axis=1)[order[fine[-1]]]) if len(fine) else 1.0
    return model


def identify(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and ``trusted`` to the ``keep`` columns.

    Texts that are null or hold no letter get ``und``, score 0 and are not trusted.
    """
    source = docs.select(*keep, F.lower(text).alias("_text"))
    schema = source.drop("_text").withColumns(
        {"lang_pred": F.lit(""), "score": F.lit(0.0), "trusted": F.lit(True)}).schema

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best, score = np.zeros(len(texts), int), np.zeros(len(texts))
            for i, t in enumerate(byte_views(texts)):
                if lettered[i]:
                    p = model.probabilities(subword_counts(t))
                    best[i], score[i] = p.argmax(), p.max()
            names = np.where(lettered, np.array(model.languages, object)[best], UNKNOWN)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(score), pa.array(lettered & (score >= model.reject_below))],
                [*batch.schema.names[:-1], "lang_pred", "score", "trusted"])

    return source.mapInArrow(rows, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document, learning from three quarters of them."""
    docs = documents(spark, root)
    model = fit_languages(*learning_sample(docs.where(~held_out(4, 2))))
    return identify(docs, model, ["doc_id"]).select(
        "doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "trusted")
