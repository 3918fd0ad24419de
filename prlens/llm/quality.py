"""Quality classifier: random Fourier features, ridge regression, isotonic calibration.

Each text is described by a few surface statistics. Random Fourier features
of the standardised statistics approximate a Gaussian kernel, so a linear
ridge fit on them behaves like kernel ridge regression. Every partition sums
its own part of the normal equations and Spark adds the parts; only the final
matrix, whose size is fixed by the number of features, reaches the driver.
The raw scores are made probabilities by isotonic regression over binned
scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prlens.llm.frames import byte_views, documents, stored

STATISTICS = ("log_bytes", "lower", "upper", "digits", "spaces", "stops", "symbols", "non_ascii",
              "distinct_words", "repeated_neighbours", "mean_word", "distinct_lines", "one_symbol")
FEATURES = 128
RIDGE = 0.1
BINS = 1000

_CLASSES = np.zeros((256, 7))
for _column, _members in enumerate((range(97, 123), range(65, 91), range(48, 58), (9, 10, 11, 12, 13, 32),
                                    b".,;:'\"?-()", None, range(128, 256))):
    if _members is not None:
        _CLASSES[list(_members), _column] = 1
_CLASSES[_CLASSES.sum(axis=1) == 0, 5] = 1
_SYMBOLS = np.flatnonzero(_CLASSES[:, 5])


def describe(text: np.ndarray) -> np.ndarray:
    """The statistics of one text, given as UTF-8 bytes; all 0 for an empty text."""
    if not len(text):
        return np.zeros(len(STATISTICS))
    counts = np.bincount(text, minlength=256)
    raw = text.tobytes()
    words, lines = raw.split(), raw.split(b"\n")
    n = max(1, len(words))
    return np.concatenate([
        [np.log1p(len(text))], counts @ _CLASSES / len(text),
        [len(set(words)) / n, sum(map(eq, words, words[1:])) / n, min(len(text) / n, 50.0) / 10,
         len(set(lines)) / len(lines), counts[_SYMBOLS].max() / len(text)]])


def text_statistics(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns and ``statistics``, an array, for each row."""
    source = docs.select(*keep, F.col(text).alias("_text"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [describe(t) for t in byte_views(batch.column(batch.num_columns - 1))]
            flat = pa.array(np.concatenate(found) if found else np.empty(0))
            steps = pa.array(np.arange(len(found) + 1, dtype=np.int32) * len(STATISTICS))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.ListArray.from_arrays(steps, flat)], [*batch.schema.names[:-1], "statistics"])

    schema = source.drop("_text").withColumn("statistics", F.lit(None).cast("array<double>")).schema
    return source.mapInArrow(rows, schema)


@dataclass
class QualityModel:
    """A fitted classifier; ``probability`` maps statistics to scores from 0 to 1."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        x = np.clip((statistics - self.mean) / self.spread, -8, 8)
        waves = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(x), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, -1, 2)

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.knots, self.levels)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(STATISTICS))


def _isotonic(bins: np.ndarray, count: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbouring bins until the share of positives never falls."""
    pools: list[list[float]] = []
    for at, n, hits in zip(bins, count, positive):
        pools.append([at * n, n, hits])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    table = np.array(pools)
    return table[:, 0] / table[:, 1], table[:, 2] / table[:, 1]


def fit_quality(labelled: DataFrame, label: str = "quality", seed: int = 7) -> QualityModel:
    """Fit on rows with ``statistics`` and a 0/1 ``label``; rows with a null label are left out.

    Without any labelled row every score is 0.5.
    """
    rows = labelled.where(F.col(label).isNotNull()).select("statistics", F.col(label).cast("double").alias("y"))
    size = len(STATISTICS)
    sums = rows.agg(F.count(F.lit(1)), *[f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(size)]).first()
    rng = np.random.default_rng(seed)
    model = QualityModel(np.zeros(size), np.ones(size), rng.normal(size=(size, FEATURES)) / np.sqrt(size),
                         rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    if not sums[0]:
        return model
    model.mean = np.array(sums[1:size + 1])
    model.spread = np.maximum(np.array(sums[size + 1:]), 1e-3)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = model.features(_matrix(batch.column(0)))
            total += z.T @ np.column_stack([z, batch.column(1).to_numpy()])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["cell", "value"])

    cells = (rows.mapInArrow(equations, "cell int, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toArrow().sort_by("cell"))
    system = cells["value"].to_numpy().reshape(FEATURES + 1, FEATURES + 2)
    model.weights = np.linalg.solve(system[:, :-1] + RIDGE * np.eye(FEATURES + 1), system[:, -1])

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.round(model.raw(_matrix(batch.column(0))) * BINS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(at), batch.column(1)], ["bin", "y"])

    shares = (rows.mapInArrow(binned, "bin int, y double").groupBy("bin")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("hits")).toArrow().sort_by("bin"))
    model.knots, model.levels = _isotonic(*(shares[c].to_numpy().astype(float) for c in ("bin", "n", "hits")))
    model.knots = model.knots / BINS
    return model


def score_statistics(described: DataFrame, model: QualityModel) -> DataFrame:
    """Replace ``statistics`` (the last column) by ``score``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.probability(_matrix(batch.column(batch.num_columns - 1)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(score)], [*batch.schema.names[:-1], "score"])

    schema = described.drop("statistics").withColumn("score", F.lit(0.0)).schema
    return described.mapInArrow(rows, schema)


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all their columns."""
    at = docs.columns.index(text)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                described = np.stack([describe(t) for t in byte_views(batch.column(at))])
                yield batch.filter(pa.array(model.probability(described) >= least))

    return docs.mapInArrow(rows, docs.schema)


def learning_rows(described: DataFrame, labels: DataFrame) -> DataFrame:
    """Join the labels of documents whose id does not fall in the held-out third."""
    known = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    return described.where(~held_out(3, 1)).join(known, "doc_id")


def held_out(parts: int, part: int) -> F.Column:
    """Whether the checksum of the document id leaves ``part`` when divided by ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for quality, learning from two thirds of the labels.

    Null and empty texts have all statistics 0 and are scored like any other.
    """
    described = stored(text_statistics(documents(spark, root), ["doc_id"]), "quality")
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    model = fit_quality(learning_rows(described, labels))
    return (score_statistics(described, model)
            .select("doc_id", held_out(3, 1).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
