"""Prepare a training corpus from the documents table, stage by stage.

Every stage takes the documents that the stage before it kept and returns
documents again; the last one returns their token ids. ``run`` writes each
result to the shared folder before the next stage reads it, so a lost
executor never sets the work back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prlens.llm import mixing, pieces, quality, repeats, similar_sets
from prlens.llm.frames import documents, stored


PASSAGE = 51  # words: shorter passages may occur in several texts


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    described = stored(quality.text_statistics(docs, ["doc_id"]), "quality")
    return quality.keep_good(docs, quality.fit_quality(quality.learning_rows(described, labels)))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return similar_sets.first_of_each(docs)


def no_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out of the texts that occur elsewhere too, and count the characters anew."""
    cut = repeats.without_repeats(docs, PASSAGE)
    return cut.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source up to its target weight; some are taken more than once."""
    return mixing.mixed(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the mix."""
    return pieces.encode_texts(docs, pieces.model_content(), ["doc_id", "source", "lang"])


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("repeated passages", no_repeats),
    ("mixing", weighted_mix),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
