"""Document fingerprints: bottom-k sketches of word-shingle hashes.

The sketch of a text is the ``SKETCH`` smallest distinct hashes of its
five-word shingles, in ascending order. The sketch of two parts put together
is the smallest hashes of both sketches, so parts can be sketched apart and
merged. All functions are column expressions; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prlens.llm.frames import documents
from prlens.operators.ranking import global_row_number

SKETCH = 128
SHINGLE = 5
_RANGE = 2.0**64


def shingle_hashes(text: str) -> str:
    """SQL for the distinct shingle hashes of a text column.

    A text with fewer than five words has one shingle, all of its words; a
    null text or one without words has none. The word hashes are bound to a
    lambda variable so that they are computed once per text.
    """
    words = rf"filter(split(lower(coalesce({text}, '')), '[\\x20\\x09-\\x0D]+'), w -> w <> '')"
    parts = ", ".join(f"h[i + {k}]" for k in range(SHINGLE))
    return f"""transform(array(transform({words}, w -> xxhash64(w))), h -> CASE
        WHEN size(h) = 0 THEN cast(array() AS array<bigint>)
        WHEN size(h) < {SHINGLE} THEN array(xxhash64(h))
        ELSE array_distinct(transform(sequence(0, size(h) - {SHINGLE}), i -> xxhash64({parts}))) END)[0]"""


def sketch(text: str, size: int = SKETCH) -> Column:
    """Bottom-k sketch of a text column, given by name."""
    return F.expr(f"slice(sort_array({shingle_hashes(text)}), 1, {size})")


def merge(a: Column, b: Column, size: int = SKETCH) -> Column:
    """Sketch of the union of two sketched parts."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SKETCH) -> Column:
    """Estimated Jaccard similarity; 1 for two empty sets."""
    union = merge(a, b, size)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return F.when(F.size(union) == 0, 1.0).otherwise(shared / F.greatest(F.size(union), F.lit(1)))


def distinct_shingles(a: Column, size: int = SKETCH) -> Column:
    """Estimated number of distinct shingles; exact below the sketch size."""
    filled = (F.element_at(a, -1).cast("double") + _RANGE / 2) / _RANGE
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / filled)


def containment(a: Column, b: Column, size: int = SKETCH) -> Column:
    """Estimated share of a's shingles that b holds too; 1 if a has none."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / F.greatest(distinct_shingles(a, size), F.lit(1.0))))


def as_text(a: Column) -> Column:
    """A sketch as a string of 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Compare each document with an edited version and with the next document.

    The edited text replaces the last quarter of the characters by the start
    of the next document in ascending ``doc_id``; the last document is
    followed by the first. Rows that share a ``doc_id`` share the next
    document, and a next document with several rows stands for its smallest
    text. A table of one document is its own next.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ids = global_row_number(texts.groupBy("doc_id").agg(F.max(F.length("text")).alias("n")), [F.asc("doc_id")], "place")
    total = ids.count()
    wanted = (ids.withColumn("place", F.col("place") % F.greatest(F.lit(total), F.lit(1)) + 1)
              .select(F.col("doc_id").alias("for_id"), "place", F.floor(F.col("n") / 4).alias("quarter"))
              .join(ids.select("place", F.col("doc_id").alias("next_id")), "place").drop("place"))
    following = (texts.join(wanted, texts["doc_id"] == wanted["next_id"])
                 .select("for_id", F.struct(F.expr("substring(text, 1, int(quarter))").alias("head"),
                                            sketch("text").alias("sketch")).alias("next"))
                 .groupBy("for_id").agg(F.min("next").alias("next")))
    edited = (texts.join(following, texts["doc_id"] == following["for_id"])
              .withColumn("n_chars", F.length("text").cast("long"))
              .withColumn("cut", F.floor(F.col("n_chars") / 4).cast("int"))
              .select("doc_id", "text", "n_chars", F.col("next.sketch").alias("next_sketch"),
                      F.expr("concat(substring(text, 1, int(n_chars) - cut), substring(next.head, 1, cut))").alias("edited")))
    sketched = edited.select("doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
                             sketch("text").alias("own"), sketch("edited").alias("changed"), "next_sketch")
    return sketched.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
                           as_text(F.col("changed")).alias("edited_fingerprint"),
                           resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
                           resemblance(F.col("own"), F.col("next_sketch")).alias("near_next"),
                           distinct_shingles(F.col("own")).alias("distinct_shingles"),
                           containment(F.col("own"), F.col("changed")).alias("kept_in_edited"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    return edited_fingerprints(documents(spark, root))
