"""Find and remove passages of a benchmark in training texts.

Texts count as their words in lower case, without punctuation. Each ten words
in a row of a benchmark item form a window; a shorter item is one window. The
windows' hashes go to every task as a set of bits, which is never larger than
``MOST_SLOTS`` bits whatever the benchmark's size. Each task scans the
windows of its texts against that set. What it hits is verified word for word
against the windows themselves, in a join that is a broadcast one if they are few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prlens.llm.frames import documents, sized, stored
from prlens.llm.similar_sets import _BACK, _BASE, _BYTE, _mix, _powers
from prlens.llm.words import Words, slices, split

WINDOW = 10
MOST_SLOTS = 1 << 28
_BLOCK = 1 << 15  # bits in one of Spark's bitmaps
_CODES = np.arange(256)
# Digits, letters and everything beyond ASCII.
LETTERS = ((_CODES >= 0x30) & (_CODES <= 0x39)) | ((_CODES | 32) >= 0x61) & ((_CODES | 32) <= 0x7A) | (_CODES >= 0x80)


def window_hashes(words: Words, sizes: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each size in turn: first word and hash of every window that lies in one text."""
    raw = words.raw
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[raw] * _powers(_BASE, len(raw))[:len(raw)])])
    hashes = _mix((sums[words.end] - sums[words.start]) * _powers(_BACK, len(sums))[words.start])
    for size in sizes:
        count = max(len(hashes) - size + 1, 0)
        total = np.full(count, size, np.uint64)
        for i in range(size):
            total = total * np.uint64(_BASE) + hashes[i:i + count]
        inside = np.flatnonzero(words.owner[:count] == words.owner[size - 1:size - 1 + count])
        yield size, inside, _mix(total[inside]).view(np.int64)


def _texts_at(words: Words, start: np.ndarray, size: int) -> list[str]:
    """Windows as their words with single spaces."""
    if not len(start):
        return []
    content, place = words.joined()
    content = content.tobytes()
    return [content[a:b - 1].decode() for a, b in zip(place[start].tolist(), place[start + size].tolist())]


def item_windows(items: DataFrame, width: int = WINDOW) -> DataFrame:
    """``hash``, ``size``, ``text`` and ``items`` of each different window: the items that hold it."""
    source = items.select("item_id", "text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, texts in slices(whole, 1):
                words = split(texts, LETTERS, lower=True)
                count = np.bincount(words.owner, minlength=len(texts))
                for size, start, hashes in window_hashes(words, list(range(1, width + 1))):
                    owner = words.owner[start]
                    fits = (count[owner] == size) | (size == width)
                    start, hashes, owner = start[fits], hashes[fits], owner[fits]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(owner)), pa.array(hashes), pa.array(np.full(len(start), size, np.int32)),
                         pa.array(_texts_at(words, start, size), pa.string())], ["item_id", "hash", "size", "text"])

    schema = source.select("item_id", F.lit(0).cast("long").alias("hash"), F.lit(0).alias("size"), "text").schema
    return source.mapInArrow(rows, schema).groupBy("hash", "size", "text").agg(F.collect_set("item_id").alias("items"))


def bit_set(hashes: DataFrame, count: int) -> np.ndarray:
    """A set of bits with one for each ``hash``; its length is a power of two that follows ``count``."""
    slots = min(max(1 << (64 * count).bit_length(), _BLOCK), MOST_SLOTS)
    slot = F.col("hash").bitwiseAND(F.lit(slots - 1)) + 1  # Spark's bitmaps count from 1
    blocks = (hashes.select(F.bitmap_bucket_number(slot).alias("block"), F.bitmap_bit_position(slot).alias("bit"))
              .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    bits = np.zeros(slots // 8, np.uint8)
    for block in blocks:
        bits[(block["block"] - 1) * _BLOCK // 8:block["block"] * _BLOCK // 8] = np.frombuffer(block.bits, np.uint8)
    return bits


def scanned(docs: DataFrame, windows: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``docs`` and the windows in them that may be a benchmark's, in one stored table.

    A row with ``n_words`` stands for a document and keeps its ``columns`` in
    ``doc``; a row with ``hash`` is a possible hit of ``size`` words from word ``at`` on.
    """
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())
    held = docs.sparkSession.sparkContext.broadcast(bit_set(windows, windows.count()))
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[docs[c] for c in columns]).alias("doc"), docs["text"].alias("text"))
    names = ["row", "doc", "n_words", "at", "size", "hash", "text"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = held.value
        mask = np.int64(8 * len(bits) - 1)
        for whole in batches:
            for batch, texts in slices(whole, 2):
                words = split(texts, LETTERS, lower=True)
                count = np.bincount(words.owner, minlength=len(texts))
                empty = lambda n, kind: pa.nulls(n, kind)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(count.astype(np.int64)), *(empty(len(texts), t) for t in (pa.int64(), pa.int32(), pa.int64(), pa.string()))], names)
                for size, start, hashes in window_hashes(words, sizes):
                    slot = hashes & mask
                    hit = np.flatnonzero(bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)
                    if len(hit):
                        start, owner = start[hit], words.owner[start[hit]]
                        first = np.cumsum(count) - count
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array(owner)), empty(len(hit), batch.column(1).type), empty(len(hit), pa.int64()),
                             pa.array(start - first[owner]), pa.array(np.full(len(hit), size, np.int32)), pa.array(hashes[hit]),
                             pa.array(_texts_at(words, start, size), pa.string())], names)

    kinds = [source.schema["doc"].dataType, "long", "long", "int", "long", "string"]
    schema = source.select("row", *[F.lit(None).cast(t).alias(n) for n, t in zip(names[1:], kinds)]).schema
    return stored(source.mapInArrow(rows, schema), "contamination")


def contaminated(docs: DataFrame, items: DataFrame, columns: list[str], width: int = WINDOW) -> DataFrame:
    """Every row of ``docs`` with the benchmark passages in it.

    Returns the given ``columns`` in ``doc``, the number of words,
    ``spans`` (first word, and word after the last, of each stretch that windows
    cover) and ``items`` (the different items whose windows occur); both are
    empty for clean texts. Null texts and texts without words are clean, as is
    everything if no item has words. Repeated rows are judged alike. An item
    without ``item_id`` marks words but is not listed.
    """
    windows = stored(item_windows(items, width), "contamination")
    found = scanned(docs, windows, columns)
    hits = (found.where("hash IS NOT NULL").select("row", "at", "size", "hash", "text")
            .join(sized(windows, "1 + size(items)"), ["hash", "size", "text"]).select("row", "at", (F.col("at") + F.col("size")).alias("stop"), "items"))
    in_row = Window.partitionBy("row").orderBy("at", "stop")
    reach = F.max("stop").over(in_row.rowsBetween(Window.unboundedPreceding, -1))
    spans = (hits.withColumn("new", F.coalesce(F.col("at") > reach, F.lit(True)).cast("long"))
             .withColumn("span", F.sum("new").over(in_row.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("row", "span").agg(F.min("at").alias("start"), F.max("stop").alias("stop"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")))
    spans = stored(spans, "contamination")
    return (found.where("n_words IS NOT NULL").select("row", "doc", "n_words")
            .join(sized(spans, "size(spans) + size(items)"), "row", "left")
            .select("doc", "n_words", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"),
                    F.coalesce("items", F.array().cast(spans.schema["items"].dataType)).alias("items")))


def decontaminated(docs: DataFrame, items: DataFrame, whole: bool = False, width: int = WINDOW) -> DataFrame:
    """``docs`` without benchmark passages: only these are cut out or, with ``whole``, the documents go.

    A cut reaches from the first letter of a passage to the last. Texts
    without passages keep every byte, null texts stay null.
    """
    judged = contaminated(docs, items, docs.columns, width)
    if whole:
        return judged.where(F.size("spans") == 0).select("doc.*")
    source = judged.select("doc", F.col("doc.text").alias("text"), "spans")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, 1):
                cut = []
                for i, spans in enumerate(part.column(2).to_pylist()):
                    content = texts[i].tobytes()
                    if spans:
                        words = split([texts[i]], LETTERS)
                        ends = [0, *(int(words.end[s["stop"] - 1]) for s in spans)]
                        starts = [*(int(words.start[s["start"]]) for s in spans), len(content)]
                        content = b"".join(content[a:b] for a, b in zip(ends, starts))
                    cut.append(content.decode() if part.column(1)[i].is_valid else None)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(cut, pa.string())], ["doc", "text"])

    cut = source.mapInArrow(rows, source.select("doc", "text").schema)
    return cut.select(*[F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Words, words hit and items found for each row, with a digest of the items' ids."""
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.stop - s.start)")
    return contaminated(docs, items, ["doc_id"]).select(
        "doc.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    return contamination_report(documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))
