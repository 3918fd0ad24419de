"""Remove long repeated passages by induced suffix sorting.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts
anywhere else in the corpus. Sorting the suffixes of a whole corpus is more
than any task can do, so the text is first cut into shards that can be sorted
apart: every string of ``LENGTH`` bytes is filed under its anchor, the
``GRAM``-byte piece in it with the smallest hash. Equal strings have equal
anchors, so all repeats meet in the shard of their anchor.

Neighbouring strings mostly share an anchor; their union is one context.
Contexts that are alike byte for byte are counted and not sorted. Of the
others, one of each kind is sorted by the suffixes that start at the anchor,
with the common prefix of neighbours. The order of the suffixes one byte
further left follows from it by induction: a stable pass over the preceding
bytes, with common prefixes one longer than the least between two neighbours.
A suffix whose common prefix reaches ``LENGTH`` is a repeat.

The queue of a shard holds an order and a prefix length per context; the
bytes lie in a temporary file and only the column of the current step is read.

A shard of more than ``CROWDED`` contexts is not sorted, as it might not fit in
one task: its equal strings are counted by hash, in any number of tasks. First
come the parts that neighbouring strings have in common; where such a part
occurs once, none of its strings can be a repeat.

Passages can be measured in words too. Their strings are filed in the same way,
as sequences of word hashes, and always counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prlens.llm.frames import byte_views, documents, sized, stored
from prlens.llm.similar_sets import _BACK, _BASE, _BYTE, _SPACE, _mix, _powers

LENGTH = 400
GRAM = 128
REACH = LENGTH - GRAM  # an anchor starts at most this far into a string
SEGMENT = 1 << 19
TOGETHER = 8192  # contexts sorted in one go, unless one shard has more
CROWDED = 20_000  # contexts of one anchor, 672 bytes each, that a task may have to sort
_SALT = np.random.default_rng(99).integers(1, 2**63, 4, np.uint64) | np.uint64(1)


def words_of(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word of a text."""
    word = np.concatenate([[False], ~_SPACE[text], [False]])
    bounds = np.flatnonzero(word[1:] != word[:-1])
    start, end = bounds[::2], bounds[1::2]
    hashes = np.empty(len(start), np.uint64)
    for i in range(0, len(start), SEGMENT):
        begin, stop = start[i], end[i:i + SEGMENT][-1]
        sums = _sums(_BYTE[text[begin:stop]])
        hashes[i:i + SEGMENT] = _between(sums, start[i:i + SEGMENT] - begin, end[i:i + SEGMENT] - begin)
    return hashes, start, end


def _sums(raw: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(raw * _powers(_BASE, len(raw))[:len(raw)])])


def _between(sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hashes of the strings from ``start`` to ``stop``, wherever they stand."""
    return _mix((sums[stop] - sums[start]) * _powers(_BACK, len(sums))[start])


def string_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """A hash of every string of ``length`` bytes, or words if ``text`` holds word hashes."""
    found = [np.empty(0, np.uint64)]
    for begin in range(0, len(text) - length + 1, SEGMENT):
        part = text[begin:begin + SEGMENT + length - 1]
        start = np.arange(len(part) - length + 1)
        found.append(_between(_sums(_BYTE[part] if part.dtype == np.uint8 else part), start, start + length))
    return np.concatenate(found)


def _gram(length: int) -> int:
    """The anchor's length: the largest power of two up to a third of the string's."""
    return 1 << max(length // 3, 1).bit_length() - 1


def anchors(text: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Rows (gram, kind, at, first, last, copies, more), one per context.

    ``text`` holds bytes or word hashes; all places are counted in these.

    The strings that start at first .. last share the anchor at ``at``. In a
    text that repeats itself, equal contexts follow each other; they are one
    row with their number, and ``more`` is how far the others reach beyond it.
    """
    size = _gram(length)
    reach = length - size
    found = []
    for begin in range(0, len(text) - length + 1, SEGMENT):
        part = text[begin:begin + SEGMENT + length - 1]
        raw = _BYTE[part] if part.dtype == np.uint8 else part
        grams, step = raw, 1
        while step < size:
            grams = grams[:-step] * np.uint64(pow(_BASE, step, 2**64)) + grams[step:]
            step *= 2
        place = np.arange(len(grams), dtype=np.uint64)
        least = (grams & ~np.uint64((1 << 21) - 1)) | place
        span = 1
        while span * 2 <= reach + 1:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        rest = reach + 1 - span
        least = np.minimum(least[:len(least) - rest], least[rest:])
        at = (least & np.uint64((1 << 21) - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        last = np.concatenate([first[1:], [len(at)]]) - 1
        at = at[first]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(raw * _powers(_BASE, len(raw))[:len(raw)])])
        back = _powers(_BACK, len(raw) + 1)
        gram = _mix((sums[at + size] - sums[at]) * back[at])
        kind = _mix((sums[last + length] - sums[first]) * back[first] + (at - first).astype(np.uint64) * _SALT[0] + (last - first).astype(np.uint64) * _SALT[1])
        found.append(np.stack([gram.view(np.int64), kind.view(np.int64), at + begin, first + begin, last + begin]))
    if not found:
        return np.empty((7, 0), np.int64)
    rows = np.concatenate(found, axis=1)
    new = np.flatnonzero(np.concatenate([[True], (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)]))
    end = np.append(new[1:], rows.shape[1])
    return np.concatenate([rows[:, new], [end - new, rows[4, end - 1] - rows[4, new]]])


def _texts(docs: DataFrame) -> DataFrame:
    """Rows are known by id and text hash, so rows that share an id stay apart."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")


def filed(docs: DataFrame, words: int | None = None) -> DataFrame:
    """All contexts of all texts, without their bytes; of strings of ``words`` words, if given."""
    names = ["gram", "kind", "at", "first", "last", "copies", "more"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 1000):
                batch = whole.slice(begin, 1000)
                found = [anchors(words_of(t)[0], words) if words else anchors(t) for t in byte_views(batch.column(2))]
                owner = pa.array(np.repeat(np.arange(len(found)), [f.shape[1] for f in found]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(owner), batch.column(1).take(owner), *map(pa.array, np.concatenate(found, axis=1))], ["doc_id", "text_key", *names])

    schema = _texts(docs).drop("text").withColumns({n: F.lit(0).cast("long") for n in names}).schema
    return _texts(docs).mapInArrow(rows, schema)


def induced_repeats(shard: np.ndarray, contexts: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which strings of each context also occur in another context of its shard.

    ``contexts`` has REACH bytes before the anchor and LENGTH from it on;
    context i holds the strings that start ``low[i]`` to ``high[i]`` bytes
    before the anchor. Returns a row per context and a column per distance.
    """
    repeated = np.zeros((len(shard), REACH + 1), bool)
    right = np.ascontiguousarray(contexts[:, REACH:])
    order = np.lexsort((right.view(f"S{LENGTH}")[:, 0], shard))
    ahead, behind = order[1:], order[:-1]
    differs = right[ahead] != right[behind]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), LENGTH)
    common = np.minimum(common, LENGTH - np.maximum(low[ahead], low[behind]))
    # prefix[i] is shared by the i-th suffix in order and the one before it.
    prefix = np.concatenate([[0], np.where(shard[ahead] == shard[behind], common, 0), [0]])
    for distance in range(REACH + 1):
        best = np.maximum(prefix[:-1], prefix[1:])
        hit = (best >= LENGTH) & (low[order] <= distance) & (high[order] >= distance)
        repeated[order[hit], distance] = True
        # Suffixes that can no longer reach the length leave the queue.
        stay = np.flatnonzero((high[order] > distance) & (best + high[order] - distance >= LENGTH))
        if len(stay) < 2 or distance == REACH:
            break
        key = shard[order[stay]] * 256 + contexts[order[stay], REACH - 1 - distance]
        turn = np.argsort(key, kind="stable")
        stay, key = stay[turn], key[turn]
        same = np.flatnonzero(key[1:] == key[:-1])
        bounds = np.stack([stay[same] + 1, stay[same + 1] + 1], axis=1).ravel()
        longer = np.zeros(len(stay) + 1, np.int64)
        if len(same):
            longer[same + 1] = np.minimum.reduceat(prefix, bounds)[::2] + 1
        order, prefix = order[stay], longer
    return repeated


def _sorted_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take contexts sorted by gram and return each kind's repeated distances as ranges."""
    width = REACH + LENGTH
    waiting: list[np.ndarray] = []
    file, count = TemporaryFile(), 0

    def finish(n: int) -> pa.RecordBatch:
        table = np.concatenate(waiting, axis=1)
        file.flush()
        contexts = np.memmap(file, np.uint8, "r", shape=(count, width))[:n]
        gram, kind, low, high = table[:, :n]
        shard = np.cumsum(np.concatenate([[0], gram[1:] != gram[:-1]]))
        found = np.pad(induced_repeats(shard, contexts, low, high), ((0, 0), (1, 1))).astype(np.int8)
        row, start = np.nonzero(np.diff(found, axis=1) == 1)
        stop = np.nonzero(np.diff(found, axis=1) == -1)[1] - 1
        return pa.RecordBatch.from_arrays([pa.array(gram[row]), pa.array(kind[row]), pa.array(start), pa.array(stop)], ["gram", "kind", "low", "high"])

    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(np.stack([batch.column(i).to_numpy() for i in range(4)]))
        for data in byte_views(batch.column(4)):
            file.write(data)
        count += batch.num_rows
        if count >= TOGETHER:
            grams = np.concatenate([w[0] for w in waiting])
            whole = int(np.flatnonzero(grams != grams[-1])[-1]) + 1 if grams[0] != grams[-1] else 0
            if whole:  # the last shard may go on in the next batch
                yield finish(whole)
                rest = np.concatenate(waiting, axis=1)[:, whole:]
                file.seek(whole * width)
                tail = file.read()
                file.close()
                file, waiting, count = TemporaryFile(), [rest], rest.shape[1]
                file.write(tail)
    if count:
        yield finish(count)
    file.close()


def _with_text(docs: DataFrame, kinds: DataFrame) -> DataFrame:
    """Each text that holds any of the contexts, with its ``parts``: those contexts."""
    wanted = stored(kinds.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("gram", "kind", "at", "first", "last")).alias("parts")), "repeats")
    return _texts(docs).join(sized(wanted, "size(parts)"), ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"])


def _with_bytes(docs: DataFrame, kinds: DataFrame) -> DataFrame:
    """Fetch the bytes around the anchor of one context of each kind."""
    source = _with_text(docs, kinds).select("text", "parts")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 500):
                batch = whole.slice(begin, 500)
                flat = batch.column(1).flatten()
                gram, kind, at, first, last = (flat.field(i).to_numpy() for i in range(5))
                cut, i = [], 0
                for text, n in zip(byte_views(batch.column(0)), batch.column(1).value_lengths().to_pylist()):
                    for i in range(i, i + n):
                        start, stop = first[i], last[i] + LENGTH
                        cut.append(bytes(REACH - at[i] + start) + text[start:stop].tobytes() + bytes(LENGTH + at[i] - stop))
                    i += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram), pa.array(kind), pa.array(at - last), pa.array(at - first), pa.array(cut, pa.binary())], ["gram", "kind", "low", "high", "bytes"])

    return source.mapInArrow(rows, "gram long, kind long, low long, high long, bytes binary")


def _common_parts(docs: DataFrame, kinds: DataFrame, length: int, step: int, words: bool) -> DataFrame:
    """Split contexts into runs of up to ``step`` strings; ``common`` is a hash of what a run's strings share."""
    names = ["gram", "kind", "at", "first", "last"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 500):
                batch = whole.slice(begin, 500)
                flat = batch.column(3).flatten()
                columns = np.stack([flat.field(n).to_numpy() for n in names])
                ends = np.cumsum(batch.column(3).value_lengths().to_numpy())
                owners, found = [], []
                for i, (text, end) in enumerate(zip(byte_views(batch.column(2)), ends)):
                    gram, kind, at, first, last = columns[:, ends[i - 1] if i else 0:end]
                    # Runs start at multiples of ``step``, counted back from the anchor, in every context.
                    low, high = (at - last) // step, (at - first) // step
                    part = np.repeat(np.arange(len(at)), high - low + 1)
                    run = np.arange(len(part)) - np.repeat(np.cumsum(high - low + 1) - (high - low + 1), high - low + 1) + low[part]
                    hashes = string_hashes(words_of(text)[0] if words else text, length - step + 1)
                    common = _mix(hashes[at[part] - run * step] + run.astype(np.uint64) * _SALT[2]).view(np.int64)
                    found.append(np.stack([gram[part], kind[part], at[part], np.maximum(first[part], at[part] - run * step - step + 1),
                                           np.minimum(last[part], at[part] - run * step), common]))
                    owners.append(np.full(len(part), i))
                owner = pa.array(np.concatenate(owners))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(owner), batch.column(1).take(owner), *map(pa.array, np.concatenate(found, axis=1))], ["doc_id", "text_key", *names, "common"])

    schema = _texts(docs).drop("text").withColumns({n: F.lit(0).cast("long") for n in [*names, "common"]}).schema
    return _with_text(docs, kinds).select("doc_id", "text_key", "text", "parts").mapInArrow(rows, schema)


def _counted(docs: DataFrame, kinds: DataFrame, length: int, words: bool) -> DataFrame:
    """Each kind's repeated distances as ranges, found by counting equal strings."""
    for step in (16, 1) if length > 100 else (1,):
        parts = _common_parts(docs, kinds, length, step, words)
        shared = stored(parts.groupBy("gram", "common").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram", "common"), "repeats")
        kinds = stored(parts.join(sized(shared), ["gram", "common"]).select(*kinds.columns), "repeats")
    runs = kinds.groupBy("gram", "kind").agg(F.sort_array(F.collect_list(F.struct((F.col("at") - F.col("last")).alias("start"), (F.col("at") - F.col("first") + 1).alias("stop")))).alias("runs"))
    return runs.mapInArrow(_merged, runs.schema).select("gram", "kind", F.inline("runs")).select("gram", "kind", F.col("start").alias("low"), (F.col("stop") - 1).alias("high"))


def repeated_spans(docs: DataFrame, words: int | None = None) -> DataFrame:
    """``(doc_id, text_key, spans)``: the ranges of each text that repeats cover.

    Repeats are strings of ``LENGTH`` bytes and ranges count bytes; with
    ``words``, they are strings of that many words and ranges count words.
    """
    contexts = stored(filed(docs, words), "repeats")
    kinds = stored(contexts.groupBy("gram", "kind").agg(F.sum("copies").alias("copies"), F.min(F.struct("doc_id", "text_key", "at", "first", "last")).alias("one")), "repeats")
    shared = stored(kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"), "repeats")
    varied = lambda grams: kinds.join(grams, "gram", "left_semi").select("one.doc_id", "one.text_key", "gram", "kind", "one.at", "one.first", "one.last")
    if words:
        partly = _counted(docs, varied(shared), words, True)
    else:
        partly = (_with_bytes(docs, varied(shared.where(F.col("kinds") <= CROWDED))).repartition("gram").sortWithinPartitions("gram")
                  .mapInArrow(_sorted_shards, "gram long, kind long, low long, high long"))
        crowded = shared.where(F.col("kinds") > CROWDED)
        if not crowded.isEmpty():
            partly = partly.unionByName(_counted(docs, varied(crowded), LENGTH, False))
    copied = kinds.where("copies > 1").select("gram", "kind", (F.col("one.at") - F.col("one.last")).alias("low"), (F.col("one.at") - F.col("one.first")).alias("high"))
    ranges = stored(partly.unionByName(copied).groupBy("gram", "kind").agg(F.collect_list(F.struct("low", "high")).alias("ranges")), "repeats")
    spans = (contexts.join(sized(ranges, "size(ranges)"), ["gram", "kind"])
             .select("doc_id", "text_key", F.inline(F.expr(f"transform(ranges, r -> struct(at - r.high AS start, at - r.low + more + {words or LENGTH} AS stop))")))
             .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")))
    return stored(spans.mapInArrow(_merged, spans.schema), "repeats")


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join sorted ranges that touch or overlap."""
    for batch in batches:
        flat, sizes = batch.column(2).flatten(), batch.column(2).value_lengths().to_numpy()
        start, stop = (flat.field(i).to_numpy() for i in range(2))
        row = np.repeat(np.arange(len(sizes)), sizes)
        # Shifting each row beyond the one before it keeps ranges of different rows apart.
        shift = row * (int(stop.max(initial=0)) + 2)
        reach = np.maximum.accumulate(stop + shift) if len(stop) else stop
        first = np.flatnonzero(np.concatenate([[True], (start + shift)[1:] > reach[:-1]])) if len(stop) else np.empty(0, int)
        last = np.append(first[1:], len(stop)) - 1 if len(first) else first
        steps = np.concatenate([[0], np.cumsum(np.bincount(row[first], minlength=len(sizes)))]).astype(np.int32)
        joined = pa.StructArray.from_arrays([pa.array(start[first]), pa.array((reach - shift)[last])], ["start", "stop"])
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.ListArray.from_arrays(pa.array(steps), joined)], batch.schema.names)


def _covered(length: int, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, stop, -1)
    return np.cumsum(change[:-1]) > 0


def _apply(docs: DataFrame, result: str, make, words: int | None = None) -> DataFrame:
    """Call ``make(text bytes, covered mask)`` for each row; null texts are empty.

    Repeats of ``LENGTH`` bytes are covered and, if given, those of ``words`` words.
    """
    # The row is packed, so its columns may have any names.
    source = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("key"))
    kept = ["row", "id", "key"]
    for name, size in [("spans", None), *([("word_spans", words)] if words else [])]:
        spans = repeated_spans(docs, size).toDF("of_id", "of_key", name)
        source = source.join(sized(spans, f"size({name})"), (source["id"] == spans["of_id"]) & (source["key"] == spans["of_key"]), "left").select(*kept, name)
        kept.append(name)
    source = source.drop("id", "key")
    names = docs.columns
    at = names.index("text")

    def ranges(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sizes = pc.fill_null(column.value_lengths(), 0).to_numpy()
        start, stop = (column.flatten().field(i).to_numpy() for i in range(2))
        for n, end in zip(sizes, np.cumsum(sizes)):
            yield start[end - n:end], stop[end - n:end]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 1000):
                batch = whole.slice(begin, 1000)
                row = pa.RecordBatch.from_arrays(batch.column(0).flatten(), names)
                texts = [(t, _covered(len(t), *r)) for t, r in zip(byte_views(row.column(at)), ranges(batch.column(1)))]
                if words:
                    for (text, mask), (start, stop) in zip(texts, ranges(batch.column(2))):
                        if len(start):
                            _, begins, ends = words_of(text)
                            mask |= _covered(len(text), begins[start], ends[stop - 1])
                yield make(row, texts)

    return source.mapInArrow(rows, result)


def repeat_report(docs: DataFrame) -> DataFrame:
    """Bytes, removed bytes, removed runs and the hash of what is kept, for each row."""
    def make(batch: pa.RecordBatch, texts: list) -> pa.RecordBatch:
        runs = [int(np.count_nonzero(m[1:] & ~m[:-1]) + (len(m) > 0 and m[0])) for _, m in texts]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(t) for t, _ in texts], pa.int64()), pa.array([int(m.sum()) for _, m in texts], pa.int64()),
             pa.array(runs, pa.int64()), pa.array([sha256(t[~m].tobytes()).hexdigest() for t, m in texts], pa.string())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _apply(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string", make)


def without_repeats(docs: DataFrame, words: int | None = None) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``.

    A passage goes if it has ``LENGTH`` bytes or more or, if given, at least
    ``words`` words, however they are spaced. Characters of which only a part would remain go too. Null texts stay null.
    """
    def make(batch: pa.RecordBatch, texts: list) -> pa.RecordBatch:
        at = batch.schema.names.index("text")
        valid = batch.column(at).is_valid().to_pylist()
        kept = [t[~m].tobytes().decode("utf-8", "ignore") if ok else None for (t, m), ok in zip(texts, valid)]
        return batch.set_column(at, "text", pa.array(kept, pa.string()))

    return _apply(docs, docs.schema, make, words)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    return repeat_report(documents(spark, root))
