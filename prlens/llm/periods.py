"""Find stretches of a text that repeat themselves, such as a phrase said over and over.

A run is a longest possible stretch of words in which words ``period`` apart
are equal, and which holds its period at least three times. The words arrive one
after another and are watched by catchers, one for each completed block of 1,
2, 4, 8 ... words. The catcher of a block of B words waits for squares, that is
a phrase of B to 2B - 1 words that starts with the block and is said twice.
Fingerprints tell where the block occurs again; the words themselves then show
how far the repetition reaches to both sides. Squares of one period that overlap
are the same run. A run that reaches the last word so far grows with the words
appended after it.

Every run is caught: it holds a square that starts at a block of its size. A
square inside a run of a shorter period only says the same phrase several times
over, and is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prlens.llm.similar_sets import _BACK, _BASE, _SPACE, _mix, _powers
from prlens.llm.words import slices, split

SHORTEST = 24  # words of a run
REPEATS = 3  # times that a run holds its period
STRETCH = 1 << 16  # words appended at a time


class SquareCatcher:
    """Runs of a growing sequence of up to ``capacity`` numbers, none of them longer than ``longest``."""

    def __init__(self, capacity: int, longest: int):
        self.words = np.empty(capacity, np.int64)
        self.sums = np.zeros(capacity + 1, np.uint64)
        self.size = 0
        self.blocks = [0] * max(longest // REPEATS, 0).bit_length()  # caught so far, by level
        self.runs: list[list[int]] = []  # start, stop, period
        self.newest: dict[int, list[int]] = {}  # last run of each period

    def append(self, words: np.ndarray) -> None:
        before, self.size = self.size, self.size + len(words)
        self.words[before:self.size] = words
        powers = _powers(_BASE, self.size)[before:self.size]
        self.sums[before + 1:self.size + 1] = self.sums[before] + np.cumsum(_mix(words.view(np.uint64)) * powers)
        for run in self.newest.values():
            if run[1] == before:
                run[1] = self._stop(before - run[2], run[2])
        for level in range(len(self.blocks)):
            # By then, all squares of the block and half a period more are there.
            self._catch(level, (self.size >> level) - 4)

    def finish(self) -> np.ndarray:
        """Rows (start, stop, period) of all runs, by start."""
        for level in range(len(self.blocks)):
            self._catch(level, (self.size - 1 >> level) - 1)
        runs = np.array(self.runs, np.int64).reshape(-1, 3)
        runs = runs[runs[:, 1] - runs[:, 0] >= REPEATS * runs[:, 2]]
        return runs[np.lexsort((runs[:, 2], runs[:, 0]))]

    def _prints(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * _powers(_BACK, self.size + 1)[start]

    def _catch(self, level: int, upto: int) -> None:
        """Let the catchers of the next blocks, up to number ``upto``, report their squares."""
        block, together = 1 << level, max(STRETCH >> level, 1)
        while self.blocks[level] < upto:
            first = self.blocks[level]
            count = min(together, upto - first)
            self.blocks[level] += count
            place = np.arange(first * block, min((first + count + 1) * block, self.size - block + 1))
            prints = np.zeros((count + 1) * block, np.uint64)
            prints[:len(place)] = self._prints(place, block)
            again = np.flatnonzero(prints[block:].reshape(count, block) == prints[:count * block:block, None])
            if len(again):
                self._report(block, first * block + again // block * block, block + again % block)

    def _report(self, block: int, place: np.ndarray, period: np.ndarray) -> None:
        """Turn repeated blocks into runs: words from ``place`` on may repeat after ``period``."""
        least = (REPEATS - 1) * period - block + 1  # what a run repeats from its first block on
        fits = place + period + least <= self.size
        shorter = np.array([r[:2] for r in self.runs if r[2] < block], np.int64).reshape(-1, 2)
        if len(shorter):
            shorter = shorter[np.argsort(shorter[:, 0])]
            reach = np.concatenate([[0], np.maximum.accumulate(shorter[:, 1])])
            fits &= reach[np.searchsorted(shorter[:, 0], place, "right")] < place + 2 * period
        place, period, least = place[fits], period[fits], least[fits]
        same = self._prints(place, least) == self._prints(place + period, least)
        place, period = place[same], period[same]
        order = np.lexsort((place, period))
        place, period = place[order], period[order]
        # Neighbouring blocks with the same period lie in one run.
        new = np.concatenate([[True], (period[1:] != period[:-1]) | (place[1:] != place[:-1] + block)])[:len(place)]
        for at, q in zip(place[new].tolist(), period[new].tolist()):
            known = self.newest.get(q)
            if known and at + q < known[1]:
                continue
            run = [self._start(at, q), self._stop(at, q), q]
            if run[1] - run[0] >= 2 * q:
                self.runs.append(run)
                self.newest[q] = run

    def _stop(self, at: int, period: int) -> int:
        """End of the stretch from ``at`` on in which words ``period`` apart are equal."""
        size = 64
        while at + period < self.size:
            end = min(at + size, self.size - period)
            differs = self.words[at:end] != self.words[at + period:end + period]
            if differs.any():
                return at + period + int(differs.argmax())
            at, size = end, 2 * size
        return self.size

    def _start(self, at: int, period: int) -> int:
        size = 64
        while at:
            begin = max(at - size, 0)
            differs = self.words[begin:at] != self.words[begin + period:at + period]
            if differs.any():
                return at - int(differs[::-1].argmax())
            at, size = begin, 2 * size
        return 0


def _runs_of(texts: list[np.ndarray]):
    """The words of the texts, with the runs (start, stop, period) and the text of each run."""
    words = split(texts, ~_SPACE)
    steps = np.concatenate([[0], np.cumsum(words.end - words.start)])
    content = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words.start), [
        None, pa.py_buffer(steps), pa.py_buffer(words.raw[~_SPACE[words.raw]])])
    count = np.bincount(words.owner, minlength=len(texts))
    # Texts follow each other with a number of its own between them, which nothing repeats.
    border = np.cumsum(count + 1) - 1
    sequence = np.empty(len(words.start) + len(texts), np.int64)
    sequence[border] = -1 - np.arange(len(texts))
    sequence[np.arange(len(words.start)) + words.owner] = content.dictionary_encode().indices.to_numpy()
    catcher = SquareCatcher(len(sequence), int(count.max()))
    for begin in range(0, len(sequence), STRETCH):
        catcher.append(sequence[begin:begin + STRETCH])
    runs = catcher.finish()
    runs = runs[runs[:, 1] - runs[:, 0] >= SHORTEST]
    owner = np.searchsorted(border, runs[:, 0])
    runs[:, :2] -= owner[:, None]  # numbered as in ``words``
    return words, count, runs, owner


def collapsed(docs: DataFrame) -> DataFrame:
    """Say repeated phrases once: ``doc_id``, ``n_words``, ``runs`` and the shortened ``text``.

    ``runs`` lists start (a word number from 0), length and period of each run
    by start, then period. Of every run the first period stays, unless
    another run covers it. The kept words are joined by single spaces. A null
    text stays null and has no runs; repeated rows are treated alike; an empty
    table gives an empty result; other columns are ignored.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, texts in slices(whole, 1):
                words, count, runs, owner = _runs_of(texts)
                before = np.concatenate([[0], np.cumsum(count)])
                change = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 1], -1)
                kept = np.cumsum(change[:-1]) == 0
                content, place = words.joined(kept)
                left = np.concatenate([[0], np.cumsum(np.bincount(words.owner[kept], minlength=len(texts)))])
                content, place = content.tobytes(), place[left].tolist()
                found = pa.StructArray.from_arrays(
                    [pa.array(runs[:, 0] - before[owner]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], ["start", "length", "period"])
                steps = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))]).astype(np.int32)
                valid = batch.column(1).is_valid().to_pylist()
                text = [content[a:max(b - 1, a)].decode() if ok else None for a, b, ok in zip(place, place[1:], valid)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(count.astype(np.int64)), pa.ListArray.from_arrays(pa.array(steps), found), pa.array(text, pa.string())],
                    ["doc_id", "n_words", "runs", "text"])

    source = docs.select("doc_id", "text")
    schema = source.select("doc_id", F.lit(0).cast("long").alias("n_words"),
                           F.lit(None).cast("array<struct<start:long,length:long,period:long>>").alias("runs"), "text").schema
    return source.mapInArrow(rows, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the run that says its phrase most often, and digests of runs and shortened text."""
    oftenest = F.expr("""array_sort(runs, (a, b) -> CASE
        WHEN a.length * b.period != b.length * a.period THEN if(a.length * b.period > b.length * a.period, -1, 1)
        WHEN a.start != b.start THEN if(a.start < b.start, -1, 1)
        ELSE if(a.period < b.period, -1, if(a.period > b.period, 1, 0)) END)""")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return (collapsed(docs).withColumn("most", F.get(oftenest, F.lit(0)))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"),
                    F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"), "n_words"))
