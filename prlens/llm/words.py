"""Split batches of texts into words, many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from prlens.llm.frames import byte_views

TOGETHER = 1 << 20  # bytes of text split in one go; a longer text is split by itself


class Words(NamedTuple):
    """The words of some texts: ``raw[start:end]`` each, of text number ``owner``.

    ``raw`` holds the texts one after another with a line feed behind each.
    """

    raw: np.ndarray
    start: np.ndarray
    end: np.ndarray
    owner: np.ndarray

    def joined(self, kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The words, or those ``kept``, with one space behind each, and where each starts."""
        start, end = (self.start, self.end) if kept is None else (self.start[kept], self.end[kept])
        raw = self.raw.copy()
        raw[end] = ord(" ")
        change = np.zeros(len(raw) + 1, np.int8)
        change[start] += 1
        change[end + 1] -= 1
        return raw[np.cumsum(change[:-1], dtype=np.int8) > 0], np.concatenate([[0], np.cumsum(end - start + 1)])


def slices(batch: pa.RecordBatch, column: int, size: int = TOGETHER) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Parts of a batch with the bytes of their texts, about ``size`` bytes at a time."""
    texts = list(byte_views(batch.column(column)))
    group = np.cumsum([len(t) + 1 for t in texts]) // size
    bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    for begin, end in zip(bounds, bounds[1:]):
        if end > begin:
            yield batch.slice(begin, end - begin), texts[begin:end]


def split(texts: list[np.ndarray], letters: np.ndarray, lower: bool = False) -> Words:
    """Words are runs of the bytes that ``letters`` marks; a line feed must not be one."""
    gap = np.array([10], np.uint8)
    raw = np.concatenate([part for text in texts for part in (text, gap)])
    if lower:
        raw[(raw >= ord("A")) & (raw <= ord("Z"))] += 32
    word = np.concatenate([[False], letters[raw]])
    bounds = np.flatnonzero(word[1:] != word[:-1])
    start, end = bounds[::2], bounds[1::2]
    ends = np.cumsum([len(text) + 1 for text in texts])
    return Words(raw, start, end, np.searchsorted(ends, start, "right"))
