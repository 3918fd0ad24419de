"""SentencePiece (BPE) encoding and decoding by suffix-array matching.

The distinct words of a batch are concatenated and their suffixes sorted.
Every vocabulary piece is binary-searched in the suffix array, which yields
all its occurrences at once as edges from a start to an end position. The
edges are laid out by position, and each word is then relaxed: starting from
single characters, the best-scored edge that spans two neighbouring symbols
joins them, until none is left. That is the rule of SentencePiece BPE models,
so ids equal those of the original library. Characters outside the
vocabulary fall back to their bytes.

Supported are models whose pieces hold the word mark only at their start,
with identity normalisation, a dummy prefix and byte fallback.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prlens.llm.frames import documents

MARK = "▁"
NONE = np.iinfo(np.int32).max
CHUNK = 400_000  # characters matched at once
CACHE = 400_000  # distinct words whose ids a task remembers
LONG = 200  # characters from which a word is relaxed by itself
_RUNS = re.compile(r" +[^ ]*")


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start .. start + length - 1 of every run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Pieces:
    """The vocabulary of a SentencePiece BPE model file."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        self.byte_ids = np.full(256, model.unk_id(), np.int32)
        self.spelling = [b""] * len(every)
        normal = []
        for i in every:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.spelling[i] = bytes([int(piece[3:5], 16)])
            elif not model.is_control(i) and not model.is_unknown(i) and not model.is_unused(i):
                self.spelling[i] = piece.replace(MARK, " ").encode()
                normal.append((-model.get_score(i), i, piece.replace(MARK, " ")))
        normal.sort()
        if any(" " in text.lstrip(" ") for _, _, text in normal):
            raise ValueError("pieces that span words are not supported")
        self.ids = np.array([i for _, i, _ in normal], np.int32)  # best score first
        self.width = max(len(text) for _, _, text in normal)
        letters = sorted(set("".join(text for _, _, text in normal)))
        self.code = np.zeros(0x110000, np.uint16)
        self.code[[ord(c) for c in letters]] = np.arange(2, len(letters) + 2)
        self.code[self.code == 0] = 1  # outside the vocabulary; 0 parts the words
        table = np.zeros((len(normal), self.width), ">u2")
        self.lengths = np.array([len(text) for _, _, text in normal])
        for row, (_, _, text) in zip(table, normal):
            row[:len(text)] = self.code[[ord(c) for c in text]]
        self.first = table.view(f"S{2 * self.width}")[:, 0]
        table = np.where(np.arange(self.width) < self.lengths[:, None], table, 0xFFFF).astype(">u2")
        self.last = table.view(f"S{2 * self.width}")[:, 0]
        self.bytes_at = np.concatenate([[0], np.cumsum([len(s) for s in self.spelling])])
        self.all_bytes = np.frombuffer(b"".join(self.spelling), np.uint8)

    def _edges(self, codes: np.ndarray) -> np.ndarray:
        """For each position and length, the rank of the piece found there, or NONE."""
        padded = np.concatenate([codes, np.zeros(self.width, np.uint16)]).astype(">u2")
        suffixes = np.lib.stride_tricks.sliding_window_view(padded, self.width)[:len(codes)].copy().view(f"S{2 * self.width}")[:, 0]
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        low, high = np.searchsorted(suffixes, self.first), np.searchsorted(suffixes, self.last, "right")
        found = np.full((len(codes), self.width + 1), NONE, np.int32)
        piece = np.repeat(np.arange(len(self.ids), dtype=np.int32), high - low)
        found[order[_ragged(low, high - low)], self.lengths[piece]] = piece
        return found

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, each with its leading mark, in one array, and the number of ids of each."""
        ids, counts, start = [], [], 0
        while start < len(words):
            stop, size = start, 0
            while stop < len(words) and (size < CHUNK or stop == start):
                size += len(words[stop]) + 2
                stop += 1
            part = self._relaxed(words[start:stop])
            ids.append(part[0])
            counts.append(part[1])
            start = stop
        return (np.concatenate(ids), np.concatenate(counts)) if ids else (np.empty(0, np.int32), np.empty(0, int))

    def _relaxed(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        points = np.frombuffer(("\0".join(" " + w for w in words)).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.array([len(w) + 1 for w in words])
        begins = np.cumsum(lengths + 1) - lengths - 1
        codes = self.code[points]
        codes[begins[1:] - 1] = 0
        edges = self._edges(codes)
        ends = np.zeros(len(codes), np.int64)  # of the symbol that starts here, 0 within symbols
        for word in np.flatnonzero(lengths >= LONG):
            self._relax_long(edges, ends, int(begins[word]), int(begins[word] + lengths[word]))
        short = np.flatnonzero(lengths < LONG)
        at = _ragged(begins[short], lengths[short])
        end, size = at + 1, lengths[short]
        while len(size):
            head = np.cumsum(size) - size
            span = np.empty_like(end)
            span[:-1] = end[1:] - at[:-1]
            span[head + size - 1] = 0
            rank = edges[at, np.where(span <= self.width, span, 0)].astype(np.int64)
            best = np.minimum.reduceat((rank << 32) | np.arange(len(rank)), head)
            joins = best >> 32 < NONE
            done = np.repeat(~joins, size)
            ends[at[done]] = end[done]
            left = best[joins] & 0xFFFFFFFF
            end[left] = end[left + 1]
            keep = ~done
            keep[left + 1] = False
            at, end, size = at[keep], end[keep], size[joins] - 1
        symbols = np.flatnonzero(ends)
        rank = edges[symbols, ends[symbols] - symbols]
        word = np.searchsorted(begins, symbols, "right") - 1
        known = rank < NONE
        ids, counts = np.where(known, self.ids[np.where(known, rank, 0)], -1), np.ones(len(symbols), int)
        if not known.all():  # byte fallback
            strange, which = np.unique(points[symbols[~known]], return_inverse=True)
            spelled = [chr(c).encode("utf-8", "surrogatepass") for c in strange]
            size = np.array([len(s) for s in spelled])
            counts[~known] = size[which]
            ids = np.repeat(ids, counts)
            ids[ids < 0] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)][_ragged((np.cumsum(size) - size)[which], size[which])]
        return ids.astype(np.int32), np.bincount(word, counts, len(words)).astype(int)

    def _relax_long(self, edges: np.ndarray, ends: np.ndarray, begin: int, stop: int) -> None:
        """Relax one word with a priority queue: time grows as n log n, whatever its length."""
        after = {p: p + 1 for p in range(begin, stop)}
        before = {p + 1: p for p in range(begin, stop)}
        queue = [(int(edges[p, 2]), p, p + 1, p + 2) for p in range(begin, stop - 1) if edges[p, 2] < NONE] if self.width > 1 else []
        heapify(queue)

        def offer(a: int, middle: int, b: int) -> None:
            if b - a <= self.width and edges[a, b - a] < NONE:
                heappush(queue, (int(edges[a, b - a]), a, middle, b))

        while queue:
            _, a, middle, b = heappop(queue)
            if after.get(a) != middle or after.get(middle) != b:
                continue
            after[a], before[b] = b, a
            del after[middle], before[middle]
            if b < stop:
                offer(a, b, after[b])
            if a > begin:
                offer(before[a], a, b)
        ends[list(after)] = list(after.values())

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of the ids, without the dummy prefix."""
        text = self.all_bytes[_ragged(self.bytes_at[ids], self.bytes_at[ids + 1] - self.bytes_at[ids])].tobytes()
        return text[1:] if text[:1] == b" " else text


class Encoder:
    """Encodes whole texts; remembers the ids of words it has seen."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.ids, self.counts = np.empty(0, np.int32), np.empty(0, int)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        if len(self.index) > CACHE:
            self.forget()
        index, known = self.index, len(self.index)
        rows = []
        for text in texts:
            if not text:
                rows.append(np.empty(0, np.int64))
                continue
            text = text.replace(MARK, " ")
            plain = "  " not in text and text[0] != " " and text[-1] != " "
            words = text.split(" ") if plain else [w[1:] for w in _RUNS.findall(" " + text)]
            rows.append(np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words)))
        if len(index) > known:
            ids, counts = self.pieces.encode_words(list(index)[known:])
            self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
        words = np.concatenate(rows) if rows else np.empty(0, np.int64)
        starts = np.cumsum(self.counts) - self.counts
        sizes = self.counts[words]
        total = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(int)]
        return self.ids[_ragged(starts[words], sizes)], np.diff(total)


def encode_texts(docs: DataFrame, model: bytes, keep: list[str], text: str = "text") -> DataFrame:
    """Add ``ids``, ``n_tokens`` and ``round_trip`` to the ``keep`` columns.

    ``model`` is the content of a model file. Null and empty texts have no
    ids. ``round_trip`` tells whether decoding the ids gives the text again;
    it is false only for texts that hold the word mark itself, which decodes
    to a space.
    """
    source = docs.select(*keep, F.col(text).alias("_text"))
    schema = source.drop("_text").withColumns({"ids": F.array().cast("array<int>"), "n_tokens": F.lit(0), "round_trip": F.lit(True)}).schema

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(load_pieces(model))
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                texts = batch.column(batch.num_columns - 1).to_pylist()
                ids, counts = encoder.encode(texts)
                steps = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                same = [encoder.pieces.decode(ids[a:b]) == (t or "").encode() for a, b, t in zip(steps[:-1], steps[1:], texts)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.ListArray.from_arrays(pa.array(steps), pa.array(ids)), pa.array(counts.astype(np.int32)), pa.array(same, pa.bool_())],
                    [*batch.schema.names[:-1], "ids", "n_tokens", "round_trip"])

    return source.mapInArrow(rows, schema)


_LOADED: dict[int, Pieces] = {}


def load_pieces(model: bytes) -> Pieces:
    """Read a model file's content, once per process."""
    import tempfile

    if hash(model) not in _LOADED:
        with tempfile.NamedTemporaryFile(suffix=".model") as f:
            f.write(model)
            f.flush()
            _LOADED[hash(model)] = Pieces(f.name)
    return _LOADED[hash(model)]


def model_content(path: str | None = None) -> bytes:
    """Read a model file; by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    import os

    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and check that it decodes to the same text."""
    return encode_texts(documents(spark, root), model_content(), ["doc_id"])
