"""Token ids of a corpus in compact binary segments, readable from any block.

Ids are stored by patched frame of reference.  Each block of 256 ids keeps its
minimum once and the differences to it at one bit width, chosen so that a given
share of them fits; the high bits of the others go to the block's exception
list.  A segment holds whole documents and an index of its block starts.

Segments are rows of a Parquet table, so Spark's own writers commit them, on
any file system and with executors lost on the way.

Segment layout, little-endian: magic ``PFR1``, then unsigned 32-bit numbers of
documents, ids and blocks; the documents' lengths (u4 each); per block its
minimum (u4), first payload word (u4), first exception (u4) and width (u1); the
exceptions' positions (u1) and high bits (u4); the payload (u8 words).
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seqdex.llm.rows import pieces, text_rows

BLOCK = 256
MAGIC = b"PFR1"
#: Ids after which a segment is closed, and words in a generation of those whose ids a task remembers.
SEGMENT_IDS = 1 << 19
CACHED_WORDS = 500_000

#: Letters up to this one only change case in the tokenizer's normal form; later ones go through all of it.
LAST_PLAIN = "\u012f"
#: Byte-level vocabularies write the bytes that don't print as the characters from 256 on, in order.
BYTE_SYMBOLS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


def _move_bits(values: np.ndarray, width: int, pack: bool) -> np.ndarray:
    """Rows of 64 values to rows of ``width`` 64-bit words, or back."""
    source = np.ascontiguousarray(values.T)
    out = np.zeros((width if pack else 64, values.shape[0]), np.uint64)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        over = shift + width - 64
        if pack:
            out[word] |= source[i] << np.uint64(shift)
            if over > 0:
                out[word + 1] |= source[i] >> np.uint64(width - over)
        else:
            out[i] = source[word] >> np.uint64(shift)
            if over > 0:
                out[i] |= source[word + 1] << np.uint64(width - over)
    return out.T if pack else out.T & np.uint64((1 << width) - 1)


def pack_segment(ids: np.ndarray, lengths: np.ndarray, fits: float = 0.97) -> bytes:
    """A segment of documents with these token counts; ``fits`` is the share of a block's ids kept in line."""
    n_blocks = -(-len(ids) // BLOCK)
    rows = np.zeros(n_blocks * BLOCK, np.uint32)
    rows[:len(ids)] = ids
    rows[len(ids):] = ids[-1] if len(ids) else 0
    rows = rows.reshape(n_blocks, BLOCK)
    low = rows.min(axis=1) if n_blocks else np.empty(0, np.uint32)
    rest = rows - low[:, None]
    at = min(BLOCK - 1, int(np.ceil(fits * BLOCK)) - 1)
    limit = np.partition(rest, at, axis=1)[:, at] if n_blocks else low
    width = np.frexp(limit.astype(np.float64))[1].astype(np.uint8)
    high = rest.astype(np.uint64) >> width[:, None]
    block, position = np.nonzero(high)
    first_word = np.r_[0, np.cumsum(width.astype(np.int64) * (BLOCK // 64))]
    payload = np.zeros(first_word[-1], np.uint64)
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        packed = _move_bits((rest[own].astype(np.uint64) & np.uint64((1 << int(w)) - 1)).reshape(-1, 64), int(w), True)
        payload[first_word[own][:, None] + np.arange(BLOCK // 64 * int(w))] = packed.reshape(len(own), -1)
    head = np.array([len(lengths), len(ids), n_blocks], "<u4")
    first_exception = np.searchsorted(block, np.arange(n_blocks))
    return b"".join([MAGIC, head.tobytes(), lengths.astype("<u4").tobytes(), low.astype("<u4").tobytes(),
                     first_word[:-1].astype("<u4").tobytes(), first_exception.astype("<u4").tobytes(),
                     width.tobytes(), position.astype(np.uint8).tobytes(), high[block, position].astype("<u4").tobytes(),
                     payload.astype("<u8").tobytes()])


class Segment:
    """A packed segment; only the blocks that a request touches are unpacked."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a token segment")
        n_docs, self.n_ids, n = (int(x) for x in np.frombuffer(data, "<u4", 3, 4))
        self.lengths = np.frombuffer(data, "<u4", n_docs, 16)
        at = 16 + 4 * n_docs
        self._low, self._word, self._exception = np.frombuffer(data, "<u4", 3 * n, at).reshape(3, n)
        self._width = np.frombuffer(data, np.uint8, n, at + 12 * n)
        at += 13 * n
        words = int(self._width.sum(dtype=np.int64)) * (BLOCK // 64)
        n_exceptions = (len(data) - at - 8 * words) // 5
        self._position = np.frombuffer(data, np.uint8, n_exceptions, at)
        self._high = np.frombuffer(data, "<u4", n_exceptions, at + n_exceptions)
        self._payload = np.frombuffer(data, "<u8", words, at + 5 * n_exceptions)

    def ids(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """The ids from ``start`` to ``end`` of the segment."""
        end = self.n_ids if end is None else end
        if end <= start:
            return np.empty(0, "<u4")
        first, last = start // BLOCK, -(-end // BLOCK)
        width = self._width[first:last]
        out = np.zeros((last - first, BLOCK), np.uint64)
        for w in np.unique(width[width > 0]):
            own = np.flatnonzero(width == w)
            words = self._payload[self._word[first + own].astype(np.int64)[:, None] + np.arange(BLOCK // 64 * int(w))]
            out[own] = _move_bits(words.reshape(-1, int(w)), int(w), False).reshape(len(own), BLOCK)
        bounds = np.r_[self._exception, len(self._high)][first:last + 1].astype(np.int64)
        block = np.repeat(np.arange(last - first), np.diff(bounds))
        own = slice(bounds[0], bounds[-1])
        out[block, self._position[own]] |= self._high[own].astype(np.uint64) << width[block].astype(np.uint64)
        out += self._low[first:last, None]
        return out.astype("<u4").ravel()[start - first * BLOCK:end - first * BLOCK]


class WordEncoder(dict):
    """Encodes texts with a tokenizer that lowers case and drops white space: the ids of each word, found when first asked for.

    Such a tokenizer treats what stands between spaces or line ends on its own,
    and a full stop or comma after a word apart from the word. Words are
    remembered in two generations: when the younger is full, the older one is
    forgotten but for words that were used since.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__({"": b""})
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._older: dict[str, bytes] = {}
        self._marks = {mark: self._encode(mark) for mark in ".,"}

    def _encode(self, word: str) -> bytes:
        return array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _find(self, word: str) -> bytes:
        mark = self._marks.get(word[-1])
        stem = word[:-1] if mark else word
        if not stem.isalpha() or not (stem.isascii() or max(stem) <= LAST_PLAIN):
            return self._encode(word)
        lower = stem.lower()
        if lower != word:
            return self[lower] + mark if mark else self[lower]
        symbols = lower if lower.isascii() else lower.encode().decode("latin-1").translate(BYTE_SYMBOLS)
        return array("I", [t.id for t in self._model.tokenize(symbols)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            ids = self._find(word)
        self[word] = ids
        return ids

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The texts' ids as little-endian unsigned 32-bit integers."""
        if len(self) > CACHED_WORDS:
            self._older = dict(self)
            self.clear()
            self[""] = b""
        return [b"".join(map(self.__getitem__, t.replace("\n", " ").split(" "))) for t in texts]


@lru_cache(1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(tokenizer_json)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every document and write the ids, in ascending order of ``id_col``, as segments to ``path``.

    ``end_id`` follows each document, so a null or empty text is that id alone.
    Null ids come first; rows with one id follow each other by text. Other
    columns are not written. The texts are dealt out by ranges of ``id_col``
    before they are encoded, so each is encoded once.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(vocabulary.value), TaskContext.get().partitionId()
        held, size, start, number = [], 0, 0, 0

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(x for _, x in held), "<u4")
            packed = pack_segment(ids, np.array([len(x) // 4 for _, x in held]))
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()),
                "start_in_part": pa.array([start], pa.int64()), "n_ids": pa.array([len(ids)], pa.int64()),
                "doc_ids": pa.array([[i for i, _ in held]], pa.list_(pa.int64())), "segment": pa.array([packed], pa.binary())})

        for batch in batches:
            for piece in pieces(batch):
                for i, ids in zip(piece.column(0).to_pylist(), encoder(piece.column(1).to_pylist()), strict=True):
                    held.append((i, ids + end))
                    size += len(ids) // 4 + 1
                    if size >= SEGMENT_IDS:
                        yield segment()
                        held, start, size, number = [], start + size, 0, number + 1
        if held:
            yield segment()

    (text_rows(docs, id_col, text_col).repartitionByRange(F.col(id_col)).sortWithinPartitions(id_col, text_col)
     .mapInArrow(run, "part int, number int, start_in_part long, n_ids long, doc_ids array<bigint>, segment binary")
     .write.option("compression", "none").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token table: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included.
    """
    segments = spark.read.parquet(path)
    # one row per writing task, so the window and the broadcast stay small
    parts = (segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before")))
    located = (segments.join(F.broadcast(parts), "part")
               .select((F.col("before") + F.col("start_in_part")).alias("start"), "doc_ids", "segment"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, data = (batch.column(c)[row].as_py() for c in range(3))
                segment = Segment(data)
                ends = np.cumsum(segment.lengths, dtype=np.int64)
                starts = ends - segment.lengths
                ids = segment.ids().tobytes()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_ids, pa.int64()), "start": pa.array(starts + start, pa.int64()),
                    "n_tokens": pa.array(segment.lengths, pa.int64()),
                    "ids": pa.array([ids[4 * a:4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary())})

    return located.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
