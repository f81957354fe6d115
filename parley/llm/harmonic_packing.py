"""Harmonic packing of tokenized documents into training sequences without padding.

Documents are classed by how many of their length fit into a sequence: class
``k`` holds lengths above 1/(k+1) and up to 1/k of it, and each of its sequences takes
exactly ``k`` whole documents. The room that is left in them goes to the next documents that are
no longer than all such room together: whole where a room is wide enough,
cut otherwise. Every task fills sequences of its own, so nothing is shuffled. What a task has
in unfinished sequences at its end is laid end to end and cut where a sequence ends; the
last one is cut at powers of two, lengths that need no padding.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from parley.llm.token_ids import blank_words, library_words
from parley.llm.words import slices

CLASSES = 32
"""Shorter documents than this share of a sequence count as of the last class."""
_TASKS = 1 << 32
PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    """A run of a document's ids: where it starts, the ids, and how many the document has."""

    key: object
    start: int
    ids: np.ndarray
    total: int


class Sequences:
    """The unfinished sequences of one task. ``out`` receives the rows of finished ones."""

    def __init__(self, capacity: int, first: int) -> None:
        self.capacity, self.number, self.held = capacity, first, 0
        self.out: list[tuple] = []
        self.classes: list[list[Piece]] = [[] for _ in range(CLASSES + 1)]
        self.gaps: list[tuple[int, int]] = []
        self.waiting: dict[int, list[Piece]] = {}
        self.room = 0

    def _finish(self, pieces: list[Piece]) -> None:
        offset = 0
        for piece in pieces:
            size = len(piece.ids)
            self.out.append((piece.key, piece.start, size, crc32(piece.ids), piece.total, self.number, offset))
            offset += size
        self.number += 1

    def add(self, key: object, ids: np.ndarray) -> None:
        """Take one document."""
        full = len(ids) - len(ids) % self.capacity
        for start in range(0, full, self.capacity):
            self._finish([Piece(key, start, ids[start : start + self.capacity], len(ids))])
        rest = Piece(key, full, ids[full:].copy(), len(ids))
        if not len(rest.ids):
            return
        if len(rest.ids) <= self.room:
            return self._fill(rest)
        kind = min(self.capacity // len(rest.ids), CLASSES)
        held = self.classes[kind]
        held.append(rest)
        if len(held) == kind:
            self.classes[kind] = []
            gap = self.capacity - sum(len(piece.ids) for piece in held)
            self._wait(held, gap)

    def _wait(self, pieces: list[Piece], gap: int) -> None:
        """Finish a sequence, or keep it until its ``gap`` is filled."""
        if not gap:
            return self._finish(pieces)
        self.held += 1
        insort(self.gaps, (gap, self.held))
        self.waiting[self.held] = pieces
        self.room += gap

    def _fill(self, piece: Piece) -> None:
        """Put a piece into the narrowest gap that takes it whole, or cut it over the widest ones."""
        while True:
            at = min(bisect_left(self.gaps, (len(piece.ids), 0)), len(self.gaps) - 1)
            gap, name = self.gaps.pop(at)
            self.room -= gap
            size = min(gap, len(piece.ids))
            pieces = self.waiting.pop(name)
            pieces.append(piece._replace(ids=piece.ids[:size]))
            self._wait(pieces, gap - size)
            if size == len(piece.ids):
                return
            piece = piece._replace(start=piece.start + size, ids=piece.ids[size:])

    def close(self) -> None:
        """Lay what is left end to end, in sequences that need no padding."""
        left = [piece for held in [*self.waiting.values(), *self.classes] for piece in held]
        total = sum(len(piece.ids) for piece in left)
        sizes = [self.capacity] * (total // self.capacity)
        sizes += [1 << bit for bit in reversed(range(self.capacity.bit_length())) if total % self.capacity >> bit & 1]
        left.reverse()
        for size in sizes:
            pieces = []
            while size:
                piece = left.pop()
                if len(piece.ids) > size:
                    left.append(piece._replace(start=piece.start + size, ids=piece.ids[size:]))
                    piece = piece._replace(ids=piece.ids[:size])
                pieces.append(piece)
                size -= len(piece.ids)
            self._finish(pieces)


def _pack(batches: Iterator[pa.RecordBatch], name: str, end_id: int, capacity: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    words = library_words(SparkFiles.get(name))
    open_ = Sequences(capacity, TaskContext.get().partitionId() * _TASKS)

    def finished() -> pa.RecordBatch:
        rows, open_.out = open_.out, []
        columns = zip(*rows) if rows else [[] for _ in schema]
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)

    for batch in batches:
        for part in slices(batch, "text"):
            parts, first = blank_words(part.column("text"))
            ids, counts = words.of(parts)
            edges = np.append(0, np.cumsum(counts))[first]
            closed = np.insert(ids, edges[1:], end_id).astype("<u4")
            edges += np.arange(len(edges))
            for key, start, end in zip(part.column("id").to_pylist(), edges[:-1].tolist(), edges[1:].tolist()):
                open_.add(key, closed[start:end])
            yield finished()
    open_.close()
    yield finished()


def pack_tokens(
    documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Where every token of every document goes, one row per piece of a document.

    ``tokenizer`` is the path of a ``tokenizers`` file whose words never hold white space. A document is
    the ids of its whole text, followed by ``end_id``, so a null or empty text has one token. Columns: the key,
    ``start`` and ``length`` of the piece in its document, ``ids_crc32`` of its ids as little-endian 32-bit numbers,
    ``doc_tokens``, ``sequence_id`` and the piece's ``offset`` there. Sequences have ``capacity`` (a power of two) tokens;
    at most one per power of two below it and task is shorter. Repeated and null keys are packed row by
    row; other columns are ignored. Long documents fill whole sequences first. No documents give no rows.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    documents.sparkSession.sparkContext.addFile(tokenizer)
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {PIECE}"
    arrow = to_arrow_schema(documents.sparkSession.createDataFrame([], schema).schema)
    packed = rows.mapInArrow(partial(_pack, name=tokenizer.rpartition("/")[2], end_id=end_id, capacity=capacity, schema=arrow), schema)
    return packed.withColumnRenamed("id", key)

