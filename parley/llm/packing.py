"""Conflict-constrained best-fit packing of documents into fixed-length sequences.

Documents are dealt at random into groups of bounded size, and every group is
packed in one pass, longest documents first. The open sequences lie ordered by
the room they have left, each with bitmaps of the sources and duplicate
clusters it holds. The search starts at the tightest sequence that has the
room and goes on to its successors until one has no conflict; if none is left,
the document opens a new sequence.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

GROUP_ROWS = 10_000
BITS = 1 << 12
CLUSTER_BITS = 1 << 16
_NUMBERS = 1 << 32


class Sequences:
    """The open sequences of one group."""

    def __init__(self, capacity: int, per_source: int) -> None:
        self.capacity = capacity
        self.opened = 0
        self.room: list[tuple[int, int]] = []
        self.clusters: dict[int, int] = {}
        self.sources: dict[int, list[int]] = {}
        self.per_source = per_source

    def place(self, length: int, source: int, clusters: Iterable[int]) -> tuple[int, int]:
        """Put a document into the tightest sequence without a conflict: its number and where the document starts."""
        source_bit, cluster_bits = 1 << source % BITS, 0
        for cluster in clusters:
            cluster_bits |= 1 << cluster % CLUSTER_BITS
        at = bisect_left(self.room, (length, -1))
        while at < len(self.room):
            room, number = self.room[at]
            if not (self.clusters[number] & cluster_bits or self.sources[number][-1] & source_bit):
                del self.room[at]
                break
            at += 1
        else:
            room, number = self.capacity, self.opened
            self.opened += 1
            self.clusters[number], self.sources[number] = 0, [0] * self.per_source
        self.clusters[number] |= cluster_bits
        levels = self.sources[number]
        for level, held in enumerate(levels):
            if not held & source_bit:
                levels[level] |= source_bit
                break
        if room > length:
            insort(self.room, (room - length, number))
        else:
            del self.clusters[number], self.sources[number]
        return number, self.capacity - room


def _pack(batches: Iterator[pa.RecordBatch], capacity: int, per_source: int) -> Iterator[pa.RecordBatch]:
    group, open_ = None, Sequences(capacity, per_source)
    names = ["row", "piece", "length", "sequence_id", "start"]
    for batch in batches:
        out: list[tuple] = []
        for row, values in enumerate(zip(*(batch.column(c).to_pylist() for c in ("group", "size", "source", "cluster")))):
            at, size, source, cluster = values
            if at != group:
                group, open_ = at, Sequences(capacity, per_source)
            full, rest = divmod(size, capacity)
            for piece in range(full):
                out.append((row, piece, capacity, group * _NUMBERS + open_.opened, 0))
                open_.opened += 1
            if rest:
                number, start = open_.place(rest, source, cluster)
                out.append((row, full, rest, group * _NUMBERS + number, start))
            elif not full:
                out.append((row, 0, 0, None, None))
        columns = [pa.array(column, pa.int64()) for column in zip(*out)]
        if columns:
            yield pa.RecordBatch.from_arrays([batch.column("id").take(columns[0]), *columns[1:]], ["id", *names[1:]])


def pack_documents(
    documents: DataFrame,
    length: str,
    cluster: str,
    capacity: int,
    key: str = "doc_id",
    source: str = "source",
    per_source: int = 2,
    total: int | None = None,
) -> DataFrame:
    """Where every document goes: the key, ``piece``, ``length``, ``sequence_id`` and ``start``.

    A sequence holds ``capacity`` units of the ``length`` column, at most ``per_source``
    documents of a source and one of a duplicate ``cluster``; the column may also hold arrays, for documents that
    belong to several. A longer document
    is cut into pieces, from 0: the full ones fill a sequence each, the rest is packed
    like a short document. Nothing is dropped: documents of null or no length
    are given with a null sequence. Bitmaps have 4,096 places for sources and 65,536 for clusters, so two may now and
    then count as one, never the reverse. A null source or cluster is never in
    conflict. Repeated rows are packed one by one; other columns are ignored. ``total`` is the number of rows, if
    it's known; otherwise they are counted first.
    """
    groups = (documents.count() if total is None else total) // GROUP_ROWS + 1
    size = F.greatest(F.coalesce(F.col(length).cast("long"), F.lit(0)), F.lit(0))
    one = not isinstance(documents.schema[cluster].dataType, ArrayType)
    clusters = F.array(cluster) if one else F.coalesce(F.col(cluster), F.array())
    rows = documents.select(
        F.col(key).alias("id"),
        size.alias("size"),
        F.when(F.col(source).isNull(), F.xxhash64(F.lit(1), key)).otherwise(F.xxhash64(source)).alias("source"),
        F.array_compact(F.transform(clusters, lambda mark: F.when(mark.isNotNull(), F.xxhash64(mark)))).alias("cluster"),
    )
    schema = f"id {rows.schema['id'].dataType.simpleString()}, piece long, length long, sequence_id long, start long"
    return (
        rows.withColumn("group", F.pmod(F.xxhash64("id", "size", "cluster"), F.lit(groups)))
        .repartition("group")
        .sortWithinPartitions("group", F.desc(F.col("size") % capacity), "id", "size", "cluster")
        .mapInArrow(partial(_pack, capacity=capacity, per_source=per_source), schema)
        .withColumnRenamed("id", key)
    )
