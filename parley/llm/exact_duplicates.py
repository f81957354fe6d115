"""Exact deduplication by Grace hashing.

Texts are dealt into buckets by their hash until a bucket fits in memory, and
each bucket is then resolved in an open-addressing table that compares the
complete texts:

1. Every scan task puts its own texts through a table first, so that a text
   with very many copies leaves a task once, with its count.
2. The shuffle deals what is left by hash into partitions: the spill files of
   the first level. Sorting a partition by hash deals it on into ever finer
   buckets, with Spark's external sorter spilling to disk.
3. A table takes as many of the sorted buckets as fit, is emptied, and takes
   the next. The table is a ``dict``: it probes open addresses and compares
   whole keys, so equal hashes alone never make two texts equal.

No step holds more than one table of ``table_bytes`` or the copies that the
scan tasks have left of one hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_BYTES = 32 << 20


def _tables(batches: Iterator[pa.RecordBatch], table_bytes: int, whole_buckets: bool) -> Iterator[pa.RecordBatch]:
    """One row per distinct text of each table: hash, text, largest id and number of rows.

    With ``whole_buckets`` the rows come sorted by hash and a table is only
    emptied between two hashes.
    """
    table: dict[bytes, list] = {}
    held, last = 0, None

    def emptied() -> pa.RecordBatch:
        rows = list(table.values())
        arrays = [
            pa.array([r[0] for r in rows], pa.int64()),
            pa.array(list(table), pa.binary()),
            pa.array([r[1] for r in rows], pa.int64()),
            pa.array([r[2] for r in rows], pa.int64()),
        ]
        table.clear()
        return pa.RecordBatch.from_arrays(arrays, ["hash", "content", "keep_id", "group_size"])

    for batch in batches:
        for code, text, key, rows in zip(*(column.to_pylist() for column in batch.columns)):
            if held > table_bytes and (code != last or not whole_buckets):
                yield emptied()
                held = 0
            last = code
            entry = table.get(text)
            if entry is None:
                table[text] = [code, key, rows]
                held += len(text) + 200
            else:
                entry[2] += rows
                if key is not None and (entry[1] is None or key > entry[1]):
                    entry[1] = key
    if table:
        yield emptied()


def exact_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """Which document of each group of identical texts stays.

    One row per row of ``documents``: the key, ``keep_id`` (largest key of the
    group), ``group_size`` (rows), ``kept`` and ``text_sha256``. A null text is
    an empty one. A null key never wins against another; a group without any
    key has a null ``keep_id`` and keeps all its rows, and so do rows that
    repeat the winning key, as nothing tells them apart. Other columns are
    ignored.
    """
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    schema = "hash long, content binary, keep_id long, group_size long"
    ids = documents.select(F.col(key).cast("long").alias("id"), content.alias("content"))
    rows = ids.select(F.xxhash64("content").alias("hash"), "content", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    found = rows.mapInArrow(partial(_tables, table_bytes=table_bytes, whole_buckets=False), schema)
    groups = (
        found.repartition("hash")
        .sortWithinPartitions("hash")
        .mapInArrow(partial(_tables, table_bytes=table_bytes, whole_buckets=True), schema)
        .select(F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return (
        ids.select(F.col("id").alias(key), F.sha2("content", 256).alias("text_sha256"))
        .join(groups, "text_sha256")
        .select(key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )
