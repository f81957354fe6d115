"""Merged state of a stream, kept in buckets of a shared folder.

Every bucket has two slots. A batch reads a bucket's state from the slot that was
written last before it and writes the merged state into the other one. A batch
that is replayed after a failure thus starts from the state it started from the first
time, so no record counts twice, and the state stays as large as the data it
describes, however many batches have run. Only the buckets a batch touches are
read and written: they are named as literals, which prune the folders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITERS = 8
"""Tasks that share the rows of a bucket when it is written."""


def bucket_of(buckets: int, *keys: str) -> Column:
    """The bucket of a row by its key columns."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def write_buckets(rows: DataFrame, path: str, *folders: str) -> None:
    """Replace the folders under ``path`` that ``rows`` has rows for."""
    share = F.pmod(F.xxhash64(*[c for c in rows.columns if c not in folders]), F.lit(WRITERS))
    (
        rows.repartition(*folders, share)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*folders)
        .parquet(path)
    )


class BucketState:
    """State rows of ``schema`` (with an int column ``bucket``) under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType) -> None:
        self.spark, self.path = spark, path
        self.columns = schema.fieldNames()
        stored = [f for f in schema.fields if f.name != "bucket"] + [T.StructField("written_by", T.LongType())]
        folders = [T.StructField("bucket", T.IntegerType()), T.StructField("slot", T.IntegerType())]
        self.schema = T.StructType([T.StructField(f.name, f.dataType) for f in stored + folders])
        # An append without rows makes the folder, so that it can be read before the first batch.
        spark.createDataFrame([], self.schema).write.mode("append").partitionBy("bucket", "slot").parquet(path)

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def _slots(self, batch_id: int, touched: list[int]) -> dict[int, int]:
        """The slot of each touched bucket that was written last before the batch."""
        written = (
            self._stored()
            .where(F.col("bucket").isin(touched) & (F.col("written_by") < batch_id))
            .groupBy("bucket")
            .agg(F.max_by("slot", "written_by").alias("slot"))
        )
        return {row.bucket: row.slot for row in written.collect()}

    def _read(self, slots: dict[int, int]) -> DataFrame:
        chosen = [
            (F.col("slot") == slot) & F.col("bucket").isin([b for b, s in slots.items() if s == slot]) for slot in set(slots.values())
        ]
        return self._stored().where(reduce(Column.__or__, chosen, F.lit(False))).select(self.columns)

    def before(self, batch_id: int, touched: list[int]) -> DataFrame:
        """The state of the touched buckets as the batch finds it, also when it is replayed."""
        return self._read(self._slots(batch_id, touched))

    def write(self, rows: DataFrame, batch_id: int, touched: list[int]) -> None:
        """Make ``rows`` the state of the touched buckets; each of them must have rows."""
        second = [bucket for bucket, slot in self._slots(batch_id, touched).items() if slot == 0]
        slot = F.when(F.col("bucket").isin(second), 1).otherwise(0) if second else F.lit(0)
        write_buckets(
            rows.select("*", F.lit(batch_id).cast("long").alias("written_by"), slot.alias("slot")), self.path, "bucket", "slot"
        )

    def latest(self, buckets: list[int]) -> DataFrame:
        """The newest state of some buckets."""
        return self._read(self._slots((1 << 63) - 1, buckets))
