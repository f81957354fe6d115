"""Alerts for conversations that have gone silent, while messages land.

An alert falls due because time passes, not because a message comes. So silences are found when an order's messages
change, and kept; the landing times of each batch move the clock, and every silence that it passes becomes an
alert, also in buckets the batch has no messages for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.operators.cleaning import clean_messages
from parley.operators.landings import parse_landings
from parley.schemas import MESSAGE_COLUMNS
from parley.session import ensure_utc
from parley.streaming.landings import DEFAULT_BUCKETS, read_landing_stream, run_until_caught_up, write_batch
from parley.streaming.state import BucketState, bucket_of, write_buckets

TIMES = (
    T.StructType().add("orderId", "long").add("t", "timestamp").add("landed", "boolean").add("resolves", "boolean").add("bucket", "integer")
)
SILENCES = T.StructType().add("orderId", "long").add("idle_since", "timestamp").add("resumed_at", "timestamp").add("bucket", "integer")


def merge_times(times: DataFrame) -> DataFrame:
    """One row per order and message time, up to the first that marks the order resolved; later ones can't change an alert."""
    merged = times.groupBy("bucket", "orderId", "t").agg(F.bool_or("landed").alias("landed"), F.bool_or("resolves").alias("resolves"))
    resolved = times.where("resolves").groupBy(F.col("orderId").alias("resolved")).agg(F.min("t").alias("resolved_at"))
    open_ = merged.join(resolved, F.col("orderId") == F.col("resolved"), "left").where(F.col("resolved_at").isNull() | (F.col("t") <= F.col("resolved_at")))
    return open_.select(TIMES.fieldNames())


def silences(times: DataFrame, idle_seconds: int) -> DataFrame:
    """Landed messages after which an unresolved order is silent for more than ``idle_seconds``, from ``merge_times`` rows.

    The next message is looked for within the day; only the last one of a day looks at the following days.
    """
    day = F.to_date("t")
    within = times.withColumn("next", F.lead("t").over(Window.partitionBy("orderId", day).orderBy("t"))).where(F.col("next").isNotNull())
    last = F.max_by(F.struct("landed", "resolves"), "t")
    days = times.groupBy("bucket", "orderId", day.alias("day")).agg(F.min("t").alias("first"), F.max("t").alias("t"), last.alias("last"))
    across = days.withColumn("next", F.lead("first").over(Window.partitionBy("orderId").orderBy("day")))
    columns = ["bucket", "orderId", "t", "next"]
    return (
        within.select(*columns, "landed", "resolves")
        .unionByName(across.select(*columns, "last.landed", "last.resolves"))
        .where(F.col("landed") & ~F.col("resolves"))
        .where(F.col("next").isNull() | (F.unix_micros("next") - F.unix_micros("t") > idle_seconds * 1_000_000))
        .select("orderId", F.col("t").alias("idle_since"), F.col("next").alias("resumed_at"), "bucket")
    )


def streaming_idle_conversations(
    spark: SparkSession, history: DataFrame, source: str, root: str,
    idle_seconds: int = 1800, buckets: int = DEFAULT_BUCKETS, files_per_batch: int | None = None,
) -> DataFrame:
    """Alert table of unresolved orders that are silent for more than ``idle_seconds`` after a landed message.

    ``history`` holds the cleaned messages from before the feed; it is merged once per ``root``. Late records
    withdraw, split or end a silence like any others. A silence is due once a record lands more than ``idle_seconds`` after it
    began. Returns the alerts: orderId, idle_since, and resumed_at (NULL while the silence lasts).
    """
    ensure_utc(spark)
    state = BucketState(spark, f"{root}/state", TIMES)
    for name in ("silences", "alerts"):
        spark.createDataFrame([], SILENCES).write.mode("append").partitionBy("bucket").parquet(f"{root}/{name}")
    spark.createDataFrame([], "latest timestamp").write.mode("append").parquet(f"{root}/clock/batch_id=-2")

    def times_of(messages: DataFrame, landed: bool) -> DataFrame:
        return messages.where(F.col("orderId").isNotNull() & F.col("messageSentTime").isNotNull()).select(
            "orderId", F.col("messageSentTime").alias("t"), F.lit(landed).alias("landed"), F.coalesce("resolution", F.lit(False)).alias("resolves"),
            bucket_of(buckets, "orderId").alias("bucket"),
        )

    def stored(name: str, touched: list[int]) -> DataFrame:
        return spark.read.schema(SILENCES).parquet(f"{root}/{name}").where(F.col("bucket").isin(touched) & F.col("orderId").isNotNull())

    def replace(rows: DataFrame, name: str, touched: list[int]) -> None:
        # A row without an order for each bucket, so that one whose rows are all gone is replaced too.
        marks = spark.createDataFrame([(None, None, None, bucket) for bucket in touched], SILENCES)
        write_buckets(rows.select(SILENCES.fieldNames()).unionByName(marks), f"{root}/{name}", "bucket")

    def clock(before: int) -> dt.datetime | None:
        """The latest landing time before a batch."""
        return spark.read.parquet(f"{root}/clock").where(F.col("batch_id") < before).agg(F.max("latest")).first()[0]

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_landings(batch).persist()
        write_batch(parsed.agg(F.max("landed_at").alias("latest")).coalesce(1), f"{root}/clock", batch_id)
        times = times_of(clean_messages(parsed.where(F.col("reason").isNull()).select(*MESSAGE_COLUMNS)), True).persist()
        touched = [row.bucket for row in times.select("bucket").distinct().collect()]
        if touched:
            state.write(merge_times(state.before(batch_id, touched).unionByName(times)), batch_id, touched)
            replace(silences(state.latest(touched), idle_seconds), "silences", touched)
        then, now = clock(batch_id), clock(batch_id + 1)
        if now is not None:
            due = F.timestamp_add("SECOND", F.lit(idle_seconds), F.col("idle_since"))
            passed = (due < F.lit(now)) & (F.lit(True) if then is None else due >= F.lit(then))
            fallen = stored("silences", list(range(buckets))).where(passed).select("bucket").distinct().collect()
            changed = sorted({*touched, *(row.bucket for row in fallen)})
            if changed:
                replace(stored("silences", changed).where(due < F.lit(now)), "alerts", changed)
        times.unpersist()
        parsed.unpersist()

    if spark.read.parquet(f"{root}/clock").where("batch_id = -1").isEmpty():
        # A run that stops before the mark is set merges the history anew into the same slots.
        state.write(merge_times(times_of(history, False)), -1, list(range(buckets)))
        write_batch(spark.createDataFrame([(None,)], "latest timestamp").coalesce(1), f"{root}/clock", -1)
    run_until_caught_up(read_landing_stream(spark, source, files_per_batch), f"{root}/checkpoint", handle)
    return stored("alerts", list(range(buckets))).drop("bucket")
