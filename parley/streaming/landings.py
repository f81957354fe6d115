"""Streaming jobs over the landing feed.

Landed records are read with Spark's file stream source (new files under a
landing folder, or one glob); progress lives in the query's checkpoint, so a
stopped job resumes where it left off. Every sink is written in
``foreachBatch`` and is idempotent per batch id, so a batch replayed after a
failure replaces its own output instead of adding it twice:

* plain outputs go to ``<path>/batch_id=<id>``, overwritten on replay;
* summaries and alerts keep one merged state per bucket of orders (see
  ``parley.streaming.state``). A batch merges its records into the buckets it
  touches and replaces those buckets of the output. Late records are merged
  like any other, so nothing is dropped for lateness, and the result does not
  depend on how records are split into batches.

``buckets`` is a setting of a stream's folder and must stay as it is once the
folder is in use. A batch reads and writes whole buckets, so choose it by the state's size:
a bucket of 100 MB to 1 GB is read and written in seconds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.functions.roles import is_agent, is_customer
from parley.functions.timestamps import with_repaired_time
from parley.operators.cleaning import clean_messages
from parley.operators.conversations import summarize_orders, summarize_threads
from parley.operators.landings import landing_quarantine, parse_landings
from parley.operators.threads import THREAD_KEYS, merge_role_aggregates, role_aggregates
from parley.schemas import LANDINGS, MESSAGE_COLUMNS
from parley.session import ensure_utc
from parley.streaming.state import BucketState, bucket_of, write_buckets

DEFAULT_BUCKETS = 32

ALERTS = T.StructType(
    [
        T.StructField("orderId", T.LongType()),
        T.StructField("first_customer_at", T.TimestampType()),
        T.StructField("reply_at", T.TimestampType()),
    ]
)


def read_landing_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed records as a stream from Parquet files at ``source`` (a folder, a file or a glob)."""
    reader = spark.readStream.schema(LANDINGS)
    if source.rstrip("/").endswith(".parquet"):
        # The file source streams folders or globs; a single table file is
        # read through a glob that matches only itself.
        source = source.rstrip("/")[: -len(".parquet")] + "[.]parquet"
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_until_caught_up(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace this batch's folder under ``path`` (idempotent on replay)."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batch folders written under ``path``, without the batch id."""
    spark.createDataFrame([], schema).write.mode("append").parquet(f"{path}/batch_id=-1")
    return spark.read.schema(schema).parquet(path).select(schema.fieldNames())


def quarantined(parsed: DataFrame) -> DataFrame:
    """The invalid records of ``parse_landings`` rows, unchanged, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("landing_id", "file_name", "record_no", "payload", "reason")


def quarantine_schema(spark: SparkSession) -> T.StructType:
    """Columns of the quarantine outputs."""
    return landing_quarantine(spark.createDataFrame([], LANDINGS)).schema


# --- validation --------------------------------------------------------------


def streaming_landing_validation(
    spark: SparkSession, source: str, valid_path: str, quarantine_path: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Route every landed record to the valid table or to quarantine; returns the quarantine."""
    ensure_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_landings(batch).persist()
        valid = parsed.where(F.col("reason").isNull()).select("landing_id", "file_name", "landed_at", *MESSAGE_COLUMNS)
        write_batch(valid, valid_path, batch_id)
        write_batch(quarantined(parsed), quarantine_path, batch_id)
        parsed.unpersist()

    run_until_caught_up(read_landing_stream(spark, source, files_per_batch), checkpoint, handle)
    return read_batches(spark, quarantine_path, quarantine_schema(spark))


# --- hourly counts -----------------------------------------------------------


def streaming_hourly_message_counts(
    spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Running count of valid, timed landed messages per send hour; late records still count.

    A stateful streaming aggregation without a watermark keeps one counter
    per hour in the checkpointed state store; each batch rewrites the small
    hourly table from the complete result.
    """
    ensure_utc(spark)
    parsed = with_repaired_time(parse_landings(read_landing_stream(spark, source, files_per_batch)), "messageSentTime", "sent_at")
    counts = (
        parsed.where(F.col("reason").isNull() & F.col("sent_at").isNotNull())
        .groupBy(F.date_trunc("hour", "sent_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(output)


# --- merged state ------------------------------------------------------------


def fold_landings(
    spark: SparkSession, source: str, root: str, state: BucketState, facts_of: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame], publish: Callable[[DataFrame, list[int]], None], files_per_batch: int | None,
) -> None:
    """Merge each batch's valid messages into ``state`` and publish the buckets it touches.

    ``facts_of`` turns cleaned messages into state rows, ``merge`` makes one state
    of old and new rows. Invalid records go to ``<root>/quarantine``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Parsing the records once for each use is faster than keeping them with their payloads.
        parsed = parse_landings(batch)
        write_batch(quarantined(parsed), f"{root}/quarantine", batch_id)
        messages = clean_messages(parsed.where(F.col("reason").isNull()).select(*MESSAGE_COLUMNS))
        absorb(facts_of(messages), batch_id)

    def absorb(facts: DataFrame, batch_id: int) -> None:
        facts = facts.select(state.columns).persist()
        touched = [row.bucket for row in facts.select("bucket").distinct().collect()]
        if touched:
            state.write(merge(state.before(batch_id, touched).unionByName(facts)), batch_id, touched)
            publish(state.latest(touched), touched)
        facts.unpersist()

    run_until_caught_up(read_landing_stream(spark, source, files_per_batch), f"{root}/checkpoint", handle)


# --- SLA alerts ---------------------------------------------------------------


def first_replies(times: DataFrame) -> DataFrame:
    """Each order's first customer message and the first agent message at or after it.

    ``times`` has one row per order, side ('customer' or 'agent') and time.
    """
    customer = F.when(F.col("side") == "customer", F.col("t"))
    first = times.groupBy("bucket", "orderId").agg(F.min(customer).alias("first_customer_at"))
    later = F.when((F.col("side") == "agent") & (F.col("t") >= F.col("first_customer_at")), F.col("t"))
    return (
        times.join(first, ["bucket", "orderId"])
        .groupBy("bucket", "orderId")
        .agg(F.first("first_customer_at").alias("first_customer_at"), F.min(later).alias("reply_at"))
    )


def streaming_sla_alerts(
    spark: SparkSession, source: str, root: str,
    sla_seconds: int = 300, buckets: int = DEFAULT_BUCKETS, files_per_batch: int | None = None,
) -> DataFrame:
    """Alert table of landed conversations whose first customer message waited too long.

    The state holds each order's first customer time and those agent times that may still be the
    reply: once a reply is known, later agent messages can't become it, even if an earlier
    customer message turns up.
    """
    ensure_utc(spark)
    alerts_path = f"{root}/alerts"
    schema = T.StructType(
        [
            T.StructField("orderId", T.LongType()),
            T.StructField("side", T.StringType()),
            T.StructField("t", T.TimestampType()),
            T.StructField("bucket", T.IntegerType()),
        ]
    )

    def facts_of(messages: DataFrame) -> DataFrame:
        side = F.when(is_agent(), "agent").when(is_customer(), "customer")
        return (
            messages.where(F.col("orderId").isNotNull() & F.col("messageSentTime").isNotNull())
            .select("orderId", side.alias("side"), F.col("messageSentTime").alias("t"), bucket_of(buckets, "orderId").alias("bucket"))
            .where(F.col("side").isNotNull())
            .distinct()
        )

    def merge(times: DataFrame) -> DataFrame:
        open_ = times.join(first_replies(times), ["bucket", "orderId"])
        needed = F.when(F.col("side") == "customer", F.col("t") == F.col("first_customer_at")).otherwise(
            F.col("reply_at").isNull() | (F.col("t") <= F.col("reply_at"))
        )
        return open_.where(needed).select(schema.fieldNames()).distinct()

    def publish(times: DataFrame, touched: list[int]) -> None:
        late = F.timestamp_diff("SECOND", F.col("first_customer_at"), F.col("reply_at")) > sla_seconds
        alerts = first_replies(times).where(F.col("first_customer_at").isNotNull() & (F.col("reply_at").isNull() | late))
        # A row without an order for each touched bucket, so that a bucket whose alerts have all cleared is replaced too.
        marks = spark.createDataFrame([(None, None, None, bucket) for bucket in touched], T.StructType([*ALERTS.fields, schema["bucket"]]))
        write_buckets(alerts.select(*ALERTS.fieldNames(), "bucket").unionByName(marks), alerts_path, "bucket")

    spark.createDataFrame([], T.StructType([*ALERTS.fields, schema["bucket"]])).write.mode("append").partitionBy("bucket").parquet(alerts_path)
    fold_landings(spark, source, root, BucketState(spark, f"{root}/state", schema), facts_of, merge, publish, files_per_batch)
    return spark.read.schema(ALERTS).parquet(alerts_path).where(F.col("orderId").isNotNull()).select(ALERTS.fieldNames())


# --- incremental summaries ------------------------------------------------------


def _digest(orders: DataFrame) -> str:
    """A fingerprint of the orders feed, whatever the order of its rows."""
    row = F.xxhash64("orderId", "cityCode")
    return "-".join(map(str, orders.agg(F.count("*"), F.bit_xor(row), F.sum((row % 1_000_003).cast("decimal(38,0)")).cast("string")).first()))


def _fold_summary(
    spark: SparkSession, history: DataFrame, orders: DataFrame, source: str, root: str, keys: list[str], bucket_keys: list[str],
    summarize: Callable[..., DataFrame], buckets: int, files_per_batch: int | None,
) -> DataFrame:
    """A summary table kept current: history first, then every landed batch.

    The history is merged once per ``root``. The orders feed is kept in the same buckets, so a batch reads only the
    orders it touches. If the feed has changed since the last run, all buckets are published anew with its cities:
    those that landed messages touch with their batch, the others once after it.
    """
    ensure_utc(spark)
    table = f"{root}/summary"

    def facts_of(messages: DataFrame) -> DataFrame:
        return messages.groupBy(*keys).agg(*role_aggregates()).withColumn("bucket", bucket_of(buckets, *bucket_keys))

    def merge(facts: DataFrame) -> DataFrame:
        return merge_role_aggregates(facts, [*keys, "bucket"])

    def publish(facts: DataFrame, touched: list[int]) -> None:
        known = spark.read.schema(stored_orders).parquet(f"{root}/orders/feed={digest}").where(F.col("bucket").isin(touched))
        write_buckets(summarize(facts, known.select(orders.columns), keep=["bucket"]), table, "bucket")

    stored_orders = T.StructType([*(T.StructField(f.name, f.dataType) for f in orders.schema.fields), T.StructField("bucket", T.IntegerType())])
    empty = spark.createDataFrame([], history.schema)
    summary = summarize(facts_of(empty), orders, keep=["bucket"]).schema
    spark.createDataFrame([], summary).write.mode("append").partitionBy("bucket").parquet(table)
    state = BucketState(spark, f"{root}/state", facts_of(empty).schema)
    runs_schema = "run long, orders string"
    spark.createDataFrame([], runs_schema).write.mode("append").parquet(f"{root}/runs")
    last = spark.read.schema(runs_schema).parquet(f"{root}/runs").orderBy(F.desc("run")).first()
    run, published = last or (-1, None)
    digest, outdated = _digest(orders), set()

    def note(run: int, feed: str | None) -> None:
        spark.createDataFrame([(run, feed)], runs_schema).coalesce(1).write.mode("append").parquet(f"{root}/runs")

    if last is None:
        # Batch -1: a run that stops before it is noted below merges the history anew into the same slots.
        state.write(facts_of(history), -1, list(range(buckets)))
    if published != digest:
        known = orders.where(F.col("orderId").isNotNull()).withColumn("bucket", bucket_of(buckets, "orderId"))
        write_buckets(known.unionByName(spark.createDataFrame([(None, None, 0)], stored_orders)), f"{root}/orders/feed={digest}", "bucket")
        # Until all buckets are published, none counts as current, so a run that stops in between is made good by the next one.
        note(run + 1, None)
        outdated.update(range(buckets))

    def publish_batch(facts: DataFrame, touched: list[int]) -> None:
        publish(facts, touched)
        outdated.difference_update(touched)

    fold_landings(spark, source, root, state, facts_of, merge, publish_batch, files_per_batch)
    if outdated:
        publish(state.latest(sorted(outdated)), sorted(outdated))
    if published != digest:
        note(run + 2, digest)
    return spark.read.schema(summary).parquet(table).drop("bucket")


def incremental_summary(
    spark: SparkSession, history: DataFrame, orders: DataFrame, source: str, root: str,
    buckets: int = DEFAULT_BUCKETS, files_per_batch: int | None = None,
) -> DataFrame:
    """Fold landed messages into the thread-grain summary, batch by batch.

    ``history`` is the already-cleaned bulk of messages. Threads of one order share a bucket, as the summary joins
    them; threads without an order are spread by customer and agent. Returns the summary table.
    """
    spread = F.coalesce(F.col("orderId"), F.xxhash64("customerId", "agentId"))
    return _fold_summary(
        spark, history, orders, source, root, THREAD_KEYS, [spread], summarize_threads, buckets, files_per_batch
    )


def summary_upsert_by_order(
    spark: SparkSession, history: DataFrame, orders: DataFrame, source: str, root: str,
    buckets: int = DEFAULT_BUCKETS, files_per_batch: int | None = None,
) -> DataFrame:
    """Keep a per-order summary table current by replacing the buckets of touched orders.

    The table holds one row per order id after every batch. Returns the table.
    """
    return _fold_summary(
        spark, history, orders, source, root, ["orderId"], ["orderId"], summarize_orders, buckets, files_per_batch
    )
