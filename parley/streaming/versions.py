"""The conversation summary in whole dated versions, one per day of landings.

Each version is written to a folder of its own and then named in a log by a single new file. Readers take the folder from the
log, so they see a whole version or the one before, whatever happens meanwhile. A version's rows also hold the facts they were made
from, so the next day's version needs this one and that day's records only.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.functions.timestamps import with_repaired_time
from parley.operators.conversations import summarize_orders
from parley.operators.landings import parse_landings
from parley.operators.threads import merge_role_aggregates, role_aggregates
from parley.schemas import CONVERSATION_COLUMNS, MESSAGE_COLUMNS
from parley.session import ensure_utc
from parley.streaming.landings import read_landing_stream, run_until_caught_up, write_batch

HISTORY = dt.date(1900, 1, 1)
"""The date under which the log holds the summary from before the feed."""
COUNTS = "conversations long, resolved long, messages_agent long, messages_customer long, touched long"
LOG = f"version date, {COUNTS}, number long, folder string"


def _log(spark: SparkSession, root: str) -> DataFrame:
    """The current entry of each version."""
    entries = spark.read.schema(LOG).parquet(f"{root}/log")
    return entries.groupBy("version").agg(F.max_by(F.struct(*entries.columns[1:]), "number").alias("entry")).select("version", "entry.*")


def version_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per version: its conversations, how many are resolved, their messages, and the orders its day's records touched."""
    return _log(spark, root).where(F.col("version") > F.lit(HISTORY)).drop("number", "folder")


def read_version(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """The summary as of the end of ``day``: that day's version, or the last one before."""
    entry = _log(spark, root).where(F.col("version") <= F.lit(day)).orderBy(F.desc("version")).first()
    if entry is None:
        raise LookupError(f"no version of {day} or earlier")
    return spark.read.parquet(f"{root}/versions/{entry.folder}").select(*CONVERSATION_COLUMNS)


def summary_versions(
    spark: SparkSession, history: DataFrame, orders: DataFrame, source: str, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Publish a version of the per-order summary for each date on which records land; returns the version log.

    A version covers ``history`` (cleaned messages) and all valid records landed up to its date. If a batch ends within
    a day, the next one publishes that day's version anew; versions of earlier days stay as they are. A replayed
    batch replaces its own records. Folders that the log doesn't name are left from stopped or replaced versions.
    """
    ensure_utc(spark)
    spark.createDataFrame([], LOG).write.mode("append").parquet(f"{root}/log")

    def facts_of(messages: DataFrame, *keys: str) -> DataFrame:
        return messages.groupBy(*keys, "orderId").agg(*role_aggregates())

    facts = facts_of(history).schema.fieldNames()
    landed_schema = T.StructType([T.StructField("landed_on", T.DateType()), T.StructField("valid", T.BooleanType()), *facts_of(history).schema.fields])

    def publish(day: dt.date, rows: DataFrame, touched: int) -> None:
        """Write a version from per-order facts, then name it in the log."""
        folder = uuid.uuid4().hex
        kept = rows.withColumn("facts", F.struct(*facts))
        summarize_orders(kept, orders, keep=["facts"]).write.parquet(f"{root}/versions/{folder}")
        counts = spark.read.parquet(f"{root}/versions/{folder}").agg(
            F.count("*"), F.count_if("resolved"), F.coalesce(F.sum("num_messages_agent"), F.lit(0)), F.coalesce(F.sum("num_messages_customer"), F.lit(0))
        ).first()
        number = (spark.read.schema(LOG).parquet(f"{root}/log").agg(F.max("number")).first()[0] or 0) + 1
        spark.createDataFrame([(day, *counts, touched, number, folder)], LOG).coalesce(1).write.mode("append").parquet(f"{root}/log")

    def handle(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("landed_on", F.to_date("landed_at"))
        valid = parse_landings(dated).where(F.col("reason").isNull())
        messages = with_repaired_time(valid.select("landed_on", *MESSAGE_COLUMNS), "messageSentTime", "messageSentTime")
        # A row without facts for each date, so that a date with invalid records only has a version too.
        dates = dated.select("landed_on").distinct().withColumn("valid", F.lit(False))
        write_batch(facts_of(messages, "landed_on").withColumn("valid", F.lit(True)).unionByName(dates, allowMissingColumns=True), f"{root}/landed", batch_id)
        first = dated.agg(F.min("landed_on")).first()[0]
        if first is None:
            return
        landed = spark.read.schema(landed_schema).parquet(f"{root}/landed")
        for row in landed.where(F.col("landed_on") >= F.lit(first)).select("landed_on").distinct().orderBy("landed_on").collect():
            before = _log(spark, root).where(F.col("version") < F.lit(row.landed_on)).orderBy(F.desc("version")).first()
            new = merge_role_aggregates(landed.where((F.col("landed_on") == F.lit(row.landed_on)) & F.col("valid")), ["orderId"])
            old = spark.read.parquet(f"{root}/versions/{before.folder}").select("facts.*")
            publish(row.landed_on, merge_role_aggregates(old.unionByName(new), ["orderId"]), new.count())

    if _log(spark, root).isEmpty():
        publish(HISTORY, facts_of(history), 0)
    run_until_caught_up(read_landing_stream(spark, source, files_per_batch), f"{root}/checkpoint", handle)
    return version_log(spark, root)
