"""Cleaning of raw messages and the reports around it.

Cleaning keeps every row: the send time is repaired (NULL when it cannot be)
and a missing priority becomes false. Nothing else is touched. All of it is
a per-row projection, so it runs map-side with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions.timestamps import (
    REPAIRED_TIME_SQL,
    TIMESTAMP_FORM_SQL,
    timestamp_form,
    with_repaired_time,
)
from parley.schemas import MESSAGE_COLUMNS


def repair_timestamps(messages: DataFrame, column: str = "messageSentTime") -> DataFrame:
    """Replace the send-time text of ``column`` by its repaired UTC instant."""
    return with_repaired_time(messages, column, column)


def default_priority(messages: DataFrame, column: str = "priority") -> DataFrame:
    """Turn a NULL priority into false; no other column is filled."""
    return messages.withColumn(column, F.coalesce(F.col(column).cast("boolean"), F.lit(False)))


def clean_messages(raw: DataFrame) -> DataFrame:
    """Processed messages: repaired send times and defaulted priority, every row kept."""
    return default_priority(repair_timestamps(raw)).select(*MESSAGE_COLUMNS)


def repair_report(raw: DataFrame) -> DataFrame:
    """Each distinct raw send-time text with its repaired instant and frequency.

    Grouping on the raw text first means the repair runs once per distinct
    text, not once per message.
    """
    counted = raw.groupBy(F.col("messageSentTime").alias("raw_text")).agg(F.count(F.lit(1)).alias("occurrences"))
    return with_repaired_time(counted, "raw_text", "repaired").select("raw_text", "repaired", "occurrences")


def rejected_timestamps(raw: DataFrame) -> DataFrame:
    """Raw messages whose send time cannot be repaired (NULL included), unchanged."""
    repaired = with_repaired_time(raw, "messageSentTime", "_repaired")
    return repaired.where(F.col("_repaired").isNull()).select(*MESSAGE_COLUMNS)


def timestamp_form_profile(raw: DataFrame) -> DataFrame:
    """Rows per send-time form: well_formed, repaired, rejected or missing."""
    return (
        raw.groupBy(F.col("messageSentTime").alias("raw_text"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(timestamp_form("raw_text").alias("form"))
        .agg(F.sum("n").cast("long").alias("rows"))
    )


# Reference SQL (DuckDB) of the reports above, over the raw table chat_messages.
REPAIR_REPORT_SQL = (
    "SELECT messageSentTime AS raw_text, "
    + REPAIRED_TIME_SQL.format(col="messageSentTime")
    + " AS repaired, count(*) AS occurrences FROM chat_messages GROUP BY messageSentTime"
)

REJECTED_TIMESTAMPS_SQL = (
    "SELECT * FROM chat_messages WHERE " + REPAIRED_TIME_SQL.format(col="messageSentTime") + " IS NULL"
)

TIMESTAMP_FORM_PROFILE_SQL = (
    "SELECT " + TIMESTAMP_FORM_SQL.format(col="messageSentTime") + " AS form, count(*) AS rows "
    "FROM chat_messages GROUP BY 1"
)
