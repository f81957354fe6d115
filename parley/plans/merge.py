"""Exactly-once merge of landed messages into the processed zone.

The processed messages table carries a ``landing_id`` (NULL for rows of the
bulk export), and so does the quarantine table of invalid records. A merge takes
the landed records whose landing id is in neither table yet, parses those once and
appends each to its table. So rerunning it, or rerunning after a partial append,
adds each landing record once, and costs no parsing of records merged before.
The anti join reads only the ``landing_id`` columns of the two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.timestamps import with_repaired_time
from parley.operators.cleaning import default_priority
from parley.operators.landings import parse_landings
from parley.schemas import MESSAGE_COLUMNS
from parley.session import ensure_utc, run_dir
from parley.sources.tables import Zones, append_table, create_zone_tables


def _not_yet_in(spark: SparkSession, rows: DataFrame, *tables: str) -> DataFrame:
    for table in tables:
        seen = spark.table(table).select("landing_id").where(F.col("landing_id").isNotNull())
        rows = rows.join(seen, "landing_id", "left_anti")
    return rows


def merge_landed_messages(spark: SparkSession, landings: DataFrame, zones: Zones) -> None:
    """Append new valid landed messages and new quarantined records, each landing id once."""
    ensure_utc(spark)
    create_zone_tables(spark, zones)
    staged = f"{run_dir(spark, 'landed_messages_merge')}/records"
    fresh = _not_yet_in(spark, landings, zones.processed_messages, zones.processed_quarantine)
    parsed = default_priority(with_repaired_time(parse_landings(fresh), "messageSentTime", "messageSentTime"))
    # Stage the new rows first: the tables are read (for the anti joins) and
    # appended to, and staging decouples the two. Only invalid records need their payload.
    invalid = F.col("reason").isNotNull()
    parsed.withColumn("payload", F.when(invalid, F.col("payload"))).write.parquet(staged)
    records = spark.read.schema(parsed.schema).parquet(staged)
    append_table(spark, records.where(~invalid).select("landing_id", *MESSAGE_COLUMNS), zones.processed_messages)
    append_table(spark, records.where(invalid).select("landing_id", "file_name", "record_no", "payload", "reason"), zones.processed_quarantine)
