"""Batch runs over the zones: extract-and-clean, and the full refresh.

A run raises on the first failing stage, so later stages never run on stale
data. Every stage replaces what it writes, so rerunning a run, or rerunning
after an interrupted one, leaves the same tables.

Layout under the lake root (``Zones``):

* ``files/raw/{messages,orders}``: JSON Lines copies of the inputs, nulls kept;
* ``files/processed/{messages,orders}``: CSV exports of the processed tables;
* ``files/transformed/conversations``: CSV export of the summary;
* catalog tables ``raw_data.*``, ``processed_data.*``, ``transformed_data.*``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parley.functions.timestamps import CLEANED_MESSAGES_SQL
from parley.operators.cleaning import clean_messages
from parley.operators.conversations import conversation_summary
from parley.schemas import MESSAGE_COLUMNS
from parley.session import ensure_utc
from parley.sources import files
from parley.sources.tables import Zones, create_zone_tables, replace_table


def land_raw_files(raw_messages: DataFrame, raw_orders: DataFrame, zones: Zones) -> None:
    """Archive both inputs, uncleaned, as JSON Lines with explicit nulls."""
    files.write_json_lines(raw_messages, f"{zones.folder('raw')}/messages", zones.archive_compression)
    files.write_json_lines(raw_orders, f"{zones.folder('raw')}/orders", zones.archive_compression)


def load_raw_tables(spark: SparkSession, raw_messages: DataFrame, raw_orders: DataFrame, zones: Zones) -> None:
    """Replace the raw tables with the uncleaned inputs."""
    replace_table(spark, raw_messages, zones.raw_messages)
    replace_table(spark, raw_orders, zones.raw_orders)


def raw_zone_landing(spark: SparkSession, raw_messages: DataFrame, raw_orders: DataFrame, zones: Zones) -> DataFrame:
    """Land raw JSON copies and replace the raw tables; returns the raw messages table."""
    create_zone_tables(spark, zones)
    land_raw_files(raw_messages, raw_orders, zones)
    load_raw_tables(spark, raw_messages, raw_orders, zones)
    return spark.table(zones.raw_messages)


def processed_messages(spark: SparkSession, zones: Zones) -> DataFrame:
    """The processed messages table, without the landing id."""
    return spark.table(zones.processed_messages).select(*MESSAGE_COLUMNS)


def export_processed_csv(spark: SparkSession, zones: Zones) -> None:
    """CSV exports of the processed messages and orders tables."""
    for name, rows in (("messages", processed_messages(spark, zones)), ("orders", spark.table(zones.processed_orders))):
        path = f"{zones.folder('processed')}/{name}"
        files.write_csv(rows, path, files.PROCESSED_TIME_FORMAT, compression=zones.archive_compression)


def extract_and_clean(spark: SparkSession, raw_messages: DataFrame, raw_orders: DataFrame, zones: Zones) -> DataFrame:
    """Land raw copies, clean messages, replace the processed tables, export them as CSV.

    Returns the processed messages as stored. The cleaning is one map-side
    projection; the processed table is written once and the CSV exported
    from it. The raw copy reads the input once more.
    """
    ensure_utc(spark)
    create_zone_tables(spark, zones)
    land_raw_files(raw_messages, raw_orders, zones)
    replace_table(spark, clean_messages(raw_messages), zones.processed_messages)
    replace_table(spark, raw_orders, zones.processed_orders)
    export_processed_csv(spark, zones)
    return processed_messages(spark, zones)


def export_summary_csv(spark: SparkSession, zones: Zones) -> None:
    """Overwrite the CSV export of the transformed summary table."""
    path = f"{zones.folder('transformed')}/conversations"
    files.write_csv(spark.table(zones.summary_table), path, files.SUMMARY_TIME_FORMAT, compression=zones.archive_compression)


def build_summary(spark: SparkSession, zones: Zones) -> DataFrame:
    """The thread-grain summary computed from the processed zone."""
    return conversation_summary(processed_messages(spark, zones), spark.table(zones.processed_orders))


def full_refresh_run(spark: SparkSession, raw_messages: DataFrame, raw_orders: DataFrame, zones: Zones) -> DataFrame:
    """Create zones, extract and clean, load raw tables, replace the summary, export it.

    Returns the transformed summary table as stored after the run.
    """
    ensure_utc(spark)
    create_zone_tables(spark, zones)
    extract_and_clean(spark, raw_messages, raw_orders, zones)
    load_raw_tables(spark, raw_messages, raw_orders, zones)
    replace_table(spark, build_summary(spark, zones), zones.summary_table)
    export_summary_csv(spark, zones)
    return spark.table(zones.summary_table)


# Reference SQL (DuckDB): the raw zone holds the inputs unchanged, and the
# processed messages are the cleaned messages.
RAW_ZONE_LANDING_SQL = "SELECT * FROM chat_messages"

EXTRACT_AND_CLEAN_SQL = CLEANED_MESSAGES_SQL + " SELECT * FROM cleaned"
