"""Typed reads of the input tables kept as Parquet in one folder.

A folder holds ``chat_messages``, ``delivery_orders`` and ``message_landings``
(``<folder>/<name>.parquet``). Each read selects and casts to the declared
schema, so only the declared columns reach the scan (column pruning) and a
column of the wrong type fails instead of being guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from parley import schemas
from parley.session import ensure_utc

MESSAGES = "chat_messages"
ORDERS = "delivery_orders"
LANDINGS = "message_landings"

_DECLARED = {
    MESSAGES: schemas.RAW_MESSAGES,
    ORDERS: schemas.ORDERS,
    LANDINGS: schemas.LANDINGS,
}


WIDENED = {"bigint": {"tinyint", "smallint", "int"}, "int": {"tinyint", "smallint"}, "timestamp": {"timestamp_ntz"}}
"""Stored types that hold nothing but values of the declared type."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns of ``schema`` in order; fails on a column of another type instead of converting it."""
    for field in schema.fields:
        stored, declared = df.schema[field.name].dataType.simpleString(), field.dataType.simpleString()
        if stored != declared and stored not in WIDENED.get(declared, ()):
            raise TypeError(f"column {field.name} is {stored}, not {declared}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of ``folder`` under its declared schema."""
    ensure_utc(spark)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return conform(spark.read.parquet(path), _DECLARED[name])


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw chat messages: one row per emitted message, send time as text."""
    return read_input(spark, folder, MESSAGES)


def read_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The raw orders feed: order id to city code."""
    return read_input(spark, folder, ORDERS)


def read_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Landed JSON message records, one per row, with their file and landing time."""
    return read_input(spark, folder, LANDINGS)
