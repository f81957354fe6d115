"""Declared schemas of the inputs, the processed zone and the summary.

Inputs keep their camelCase names; the summary uses snake_case. Ids are 64-bit
everywhere, strings are unbounded.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw message events as emitted by the chat service; the send time is text.
RAW_MESSAGES = T.StructType(
    [
        T.StructField("senderDeviceType", T.StringType()),
        T.StructField("customerId", T.LongType()),
        T.StructField("fromId", T.LongType()),
        T.StructField("toId", T.LongType()),
        T.StructField("chatStartedByMessage", T.BooleanType()),
        T.StructField("orderId", T.LongType()),
        T.StructField("priority", T.BooleanType()),
        T.StructField("resolution", T.BooleanType()),
        T.StructField("agentId", T.LongType()),
        T.StructField("messageSentTime", T.StringType()),
    ]
)

MESSAGE_COLUMNS = [f.name for f in RAW_MESSAGES.fields]

# Cleaned messages: the send time is a UTC instant, priority is never NULL.
PROCESSED_MESSAGES = T.StructType(
    [
        f if f.name != "messageSentTime" else T.StructField("messageSentTime", T.TimestampType())
        for f in RAW_MESSAGES.fields
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("orderId", T.LongType()),
        T.StructField("cityCode", T.StringType()),
    ]
)

LANDINGS = T.StructType(
    [
        T.StructField("landing_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("record_no", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]
)

# One row per conversation; times are UTC wall-clock without a zone.
CONVERSATIONS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("city_code", T.StringType()),
        T.StructField("first_agent_message", T.TimestampNTZType()),
        T.StructField("first_customer_message", T.TimestampNTZType()),
        T.StructField("num_messages_agent", T.IntegerType()),
        T.StructField("num_messages_customer", T.IntegerType()),
        T.StructField("first_message_by", T.StringType()),
        T.StructField("conversation_started_at", T.TimestampNTZType()),
        T.StructField("first_response_time_delay_seconds", T.IntegerType()),
        T.StructField("last_message_time", T.TimestampNTZType()),
        T.StructField("last_message_order_stage", T.StringType()),
        T.StructField("resolved", T.BooleanType()),
    ]
)

CONVERSATION_COLUMNS = [f.name for f in CONVERSATIONS.fields]


def ddl(schema: T.StructType) -> str:
    """Column list of ``schema`` as Spark SQL DDL, for CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
