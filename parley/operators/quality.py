"""Data-quality reports on the raw feeds.

These read raw messages and the orders feed as they are (or cleaned, where
noted) and report what breaks the job's assumptions: repeated or NULL order
keys, orders with several cities, repeated message rows, unknown or silent
orders, third-party senders and odd device names. Every report aggregates
before it joins, so a hot key collapses map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions.roles import is_agent, is_customer
from parley.functions.timestamps import CLEANED_MESSAGES_SQL
from parley.operators.threads import THREADS_SQL
from parley.schemas import MESSAGE_COLUMNS


def order_key_violations(orders: DataFrame) -> DataFrame:
    """Order ids that are NULL or occur in more than one row, with their row count."""
    return (
        orders.groupBy("orderId")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("orderId").isNull() | (F.col("row_count") > 1))
    )


def city_code_conflicts(orders: DataFrame) -> DataFrame:
    """Orders naming two or more distinct cities (exact text), cities sorted by code point."""
    return (
        orders.where(F.col("orderId").isNotNull() & F.col("cityCode").isNotNull())
        .groupBy("orderId")
        .agg(F.array_sort(F.collect_set("cityCode")).alias("cities"))
        .withColumn("city_count", F.size("cities").cast("int"))
        .where(F.col("city_count") >= 2)
    )


def duplicate_message_report(raw: DataFrame) -> DataFrame:
    """Groups of identical raw message rows (NULL equals NULL) with more than one copy."""
    return (
        raw.groupBy(*MESSAGE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def deduplicated_messages(raw: DataFrame) -> DataFrame:
    """One row per distinct raw message record; values unchanged."""
    return raw.select(*MESSAGE_COLUMNS).distinct()


def raw_data_quality_profile(raw: DataFrame) -> DataFrame:
    """Per column: total rows, NULL count and exact distinct non-NULL values.

    The table is unpivoted to (column, value) pairs and counted per pair
    first, so one shuffle of pre-aggregated pairs serves all ten columns
    instead of ten distinct aggregations. A task keeps the distinct values of its rows in memory,
    so the rows are first dealt by order into even shares, however large the files are.
    """
    pairs = raw.select(*MESSAGE_COLUMNS).hint("rebalance", F.col("orderId")).select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in MESSAGE_COLUMNS
                ]
            )
        ).alias("p")
    ).select("p.column_name", "p.value")
    return (
        pairs.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("column_name")
        .agg(
            F.sum("n").cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
            F.count("value").alias("distinct_values"),
        )
    )


def message_order_ids(messages: DataFrame) -> DataFrame:
    """Distinct non-NULL order ids used by messages (reduced before any join)."""
    return messages.where(F.col("orderId").isNotNull()).select("orderId").distinct()


def orders_without_messages(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Non-NULL order ids of the feed that no message uses, with their row count."""
    counted = (
        orders.where(F.col("orderId").isNotNull())
        .groupBy("orderId")
        .agg(F.count(F.lit(1)).alias("order_rows"))
    )
    return counted.join(message_order_ids(messages), "orderId", "left_anti")


def messages_unknown_orders(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Order ids used by cleaned messages but absent from the feed, with counts and time span."""
    per_order = (
        messages.where(F.col("orderId").isNotNull())
        .groupBy("orderId")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("messageSentTime").alias("first_sent"),
            F.max("messageSentTime").alias("last_sent"),
        )
    )
    known = orders.where(F.col("orderId").isNotNull()).select("orderId").distinct()
    return per_order.join(known, "orderId", "left_anti")


def third_party_messages(messages: DataFrame) -> DataFrame:
    """Per (order, sender) of messages sent by neither the customer nor the agent."""
    return (
        messages.where(~is_agent() & ~is_customer())
        .groupBy("orderId", "fromId")
        .agg(F.count(F.lit(1)).alias("messages"), F.min("messageSentTime").alias("first_sent"))
    )


def normalized_device_type(column: str = "senderDeviceType") -> F.Column:
    """Device type with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(F.col(column), r"(?U)^\s+|\s+$", ""))


def device_type_mix(raw: DataFrame) -> DataFrame:
    """Messages per normalized device type and each type's share of all rows."""
    counted = raw.groupBy(normalized_device_type().alias("device_type")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    total = counted.select(F.sum("messages")).scalar()
    return counted.withColumn("share", F.col("messages") / total)


def unanswered_orders(messages: DataFrame) -> DataFrame:
    """Orders where the customer wrote and no agent message exists in any thread."""
    ts = F.col("messageSentTime")
    return (
        messages.where(F.col("orderId").isNotNull())
        .groupBy("orderId")
        .agg(
            F.count_if(is_customer()).alias("customer_messages"),
            F.count_if(is_agent()).alias("_agent_messages"),
            F.min(F.when(is_customer(), ts)).alias("first_customer_message"),
            F.max(ts).alias("last_message_time"),
        )
        .where((F.col("customer_messages") > 0) & (F.col("_agent_messages") == 0))
        .drop("_agent_messages")
    )


def resolved_without_agent(messages: DataFrame) -> DataFrame:
    """Threads marked resolved in which the agent never wrote. Send times play no part, so none is read."""
    return (
        messages.groupBy("orderId", "customerId", "agentId")
        .agg(
            F.count_if(is_customer()).cast("int").alias("num_messages_customer"),
            F.count_if(is_agent()).alias("_agent"),
            F.bool_or("resolution").alias("_resolved"),
        )
        .where("_resolved and _agent = 0")
        .drop("_agent", "_resolved")
        .select("orderId", "customerId", "agentId", "num_messages_customer")
    )


# Reference SQL (DuckDB) of the reports above, over chat_messages and
# delivery_orders (and ``cleaned``/``threads`` where the report uses them).
_IS_AGENT = "coalesce(fromId = agentId, false)"
_IS_CUSTOMER = "coalesce(fromId = customerId, false)"

ORDER_KEY_VIOLATIONS_SQL = """
SELECT orderId, count(*) AS row_count FROM delivery_orders
GROUP BY orderId HAVING orderId IS NULL OR count(*) > 1"""

CITY_CODE_CONFLICTS_SQL = """
SELECT orderId, list_sort(list(DISTINCT cityCode)) AS cities,
       CAST(count(DISTINCT cityCode) AS INTEGER) AS city_count
FROM delivery_orders WHERE orderId IS NOT NULL AND cityCode IS NOT NULL
GROUP BY orderId HAVING count(DISTINCT cityCode) >= 2"""

DUPLICATE_MESSAGE_REPORT_SQL = """
SELECT senderDeviceType, customerId, fromId, toId, chatStartedByMessage, orderId, priority, resolution,
       agentId, messageSentTime, count(*) AS copies
FROM chat_messages GROUP BY ALL HAVING count(*) > 1"""

DEDUPLICATED_MESSAGES_SQL = "SELECT DISTINCT * FROM chat_messages"

RAW_DATA_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM chat_messages"
    for c in MESSAGE_COLUMNS
)

ORDERS_WITHOUT_MESSAGES_SQL = """
SELECT orderId, count(*) AS order_rows FROM delivery_orders o
WHERE orderId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM chat_messages m WHERE m.orderId = o.orderId)
GROUP BY orderId"""

MESSAGES_UNKNOWN_ORDERS_SQL = CLEANED_MESSAGES_SQL + """
SELECT orderId, count(*) AS messages, min(messageSentTime) AS first_sent, max(messageSentTime) AS last_sent
FROM cleaned m
WHERE orderId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM delivery_orders o WHERE o.orderId = m.orderId)
GROUP BY orderId"""

THIRD_PARTY_MESSAGES_SQL = CLEANED_MESSAGES_SQL + f"""
SELECT orderId, fromId, count(*) AS messages, min(messageSentTime) AS first_sent
FROM cleaned WHERE NOT {_IS_AGENT} AND NOT {_IS_CUSTOMER}
GROUP BY orderId, fromId"""

DEVICE_TYPE_MIX_SQL = r"""
SELECT lower(regexp_replace(senderDeviceType, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')) AS device_type,
       count(*) AS messages,
       count(*) / (SELECT count(*) FROM chat_messages) AS share
FROM chat_messages GROUP BY 1"""

UNANSWERED_ORDERS_SQL = CLEANED_MESSAGES_SQL + f"""
SELECT orderId, count(*) FILTER (WHERE {_IS_CUSTOMER}) AS customer_messages,
       min(messageSentTime) FILTER (WHERE {_IS_CUSTOMER}) AS first_customer_message,
       max(messageSentTime) AS last_message_time
FROM cleaned WHERE orderId IS NOT NULL GROUP BY orderId
HAVING count(*) FILTER (WHERE {_IS_CUSTOMER}) > 0 AND count(*) FILTER (WHERE {_IS_AGENT}) = 0"""

RESOLVED_WITHOUT_AGENT_SQL = THREADS_SQL + """
SELECT orderId, customerId, agentId, num_messages_customer FROM threads
WHERE resolved AND num_messages_agent = 0"""
