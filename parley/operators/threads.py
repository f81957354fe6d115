"""Thread-level building blocks of the conversation summary.

A thread is one ``(orderId, customerId, agentId)`` group of cleaned messages;
NULL is a group value. An order reassigned to another agent spans several
threads. All aggregates here are min, max, count or boolean-or, so Spark runs
them as partial (map-side) plus final hash aggregation: a hot thread, such as
a monitoring order that holds a large share of all messages, collapses before
the shuffle instead of landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions.roles import is_agent, is_customer
from parley.functions.timestamps import CLEANED_MESSAGES_SQL, to_wall_clock

THREAD_KEYS = ["orderId", "customerId", "agentId"]


def role_aggregates(ts: str = "messageSentTime") -> list[Column]:
    """Span, first message per side, counts per side, resolution and priority flags.

    NULL times are ignored by the minima and maxima but still counted.
    """
    t = F.col(ts)
    agent, customer = is_agent(), is_customer()
    return [
        F.min(t).alias("conversation_started_at"),
        F.max(t).alias("last_message_time"),
        F.min(F.when(agent, t)).alias("first_agent_message"),
        F.min(F.when(customer, t)).alias("first_customer_message"),
        F.count_if(agent).cast("int").alias("num_messages_agent"),
        F.count_if(customer).cast("int").alias("num_messages_customer"),
        F.coalesce(F.bool_or("resolution"), F.lit(False)).alias("resolved"),
        F.coalesce(F.bool_or("priority"), F.lit(False)).alias("any_priority"),
    ]


def first_message_by() -> Column:
    """'customer' when the customer's first message is strictly earlier, else 'agent'.

    A tie, or a side with no timed message, gives 'agent'.
    """
    return F.when(
        F.col("first_customer_message") < F.col("first_agent_message"), "customer"
    ).otherwise("agent")


def response_delay(start: str = "conversation_started_at", reply: str = "first_agent_message") -> Column:
    """Whole seconds from the first message by anyone to the first agent message."""
    return F.timestamp_diff("SECOND", F.col(start), F.col(reply)).cast("int")


def merge_role_aggregates(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Merge partial role aggregates of the same group (from separate batches) into one row."""
    return partials.groupBy(*keys).agg(
        F.min("conversation_started_at").alias("conversation_started_at"),
        F.max("last_message_time").alias("last_message_time"),
        F.min("first_agent_message").alias("first_agent_message"),
        F.min("first_customer_message").alias("first_customer_message"),
        F.sum("num_messages_agent").cast("int").alias("num_messages_agent"),
        F.sum("num_messages_customer").cast("int").alias("num_messages_customer"),
        F.bool_or("resolved").alias("resolved"),
        F.bool_or("any_priority").alias("any_priority"),
    )


def thread_aggregates(messages: DataFrame) -> DataFrame:
    """One row per thread with the role aggregates (times stay UTC instants)."""
    return messages.groupBy(*THREAD_KEYS).agg(*role_aggregates())


def thread_metrics(messages: DataFrame) -> DataFrame:
    """Per-thread span, first message per side, counts per side, first writer, resolution."""
    return thread_aggregates(messages).select(
        *THREAD_KEYS,
        to_wall_clock("conversation_started_at").alias("conversation_started_at"),
        to_wall_clock("last_message_time").alias("last_message_time"),
        to_wall_clock("first_agent_message").alias("first_agent_message"),
        to_wall_clock("first_customer_message").alias("first_customer_message"),
        "num_messages_agent",
        "num_messages_customer",
        first_message_by().alias("first_message_by"),
        "resolved",
    )


def answered_thread_delays(messages: DataFrame) -> DataFrame:
    """First response delay of every thread with a timed agent message."""
    return (
        thread_aggregates(messages)
        .where(F.col("first_agent_message").isNotNull())
        .select(*THREAD_KEYS, response_delay().alias("first_response_time_delay_seconds"))
    )


def known_order_cities(orders: DataFrame) -> DataFrame:
    """Distinct ``(orderId, cityCode)`` pairs with a non-NULL id.

    Partitioned by ``orderId`` before the distinct, so the join on the order
    id that follows reuses that partitioning instead of shuffling again.
    """
    return (
        orders.where(F.col("orderId").isNotNull())
        .select("orderId", "cityCode")
        .repartition("orderId")
        .dropDuplicates(["orderId", "cityCode"])
    )


def order_priority_stage(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Per known ``(orderId, cityCode)`` with messages: '1' if any message was priority, else '0'.

    The priority flag is reduced per order before the join, so the join sees
    one row per order instead of one per message.
    """
    flags = (
        messages.where(F.col("orderId").isNotNull())
        .groupBy("orderId")
        .agg(F.coalesce(F.bool_or("priority"), F.lit(False)).alias("any_priority"))
    )
    return known_order_cities(orders).join(flags, "orderId", "inner").select(
        "orderId",
        "cityCode",
        F.when(F.col("any_priority"), "1").otherwise("0").alias("last_message_order_stage"),
    )


def messages_with_city(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join of messages and order rows on a non-NULL order id; repeats multiply."""
    known = orders.where(F.col("orderId").isNotNull()).select("orderId", "cityCode")
    return messages.where(F.col("orderId").isNotNull()).join(known, "orderId", "inner").select(
        *messages.columns, "cityCode"
    )


# Reference SQL (DuckDB). Role aggregates of a message group, then a
# ``threads`` CTE built on the ``cleaned`` CTE of CLEANED_MESSAGES_SQL.
ROLE_AGGREGATES_SQL = """
    min(messageSentTime) AS conversation_started_at,
    max(messageSentTime) AS last_message_time,
    min(messageSentTime) FILTER (WHERE coalesce(fromId = agentId, false)) AS first_agent_message,
    min(messageSentTime) FILTER (WHERE coalesce(fromId = customerId, false)) AS first_customer_message,
    CAST(count(*) FILTER (WHERE coalesce(fromId = agentId, false)) AS INTEGER) AS num_messages_agent,
    CAST(count(*) FILTER (WHERE coalesce(fromId = customerId, false)) AS INTEGER) AS num_messages_customer,
    coalesce(bool_or(resolution), false) AS resolved,
    coalesce(bool_or(priority), false) AS any_priority"""

THREADS_SQL = (
    CLEANED_MESSAGES_SQL
    + ", threads AS (SELECT orderId, customerId, agentId,"
    + ROLE_AGGREGATES_SQL
    + " FROM cleaned GROUP BY orderId, customerId, agentId)"
)

THREAD_METRICS_SQL = THREADS_SQL + """
SELECT orderId, customerId, agentId, conversation_started_at, last_message_time,
       first_agent_message, first_customer_message, num_messages_agent, num_messages_customer,
       CASE WHEN first_customer_message < first_agent_message THEN 'customer' ELSE 'agent' END AS first_message_by,
       resolved
FROM threads"""

ANSWERED_THREAD_DELAYS_SQL = THREADS_SQL + """
SELECT orderId, customerId, agentId,
       CAST(date_diff('second', conversation_started_at, first_agent_message) AS INTEGER)
           AS first_response_time_delay_seconds
FROM threads WHERE first_agent_message IS NOT NULL"""

ORDER_PRIORITY_STAGE_SQL = CLEANED_MESSAGES_SQL + """
SELECT o.orderId, o.cityCode,
       CASE WHEN bool_or(m.priority) THEN '1' ELSE '0' END AS last_message_order_stage
FROM (SELECT DISTINCT orderId, cityCode FROM delivery_orders) o
JOIN cleaned m ON o.orderId = m.orderId
GROUP BY o.orderId, o.cityCode"""

MESSAGES_WITH_CITY_SQL = CLEANED_MESSAGES_SQL + """
SELECT m.*, o.cityCode FROM cleaned m JOIN delivery_orders o ON m.orderId = o.orderId"""
