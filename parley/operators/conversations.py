"""The conversation summary, at thread grain and at order grain.

``conversation_summary`` is the thread-grain summary the zones have always held: one row
per thread, multiplied by the delays of every answered thread of the same
order and by every distinct city the orders feed gives that order.

``conversation_summary_per_order`` is the stated requirement: one row per
order across agent reassignment, with the same formulas.

Plan of the thread-grain summary (one scan of the messages):

1. partial + final aggregation of messages into threads;
2. one window over ``orderId`` collects the order's answered delays and its
   any-priority flag (threads are few per order, so the window partitions
   stay small even for a hot order);
3. ``explode_outer`` of the delays, then one left join to the distinct
   ``(orderId, cityCode)`` pairs, which reuses the window's partitioning.

Threads with a NULL order id never match an order; they take a hash of their
customer and agent as window and join key, so they do not all land on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.timestamps import CLEANED_MESSAGES_SQL, to_wall_clock
from parley.operators.threads import (
    ROLE_AGGREGATES_SQL,
    first_message_by,
    response_delay,
    role_aggregates,
    thread_aggregates,
)


def conform_summary(rows: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Select, order and type the 12 summary columns (plus the ``keep`` columns).

    Expects ``orderId``, ``cityCode``, instants for the four times, the two
    counts, ``resolved``, ``delay`` and ``stage``.
    """
    return rows.select(
        F.col("orderId").cast("long").alias("order_id"),
        F.col("cityCode").cast("string").alias("city_code"),
        to_wall_clock("first_agent_message").alias("first_agent_message"),
        to_wall_clock("first_customer_message").alias("first_customer_message"),
        F.col("num_messages_agent").cast("int").alias("num_messages_agent"),
        F.col("num_messages_customer").cast("int").alias("num_messages_customer"),
        first_message_by().alias("first_message_by"),
        to_wall_clock("conversation_started_at").alias("conversation_started_at"),
        F.col("delay").cast("int").alias("first_response_time_delay_seconds"),
        to_wall_clock("last_message_time").alias("last_message_time"),
        F.col("stage").cast("string").alias("last_message_order_stage"),
        F.col("resolved").cast("boolean").alias("resolved"),
        *keep,
    )


def _stage(known: str = "known", any_priority: str = "order_priority") -> F.Column:
    return F.when(F.col(known), F.when(F.col(any_priority), "1").otherwise("0"))


def conversation_summary(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """The 12-column summary at thread grain, from cleaned messages and raw orders.

    Each thread yields one row per delay of its order's answered threads
    (one row with a NULL delay when there is none), repeated per distinct
    ``(orderId, cityCode)`` of the orders feed; unknown orders get a NULL
    city and stage. ``first_message_by`` is 'agent' on ties and when only
    the customer wrote.
    """
    return summarize_threads(thread_aggregates(messages), orders)


def summarize_threads(threads: DataFrame, orders: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The thread-grain summary from thread aggregates (``thread_aggregates`` columns).

    ``keep`` names extra thread columns carried to every output row.
    """
    known_order = F.col("orderId").isNotNull()
    # Window and join key: the order id, or for threads of NULL orders a hash
    # of customer and agent, which spreads them over the partitions. A hash may
    # equal a real order id, so NULL-order threads add nothing to an order's
    # delays or flag and never match a city.
    wkey = F.coalesce(F.col("orderId"), F.xxhash64("customerId", "agentId"))
    by_order = Window.partitionBy("_wkey")
    answered_delay = F.when(known_order & F.col("first_agent_message").isNotNull(), response_delay())
    keyed = (
        threads.withColumn("_wkey", wkey)
        .withColumn("delays", F.when(known_order, F.collect_list(answered_delay).over(by_order)))
        .withColumn("order_priority", F.max(F.when(known_order, F.col("any_priority"))).over(by_order))
        .withColumn("delay", F.explode_outer("delays"))
        .drop("delays")
    )
    cities = (
        orders.where(F.col("orderId").isNotNull())
        .select(F.col("orderId").alias("_city_order"), "cityCode", F.lit(True).alias("known"))
        .repartition("_city_order")
        .dropDuplicates(["_city_order", "cityCode"])
    )
    on = (F.col("_wkey") == F.col("_city_order")) & known_order
    matched = keyed.join(cities, on, "left").withColumn("stage", _stage())
    return conform_summary(matched, keep)


def conversation_summary_per_order(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """The 12-column summary with one row per order id (all NULL ids form one row).

    The city is the order's non-NULL city (the greatest when the feed names
    several, NULL when none); the stage is NULL for orders missing from the
    feed. The delay runs from the order's first message to its first agent
    message.
    """
    return summarize_orders(messages.groupBy("orderId").agg(*role_aggregates()), orders)


def summarize_orders(per_order: DataFrame, orders: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The per-order summary from per-order role aggregates (plus the ``keep`` columns)."""
    cities = (
        orders.where(F.col("orderId").isNotNull())
        .groupBy("orderId")
        .agg(F.max("cityCode").alias("cityCode"))
        .withColumn("known", F.lit(True))
    )
    rows = (
        per_order.join(cities, "orderId", "left")
        .withColumn("delay", response_delay())
        .withColumn("stage", _stage(any_priority="any_priority"))
    )
    return conform_summary(rows, keep)


# Reference SQL (DuckDB): a ``per_order`` CTE with the per-order summary.
PER_ORDER_SQL = (
    CLEANED_MESSAGES_SQL
    + ", orders_agg AS (SELECT orderId,"
    + ROLE_AGGREGATES_SQL
    + """ FROM cleaned GROUP BY orderId),
order_cities AS (
    SELECT orderId, max(cityCode) AS cityCode FROM delivery_orders WHERE orderId IS NOT NULL GROUP BY orderId
),
per_order AS (
    SELECT a.orderId AS order_id, c.cityCode AS city_code, a.first_agent_message, a.first_customer_message,
           a.num_messages_agent, a.num_messages_customer,
           CASE WHEN a.first_customer_message < a.first_agent_message THEN 'customer' ELSE 'agent' END
               AS first_message_by,
           a.conversation_started_at,
           CAST(date_diff('second', a.conversation_started_at, a.first_agent_message) AS INTEGER)
               AS first_response_time_delay_seconds,
           a.last_message_time,
           CASE WHEN c.orderId IS NULL THEN NULL WHEN a.any_priority THEN '1' ELSE '0' END
               AS last_message_order_stage,
           a.resolved
    FROM orders_agg a LEFT JOIN order_cities c ON a.orderId = c.orderId
)"""
)

CONVERSATION_SUMMARY_PER_ORDER_SQL = PER_ORDER_SQL + " SELECT * FROM per_order"
