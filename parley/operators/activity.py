"""Volume, workload and service-level metrics.

Inputs are cleaned messages, thread aggregates or the per-order summary.
Days and hours are UTC. Percentiles are exact nearest-rank values
(``percentile_disc``), which Spark keeps as value counts per group, so a busy
group costs memory per distinct delay, not per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.roles import is_agent, sender_side
from parley.functions.timestamps import CLEANED_MESSAGES_SQL
from parley.operators.conversations import PER_ORDER_SQL
from parley.operators.threads import THREADS_SQL


def nearest_rank(column: str, fraction: float) -> Column:
    """Smallest value with at least ``fraction`` of the group's values at or below it."""
    return F.expr(f"percentile_disc({fraction}) WITHIN GROUP (ORDER BY `{column}`)").cast("int")


def _known_conversations(per_order: DataFrame) -> DataFrame:
    return per_order.where(F.col("order_id").isNotNull() & F.col("conversation_started_at").isNotNull())


def daily_conversation_volume(per_order: DataFrame) -> DataFrame:
    """Conversations started per UTC day, answered, resolved, and their messages."""
    return (
        _known_conversations(per_order)
        .groupBy(F.to_date("conversation_started_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("conversations"),
            F.count("first_agent_message").alias("answered"),
            F.count_if("resolved").alias("resolved"),
            F.sum(F.col("num_messages_agent") + F.col("num_messages_customer")).cast("long").alias("messages"),
        )
    )


def hourly_message_volume(messages: DataFrame) -> DataFrame:
    """Timed messages per UTC hour and sending side (agent, customer, other)."""
    return (
        messages.where(F.col("messageSentTime").isNotNull())
        .groupBy(
            F.date_trunc("hour", "messageSentTime").alias("hour"),
            sender_side().alias("sender_side"),
        )
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def agent_workload_daily(messages: DataFrame) -> DataFrame:
    """Per agent and day: messages handled and sent, distinct orders and customers."""
    return (
        messages.where(F.col("agentId").isNotNull() & F.col("messageSentTime").isNotNull())
        .groupBy("agentId", F.to_date("messageSentTime").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("messages_handled"),
            F.count_if(is_agent()).alias("messages_sent"),
            F.count_distinct("orderId").alias("orders"),
            F.count_distinct("customerId").alias("customers"),
        )
    )


def agent_daily_scorecard(thread_delays: DataFrame) -> DataFrame:
    """Per agent and day of thread start: threads, answered, resolved, lower median delay.

    ``thread_delays`` holds thread aggregates with a ``delay`` column (NULL when unanswered).
    """
    return (
        thread_delays.where(F.col("agentId").isNotNull() & F.col("conversation_started_at").isNotNull())
        .groupBy("agentId", F.to_date("conversation_started_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("threads"),
            F.count("delay").alias("answered_threads"),
            F.count_if("resolved").alias("resolved_threads"),
            nearest_rank("delay", 0.5).alias("median_first_response_seconds"),
        )
    )


def reassignment_rate_daily(messages: DataFrame) -> DataFrame:
    """Per UTC day of an order's first message: orders and the share handled by 2+ agents."""
    per_order = (
        messages.where(F.col("orderId").isNotNull())
        .groupBy("orderId")
        .agg(F.min("messageSentTime").alias("start"), F.count_distinct("agentId").alias("agents"))
        .where(F.col("start").isNotNull())
    )
    return (
        per_order.groupBy(F.to_date("start").alias("day"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("agents") >= 2).alias("reassigned_orders"))
        .withColumn("reassignment_rate", F.col("reassigned_orders") / F.col("orders"))
    )


def delay_bucket(column: str = "first_response_time_delay_seconds") -> Column:
    """Speed bucket of a first response delay; 'unanswered' when NULL."""
    d = F.col(column)
    return (
        F.when(d.isNull(), "unanswered")
        .when(d < 60, "under_1m")
        .when(d < 300, "1m_5m")
        .when(d < 900, "5m_15m")
        .otherwise("15m_plus")
    )


def resolution_by_response_speed(per_order: DataFrame) -> DataFrame:
    """Resolution rate of orders per first-response speed bucket."""
    return (
        per_order.where(F.col("order_id").isNotNull())
        .groupBy(delay_bucket().alias("bucket"))
        .agg(F.count(F.lit(1)).alias("conversations"), F.count_if("resolved").alias("resolved"))
        .withColumn("resolution_rate", F.col("resolved") / F.col("conversations"))
    )


def agent_resolution_rate(threads: DataFrame) -> DataFrame:
    """Per agent over the whole period: threads, answered, resolved and resolution rate."""
    return (
        threads.where(F.col("agentId").isNotNull())
        .groupBy("agentId")
        .agg(
            F.count(F.lit(1)).alias("threads"),
            F.count("first_agent_message").alias("answered_threads"),
            F.count_if("resolved").alias("resolved_threads"),
        )
        .withColumn("resolution_rate", F.col("resolved_threads") / F.col("threads"))
    )


def priority_response_comparison(per_order: DataFrame) -> DataFrame:
    """Known orders by priority stage: conversations, answered, lower median and mean delay."""
    return (
        per_order.where(F.col("order_id").isNotNull() & F.col("last_message_order_stage").isNotNull())
        .groupBy("last_message_order_stage")
        .agg(
            F.count(F.lit(1)).alias("conversations"),
            F.count("first_response_time_delay_seconds").alias("answered"),
            nearest_rank("first_response_time_delay_seconds", 0.5).alias("median_delay_seconds"),
            F.avg("first_response_time_delay_seconds").alias("mean_delay_seconds"),
        )
    )


def duration_bucket(seconds: Column) -> Column:
    return (
        F.when(seconds < 60, "under_1m")
        .when(seconds < 300, "1m_5m")
        .when(seconds < 900, "5m_15m")
        .when(seconds < 3600, "15m_1h")
        .when(seconds < 14400, "1h_4h")
        .otherwise("4h_plus")
    )


def conversation_duration_buckets(per_order: DataFrame) -> DataFrame:
    """Conversations and messages per duration bucket (first to last message)."""
    seconds = F.timestamp_diff("SECOND", F.col("conversation_started_at"), F.col("last_message_time"))
    return (
        _known_conversations(per_order)
        .groupBy(duration_bucket(seconds).alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("conversations"),
            F.sum(F.col("num_messages_agent") + F.col("num_messages_customer")).cast("long").alias("messages"),
        )
    )


def top_agents_by_volume(workload: DataFrame, top: int = 10) -> DataFrame:
    """Per day, agents ranked by messages sent (rank = 1 + agents with more); ties kept."""
    by_day = Window.partitionBy("day").orderBy(F.col("messages_sent").desc())
    return (
        workload.select("day", "agentId", "messages_sent")
        .withColumn("rank", F.rank().over(by_day).cast("int"))
        .where(F.col("rank") <= top)
    )


def slowest_first_responses(delays: DataFrame, top: int = 100) -> DataFrame:
    """Answered threads ranked by delay, longest first, down to rank ``top``; ties kept.

    The cut-off delay comes from a distributed top-``top`` (per-partition
    top-k, then a merge), so no task sorts all threads. Ranks are then
    computed from the counts per distinct delay at or above the cut, which
    number at most ``top``.
    """
    delay = "first_response_time_delay_seconds"
    cut = delays.select(delay).orderBy(F.col(delay).desc()).limit(top).select(F.min(delay)).scalar()
    kept = delays.where(F.col(delay) >= cut)
    ranks = (
        kept.groupBy(delay)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "rank",
            (
                F.coalesce(
                    F.sum("_n").over(
                        Window.orderBy(F.col(delay).desc()).rowsBetween(Window.unboundedPreceding, -1)
                    ),
                    F.lit(0),
                )
                + 1
            ).cast("int"),
        )
        .drop("_n")
    )
    return kept.join(F.broadcast(ranks), delay).select(
        "orderId", "customerId", "agentId", delay, "rank"
    )


def customer_contact_frequency(messages: DataFrame) -> DataFrame:
    """Per customer: orders chatted about, messages written, first and last contact."""
    from parley.functions.roles import is_customer

    return (
        messages.where(F.col("customerId").isNotNull())
        .groupBy("customerId")
        .agg(
            F.count_distinct("orderId").alias("orders"),
            F.count_if(is_customer()).alias("messages_written"),
            F.min("messageSentTime").alias("first_contact"),
            F.max("messageSentTime").alias("last_contact"),
        )
    )


def sla_breach_orders(per_order: DataFrame, sla_seconds: int = 300) -> DataFrame:
    """Orders answered later than ``sla_seconds``, or where the customer wrote and nobody answered."""
    d = F.col("first_response_time_delay_seconds")
    kind = F.when(d > sla_seconds, "late").when(d.isNull() & (F.col("num_messages_customer") > 0), "unanswered")
    return (
        per_order.where(F.col("order_id").isNotNull())
        .select("order_id", kind.alias("breach_kind"), d.alias("delay"))
        .where(F.col("breach_kind").isNotNull())
    )


def city_weekly_rollup(per_order: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and resolutions per (city, week), per city and in total, in one result.

    An order counts under each distinct non-NULL city of the feed, or under a
    NULL city when it has none; the total counts each order once.
    """
    cities = (
        orders.where(F.col("orderId").isNotNull() & F.col("cityCode").isNotNull())
        .select(F.col("orderId").alias("order_id"), F.col("cityCode").alias("city_code"))
        .distinct()
    )
    rows = (
        _known_conversations(per_order)
        .select("order_id", "resolved", F.date_trunc("week", "conversation_started_at").cast("date").alias("week_start"))
        .join(cities, "order_id", "left")
    )
    return (
        rows.rollup("city_code", "week_start")
        .agg(
            F.grouping_id().alias("_g"),
            F.count_distinct("order_id").alias("conversations"),
            F.count_distinct(F.when(F.col("resolved"), F.col("order_id"))).alias("resolved"),
        )
        .select(
            F.when(F.col("_g") == 0, "city_week").when(F.col("_g") == 1, "city").otherwise("total").alias("level"),
            "city_code",
            "week_start",
            "conversations",
            "resolved",
        )
    )


def first_response_percentiles_by_city(delays: DataFrame, orders: DataFrame) -> DataFrame:
    """Nearest-rank p50, p90, p99 and mean of answered-thread delays per city.

    A thread counts under each distinct non-NULL city of its order, or under
    a NULL city when the order has none or is unknown.
    """
    cities = (
        orders.where(F.col("orderId").isNotNull() & F.col("cityCode").isNotNull())
        .select("orderId", F.col("cityCode").alias("city_code"))
        .distinct()
    )
    rows = delays.where(F.col("orderId").isNotNull()).join(cities, "orderId", "left")
    delay = "first_response_time_delay_seconds"
    return rows.groupBy("city_code").agg(
        F.count(F.lit(1)).alias("answered_threads"),
        nearest_rank(delay, 0.5).alias("p50"),
        nearest_rank(delay, 0.9).alias("p90"),
        nearest_rank(delay, 0.99).alias("p99"),
        F.avg(delay).alias("mean_delay_seconds"),
    )


# Reference SQL (DuckDB). ``per_order`` and ``threads`` come from
# PER_ORDER_SQL and THREADS_SQL; nearest ranks use exact integer arithmetic:
# the k-th smallest with k = ceil(p * n).
_AGENT = "coalesce(fromId = agentId, false)"
_CUSTOMER = "coalesce(fromId = customerId, false)"
_SIDE = f"CASE WHEN {_AGENT} THEN 'agent' WHEN {_CUSTOMER} THEN 'customer' ELSE 'other' END"


def _rank_sql(column: str, percent: int) -> str:
    n = f"count({column})"
    return (
        f"CAST(CASE WHEN {n} = 0 THEN NULL ELSE "
        f"list_sort(list({column}) FILTER (WHERE {column} IS NOT NULL))"
        f"[CAST(({percent} * {n} + 99) // 100 AS BIGINT)] END AS INTEGER)"
    )


DAILY_CONVERSATION_VOLUME_SQL = PER_ORDER_SQL + """
SELECT CAST(conversation_started_at AS DATE) AS day, count(*) AS conversations,
       count(first_agent_message) AS answered, count(*) FILTER (WHERE resolved) AS resolved,
       CAST(sum(num_messages_agent + num_messages_customer) AS BIGINT) AS messages
FROM per_order WHERE order_id IS NOT NULL AND conversation_started_at IS NOT NULL GROUP BY 1"""

HOURLY_MESSAGE_VOLUME_SQL = CLEANED_MESSAGES_SQL + f"""
SELECT date_trunc('hour', messageSentTime) AS hour, {_SIDE} AS sender_side, count(*) AS messages
FROM cleaned WHERE messageSentTime IS NOT NULL GROUP BY 1, 2"""

AGENT_WORKLOAD_DAILY_SQL = CLEANED_MESSAGES_SQL + f"""
SELECT agentId, CAST(messageSentTime AS DATE) AS day, count(*) AS messages_handled,
       count(*) FILTER (WHERE {_AGENT}) AS messages_sent,
       count(DISTINCT orderId) AS orders, count(DISTINCT customerId) AS customers
FROM cleaned WHERE agentId IS NOT NULL AND messageSentTime IS NOT NULL GROUP BY 1, 2"""

AGENT_DAILY_SCORECARD_SQL = THREADS_SQL + """,
td AS (SELECT *, CASE WHEN first_agent_message IS NOT NULL
                      THEN date_diff('second', conversation_started_at, first_agent_message) END AS delay
       FROM threads)
SELECT agentId, CAST(conversation_started_at AS DATE) AS day, count(*) AS threads,
       count(delay) AS answered_threads, count(*) FILTER (WHERE resolved) AS resolved_threads,
       """ + _rank_sql("delay", 50) + """ AS median_first_response_seconds
FROM td WHERE agentId IS NOT NULL AND conversation_started_at IS NOT NULL GROUP BY 1, 2"""

CITY_WEEKLY_ROLLUP_SQL = PER_ORDER_SQL + """,
rollup_rows AS (
    SELECT p.order_id, p.resolved, CAST(date_trunc('week', p.conversation_started_at) AS DATE) AS week_start,
           c.city_code
    FROM per_order p
    LEFT JOIN (SELECT DISTINCT orderId AS order_id, cityCode AS city_code FROM delivery_orders
               WHERE orderId IS NOT NULL AND cityCode IS NOT NULL) c ON p.order_id = c.order_id
    WHERE p.order_id IS NOT NULL AND p.conversation_started_at IS NOT NULL
)
SELECT 'city_week' AS level, city_code, week_start, count(DISTINCT order_id) AS conversations,
       count(DISTINCT order_id) FILTER (WHERE resolved) AS resolved
FROM rollup_rows GROUP BY city_code, week_start
UNION ALL
SELECT 'city', city_code, NULL, count(DISTINCT order_id), count(DISTINCT order_id) FILTER (WHERE resolved)
FROM rollup_rows GROUP BY city_code
UNION ALL
SELECT 'total', NULL, NULL, count(DISTINCT order_id), count(DISTINCT order_id) FILTER (WHERE resolved)
FROM rollup_rows"""

FIRST_RESPONSE_PERCENTILES_BY_CITY_SQL = THREADS_SQL + """,
answered AS (
    SELECT t.orderId, c.city_code,
           date_diff('second', t.conversation_started_at, t.first_agent_message) AS delay
    FROM threads t
    LEFT JOIN (SELECT DISTINCT orderId, cityCode AS city_code FROM delivery_orders
               WHERE orderId IS NOT NULL AND cityCode IS NOT NULL) c ON t.orderId = c.orderId
    WHERE t.first_agent_message IS NOT NULL AND t.orderId IS NOT NULL
)
SELECT city_code, count(*) AS answered_threads,
       """ + _rank_sql("delay", 50) + """ AS p50,
       """ + _rank_sql("delay", 90) + """ AS p90,
       """ + _rank_sql("delay", 99) + """ AS p99,
       avg(delay) AS mean_delay_seconds
FROM answered GROUP BY city_code"""

REASSIGNMENT_RATE_DAILY_SQL = CLEANED_MESSAGES_SQL + """
SELECT CAST(start AS DATE) AS day, count(*) AS orders, count(*) FILTER (WHERE agents >= 2) AS reassigned_orders,
       (count(*) FILTER (WHERE agents >= 2)) / count(*) AS reassignment_rate
FROM (SELECT orderId, min(messageSentTime) AS start, count(DISTINCT agentId) AS agents
      FROM cleaned WHERE orderId IS NOT NULL GROUP BY orderId)
WHERE start IS NOT NULL GROUP BY 1"""

_BUCKET = """CASE WHEN first_response_time_delay_seconds IS NULL THEN 'unanswered'
     WHEN first_response_time_delay_seconds < 60 THEN 'under_1m'
     WHEN first_response_time_delay_seconds < 300 THEN '1m_5m'
     WHEN first_response_time_delay_seconds < 900 THEN '5m_15m' ELSE '15m_plus' END"""

RESOLUTION_BY_RESPONSE_SPEED_SQL = PER_ORDER_SQL + f"""
SELECT {_BUCKET} AS bucket, count(*) AS conversations, count(*) FILTER (WHERE resolved) AS resolved,
       (count(*) FILTER (WHERE resolved)) / count(*) AS resolution_rate
FROM per_order WHERE order_id IS NOT NULL GROUP BY 1"""

AGENT_RESOLUTION_RATE_SQL = THREADS_SQL + """
SELECT agentId, count(*) AS threads, count(first_agent_message) AS answered_threads,
       count(*) FILTER (WHERE resolved) AS resolved_threads,
       (count(*) FILTER (WHERE resolved)) / count(*) AS resolution_rate
FROM threads WHERE agentId IS NOT NULL GROUP BY agentId"""

PRIORITY_RESPONSE_COMPARISON_SQL = PER_ORDER_SQL + """
SELECT last_message_order_stage, count(*) AS conversations,
       count(first_response_time_delay_seconds) AS answered,
       """ + _rank_sql("first_response_time_delay_seconds", 50) + """ AS median_delay_seconds,
       avg(first_response_time_delay_seconds) AS mean_delay_seconds
FROM per_order WHERE order_id IS NOT NULL AND last_message_order_stage IS NOT NULL GROUP BY 1"""

CONVERSATION_DURATION_BUCKETS_SQL = PER_ORDER_SQL + """
SELECT CASE WHEN s < 60 THEN 'under_1m' WHEN s < 300 THEN '1m_5m' WHEN s < 900 THEN '5m_15m'
            WHEN s < 3600 THEN '15m_1h' WHEN s < 14400 THEN '1h_4h' ELSE '4h_plus' END AS bucket,
       count(*) AS conversations, CAST(sum(n) AS BIGINT) AS messages
FROM (SELECT date_diff('second', conversation_started_at, last_message_time) AS s,
             num_messages_agent + num_messages_customer AS n
      FROM per_order WHERE order_id IS NOT NULL AND conversation_started_at IS NOT NULL)
GROUP BY 1"""

TOP_AGENTS_BY_VOLUME_SQL = CLEANED_MESSAGES_SQL + f"""
SELECT day, agentId, messages_sent, rank FROM (
    SELECT day, agentId, messages_sent,
           CAST(rank() OVER (PARTITION BY day ORDER BY messages_sent DESC) AS INTEGER) AS rank
    FROM (SELECT agentId, CAST(messageSentTime AS DATE) AS day,
                 count(*) FILTER (WHERE {_AGENT}) AS messages_sent
          FROM cleaned WHERE agentId IS NOT NULL AND messageSentTime IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10"""

SLOWEST_FIRST_RESPONSES_SQL = THREADS_SQL + """
SELECT * FROM (
    SELECT orderId, customerId, agentId, first_response_time_delay_seconds,
           CAST(rank() OVER (ORDER BY first_response_time_delay_seconds DESC) AS INTEGER) AS rank
    FROM (SELECT orderId, customerId, agentId,
                 CAST(date_diff('second', conversation_started_at, first_agent_message) AS INTEGER)
                     AS first_response_time_delay_seconds
          FROM threads WHERE first_agent_message IS NOT NULL))
WHERE rank <= 100"""

CUSTOMER_CONTACT_FREQUENCY_SQL = CLEANED_MESSAGES_SQL + f"""
SELECT customerId, count(DISTINCT orderId) AS orders, count(*) FILTER (WHERE {_CUSTOMER}) AS messages_written,
       min(messageSentTime) AS first_contact, max(messageSentTime) AS last_contact
FROM cleaned WHERE customerId IS NOT NULL GROUP BY customerId"""

SLA_BREACH_ORDERS_SQL = PER_ORDER_SQL + """
SELECT order_id,
       CASE WHEN first_response_time_delay_seconds > 300 THEN 'late' ELSE 'unanswered' END AS breach_kind,
       first_response_time_delay_seconds AS delay
FROM per_order
WHERE order_id IS NOT NULL AND (first_response_time_delay_seconds > 300
      OR (first_response_time_delay_seconds IS NULL AND num_messages_customer > 0))"""
