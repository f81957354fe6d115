"""Operators that follow the order of messages in time.

Transcripts, reply gaps, agent hand-offs, sessions, concurrency, backlog,
escalations, repeat contacts and volume anomalies. Where a per-order sequence
is needed, a window partitioned by order does it in one sort; running frames
(unbounded preceding to current row) keep each window linear in its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.roles import sender_side
from parley.functions.timestamps import CLEANED_MESSAGES_SQL
from parley.operators.conversations import PER_ORDER_SQL
from parley.operators.threads import THREADS_SQL
from parley.session import shared_dir

TS = "messageSentTime"


def _timed_order_messages(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("orderId").isNotNull() & F.col(TS).isNotNull())


def conversation_transcripts(messages: DataFrame) -> DataFrame:
    """Each order's messages as one list sorted by time (NULL last), side, sender, agent.

    The list is sorted inside the aggregate with a key struct whose leading
    flags put NULLs last, so no global sort is needed.
    """
    key = F.struct(
        F.col(TS).isNull().alias("k0"),
        F.col(TS).alias("k1"),
        sender_side().alias("k2"),
        F.col("fromId").isNull().alias("k3"),
        F.col("fromId").alias("k4"),
        F.col("agentId").isNull().alias("k5"),
        F.col("agentId").alias("k6"),
    )
    collected = (
        messages.where(F.col("orderId").isNotNull())
        .groupBy("orderId")
        .agg(F.sort_array(F.collect_list(key)).alias("_sorted"))
    )
    entries = F.transform(
        "_sorted",
        lambda k: F.struct(
            k["k1"].alias("sent_at"),
            k["k2"].alias("sender_side"),
            k["k4"].alias("from_id"),
            k["k6"].alias("agent_id"),
        ),
    )
    return collected.select(
        "orderId", entries.alias("messages"), F.size("_sorted").cast("int").alias("message_count")
    )


def message_reply_gaps(messages: DataFrame) -> DataFrame:
    """Per order: timed customer messages, how many got an agent reply, mean and max wait.

    A customer message's reply is the earliest agent message of the order at or after it. It is looked for within the
    day first; what a day leaves open is answered by the next day with an agent message. So no task sorts more than a day of an order.
    """
    agent, customer = F.col("side") == "agent", F.col("side") == "customer"
    rows = (
        _timed_order_messages(messages)
        .select("orderId", F.col(TS).alias("t"), F.to_date(TS).alias("day"), sender_side().alias("side"))
        .where(agent | customer)
    )
    backwards = (
        Window.partitionBy("orderId", "day")
        .orderBy(F.col("t").desc(), F.when(agent, 0).otherwise(1))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    wait = F.timestamp_diff("SECOND", F.col("t"), F.col("reply"))
    left = F.when(customer & F.col("reply").isNull(), F.unix_seconds("t"))
    days = (
        rows.withColumn("reply", F.min(F.when(agent, F.col("t"))).over(backwards))
        .groupBy("orderId", "day")
        .agg(
            F.count_if(customer).alias("customer_messages"),
            F.count(F.when(customer, F.col("reply"))).alias("answered"),
            F.coalesce(F.sum(F.when(customer, wait)), F.lit(0)).alias("waited"),
            F.max(F.when(customer, wait)).alias("longest"),
            F.count(left).alias("left"),
            F.coalesce(F.sum(left), F.lit(0)).alias("left_since"),
            F.min(left).alias("left_first"),
            F.min(F.when(agent, F.unix_seconds("t"))).alias("first_agent"),
        )
    )
    later = Window.partitionBy("orderId").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    replied = F.when(F.col("next").isNotNull(), F.col("left")).otherwise(0)
    return (
        days.withColumn("next", F.min("first_agent").over(later))
        .groupBy("orderId")
        .agg(
            F.sum("customer_messages").alias("customer_messages"),
            F.sum(F.col("answered") + replied).alias("answered"),
            F.sum(F.col("waited") + F.coalesce(F.col("left") * F.col("next") - F.col("left_since"), F.lit(0))).alias("waited"),
            F.max(F.greatest("longest", F.col("next") - F.col("left_first"))).alias("max_wait_seconds"),
        )
        .where("customer_messages > 0")
        .select("orderId", "customer_messages", "answered", F.try_divide("waited", "answered").alias("mean_wait_seconds"), "max_wait_seconds")
    )


def agent_handoffs(messages: DataFrame) -> DataFrame:
    """Consecutive agents of each order by first appearance: who handed over to whom, and when."""
    first_seen = (
        _timed_order_messages(messages)
        .where(F.col("agentId").isNotNull())
        .groupBy("orderId", "agentId")
        .agg(F.min(TS).alias("first_seen"))
    )
    chain = Window.partitionBy("orderId").orderBy("first_seen", "agentId")
    return (
        first_seen.withColumn("to_agent", F.lead("agentId").over(chain))
        .withColumn("handoff_at", F.lead("first_seen").over(chain))
        .where(F.col("to_agent").isNotNull())
        .select("orderId", F.col("agentId").alias("from_agent"), "to_agent", "handoff_at")
    )


def conversation_sessions(messages: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each order's chat split by silences longer than ``gap_seconds``.

    Each day of an order is cut at its silences first; pieces that midnight alone divides are then joined.
    """
    gap = F.lit(gap_seconds * 1_000_000)

    def number(keys: list[str], start: str, end: str) -> Column:
        order = Window.partitionBy(*keys).orderBy(start)
        silence = F.unix_micros(start) - F.unix_micros(F.lag(end).over(order))
        return F.coalesce(silence > gap, F.lit(True)).cast("int")

    def running(keys: list[str], start: str) -> Window:
        return Window.partitionBy(*keys).orderBy(start).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    day = ["orderId", "day"]
    pieces = (
        _timed_order_messages(messages)
        .groupBy("orderId", F.to_date(TS).alias("day"), F.col(TS).alias("t"))
        .agg(F.count("*").alias("n"))
        .withColumn("new", number(day, "t", "t"))
        .withColumn("piece", F.sum("new").over(running(day, "t")))
        .groupBy("orderId", "day", "piece")
        .agg(F.min("t").alias("start"), F.max("t").alias("end"), F.sum("n").alias("n"))
    )
    return (
        pieces.withColumn("new", number(["orderId"], "start", "end"))
        .withColumn("session_no", F.sum("new").over(running(["orderId"], "start")).cast("int"))
        .groupBy("orderId", "session_no")
        .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("n").alias("messages"))
    )


def concurrent_conversations_per_agent(threads: DataFrame) -> DataFrame:
    """Peak number of an agent's threads open at one instant, per UTC day.

    A thread is open over [start, last]. Each thread is cut into one piece
    per day it touches. Starts and ends are summed per instant first, so a busy agent's day has as many rows as
    instants; a sweep over them gives the open count (ends are inclusive), and its maximum per (agent, day) the peak.
    """
    spans = threads.where(
        F.col("agentId").isNotNull() & F.col("conversation_started_at").isNotNull()
    ).select("agentId", F.col("conversation_started_at").alias("s"), F.col("last_message_time").alias("e"))
    pieces = spans.select(
        "agentId", "s", "e", F.explode(F.sequence(F.to_date("s"), F.to_date("e"))).alias("day")
    ).select(
        "agentId",
        "day",
        F.greatest(F.col("s"), F.col("day").cast("timestamp")).alias("ps"),
        F.least(
            F.col("e"), F.date_add("day", 1).cast("timestamp") - F.expr("INTERVAL 1 MICROSECOND")
        ).alias("pe"),
    )
    at = lambda column, opened, closed: F.struct(F.col(column).alias("at"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"))
    events = (
        pieces.select("agentId", "day", F.explode(F.array(at("ps", 1, 0), at("pe", 0, 1))).alias("e"))
        .groupBy("agentId", "day", "e.at")
        .agg(F.sum("e.opened").alias("opened"), F.sum("e.closed").alias("closed"))
    )
    sweep = Window.partitionBy("agentId", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    still_open = F.sum(F.col("opened") - F.col("closed")).over(sweep) + F.col("closed")
    return (
        events.withColumn("open", still_open)
        .groupBy("agentId", "day")
        .agg(F.max("open").cast("int").alias("peak_open_threads"))
    )


def open_backlog_hourly(per_order: DataFrame) -> DataFrame:
    """At every UTC hour boundary: open conversations and those still waiting for an agent.

    A conversation is open at hours from its start up to, but not at, its last message. It adds one at the first of them and
    takes one away after the last; the changes per hour are a small table, from which both the range and the counts follow.
    """
    shared_dir(per_order.sparkSession)
    known = per_order.where(F.col("order_id").isNotNull() & F.col("conversation_started_at").isNotNull())

    def hour_from(name: str) -> Column:
        """The first hour boundary at or after a time, in hours since 1970."""
        return F.ceil(F.unix_micros(F.col(name).cast("timestamp")) / 3_600_000_000)

    opened, closed = hour_from("conversation_started_at"), hour_from("last_message_time")
    served = F.greatest(opened, F.least(closed, hour_from("first_agent_message")))
    first = F.floor(F.unix_micros(F.col("conversation_started_at").cast("timestamp")) / 3_600_000_000)
    last = F.floor(F.unix_micros(F.col("last_message_time").cast("timestamp")) / 3_600_000_000)

    def change(at: Column, open_: int, waiting: int, inside: bool = False) -> Column:
        return F.struct(at.alias("id"), F.lit(open_).alias("open"), F.lit(waiting).alias("waiting"), F.lit(inside).alias("inside"))

    changes = (
        known.select(F.explode(F.array(change(opened, 1, 1), change(closed, -1, 0), change(served, 0, -1), change(first, 0, 0, True), change(last, 0, 0, True))).alias("c"))
        .groupBy("c.id")
        .agg(F.sum("c.open").alias("open"), F.sum("c.waiting").alias("waiting"), F.bool_or("c.inside").alias("inside"))
        .checkpoint()
    )
    low, high = changes.where("inside").agg(F.min("id"), F.max("id")).first()
    hours = per_order.sparkSession.range(low or 0, high + 1 if high is not None else 0)
    so_far = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    count = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("long")
    return hours.join(changes, "id", "left").select(
        F.timestamp_seconds(F.col("id") * 3600).alias("hour"), count("open").alias("open_conversations"), count("waiting").alias("waiting_for_agent")
    )


def priority_escalations(messages: DataFrame) -> DataFrame:
    """Orders whose chat carried priority, with seconds from start to the first priority message."""
    return (
        _timed_order_messages(messages)
        .groupBy("orderId")
        .agg(
            F.min(TS).alias("started_at"),
            F.min(F.when(F.col("priority"), F.col(TS))).alias("first_priority_at"),
        )
        .where(F.col("first_priority_at").isNotNull())
        .withColumn(
            "seconds_to_escalation", F.timestamp_diff("SECOND", F.col("started_at"), F.col("first_priority_at"))
        )
    )


def repeat_contacts_within_7_days(messages: DataFrame, window_seconds: int = 604800) -> DataFrame:
    """Contacts (customer, order) opened within ``window_seconds`` of the customer's previous one."""
    contacts = (
        messages.where(F.col("customerId").isNotNull() & F.col("orderId").isNotNull())
        .groupBy("customerId", "orderId")
        .agg(F.min(TS).alias("start"))
        .where(F.col("start").isNotNull())
    )
    previous = Window.partitionBy("customerId").orderBy("start", "orderId")
    return (
        contacts.withColumn("previous_orderId", F.lag("orderId").over(previous))
        .withColumn("_previous_start", F.lag("start").over(previous))
        .withColumn("gap_seconds", F.timestamp_diff("SECOND", F.col("_previous_start"), F.col("start")))
        .where(F.col("previous_orderId").isNotNull() & (F.col("gap_seconds") <= window_seconds))
        .select("customerId", "orderId", "previous_orderId", "gap_seconds")
    )


def message_volume_anomalies(messages: DataFrame, days: int = 7, threshold: float = 3.0) -> DataFrame:
    """Hours whose message count departs from the same hour of the previous ``days`` days.

    Flags hour h when |count(h) - mean| > threshold * population std of the
    counts at h - 24k (k = 1..days), all inside the observed range. An hour without messages that follows
    ``days`` such hours can't depart, so only hours with messages and the same hours of the following days are looked at.
    """
    shared_dir(messages.sparkSession)
    counts = (
        messages.where(F.col(TS).isNotNull())
        .groupBy(F.floor(F.unix_seconds(TS) / 3600).alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    low, high = counts.agg(F.min("hour"), F.max("hour")).first()
    own = F.sum(F.when(F.col("k") == 0, F.col("n")))
    mean = F.aggregate("base", F.lit(0.0), lambda total, n: total + n) / days
    spread = F.aggregate("base", F.lit(0.0), lambda total, n: total + (n - F.col("baseline_mean")) * (n - F.col("baseline_mean")))
    quiet = (days - F.size("base")) * F.col("baseline_mean") * F.col("baseline_mean")
    return (
        counts.select("hour", "n", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("k"))
        .groupBy((F.col("hour") + 24 * F.col("k")).alias("hour"))
        .agg(F.coalesce(own, F.lit(0)).alias("messages"), F.collect_list(F.when(F.col("k") > 0, F.col("n"))).alias("base"))
        .where(F.col("hour").between((low or 0) + 24 * days, high or 0))
        .withColumn("baseline_mean", mean)
        .withColumn("baseline_std", F.sqrt((spread + quiet) / days))
        .where(F.abs(F.col("messages") - F.col("baseline_mean")) > threshold * F.col("baseline_std"))
        .select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "messages", "baseline_mean", "baseline_std")
    )


# Reference SQL (DuckDB) of the operators above, built on the ``cleaned``,
# ``threads`` and ``per_order`` CTEs. Sequences are computed by brute force
# (correlated subqueries, self-joins) to check the window plans.
_SIDE = (
    "CASE WHEN coalesce(fromId = agentId, false) THEN 'agent' "
    "WHEN coalesce(fromId = customerId, false) THEN 'customer' ELSE 'other' END"
)

CONVERSATION_TRANSCRIPTS_SQL = CLEANED_MESSAGES_SQL + f"""
SELECT orderId,
       list(struct_pack(sent_at := messageSentTime, sender_side := {_SIDE}, from_id := fromId, agent_id := agentId)
            ORDER BY messageSentTime ASC NULLS LAST, {_SIDE} ASC, fromId ASC NULLS LAST, agentId ASC NULLS LAST)
           AS messages,
       CAST(count(*) AS INTEGER) AS message_count
FROM cleaned WHERE orderId IS NOT NULL GROUP BY orderId"""

MESSAGE_REPLY_GAPS_SQL = CLEANED_MESSAGES_SQL + f""",
sided AS (SELECT orderId, messageSentTime AS t, {_SIDE} AS side FROM cleaned
          WHERE orderId IS NOT NULL AND messageSentTime IS NOT NULL),
replies AS (
    SELECT c.orderId, c.t,
           (SELECT min(a.t) FROM sided a WHERE a.side = 'agent' AND a.orderId = c.orderId AND a.t >= c.t) AS reply
    FROM sided c WHERE c.side = 'customer'
)
SELECT orderId, count(*) AS customer_messages, count(reply) AS answered,
       avg(date_diff('second', t, reply)) AS mean_wait_seconds,
       max(date_diff('second', t, reply)) AS max_wait_seconds
FROM replies GROUP BY orderId"""

AGENT_HANDOFFS_SQL = CLEANED_MESSAGES_SQL + """,
seen AS (SELECT orderId, agentId, min(messageSentTime) AS first_seen FROM cleaned
         WHERE orderId IS NOT NULL AND agentId IS NOT NULL AND messageSentTime IS NOT NULL GROUP BY 1, 2),
chain AS (SELECT orderId, agentId AS from_agent,
                 lead(agentId) OVER (PARTITION BY orderId ORDER BY first_seen, agentId) AS to_agent,
                 lead(first_seen) OVER (PARTITION BY orderId ORDER BY first_seen, agentId) AS handoff_at
          FROM seen)
SELECT * FROM chain WHERE to_agent IS NOT NULL"""

CONVERSATION_SESSIONS_SQL = CLEANED_MESSAGES_SQL + """,
timed AS (SELECT orderId, messageSentTime AS t,
                 lag(messageSentTime) OVER (PARTITION BY orderId ORDER BY messageSentTime) AS prev
          FROM cleaned WHERE orderId IS NOT NULL AND messageSentTime IS NOT NULL),
numbered AS (SELECT orderId, t,
                    sum(CASE WHEN prev IS NULL OR date_diff('second', prev, t) > 1800 THEN 1 ELSE 0 END)
                        OVER (PARTITION BY orderId ORDER BY t ROWS UNBOUNDED PRECEDING) AS session_no
             FROM timed)
SELECT orderId, CAST(session_no AS INTEGER) AS session_no, min(t) AS session_start, max(t) AS session_end,
       count(*) AS messages
FROM numbered GROUP BY orderId, session_no"""

CONCURRENT_CONVERSATIONS_PER_AGENT_SQL = THREADS_SQL + """,
pieces AS (
    SELECT row_number() OVER () AS piece, agentId, CAST(g.d AS DATE) AS day,
           greatest(conversation_started_at, g.d) AS ps,
           least(last_message_time, g.d + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND) AS pe
    FROM threads,
         LATERAL (SELECT unnest(generate_series(date_trunc('day', conversation_started_at),
                                                date_trunc('day', last_message_time), INTERVAL 1 DAY)) AS d) g
    WHERE agentId IS NOT NULL AND conversation_started_at IS NOT NULL
),
open_at AS (
    SELECT p1.piece, p1.agentId, p1.day, count(*) AS n
    FROM pieces p1 JOIN pieces p2
      ON p1.agentId = p2.agentId AND p1.day = p2.day AND p2.ps <= p1.ps AND p2.pe >= p1.ps
    GROUP BY p1.piece, p1.agentId, p1.day
)
SELECT agentId, day, CAST(max(n) AS INTEGER) AS peak_open_threads FROM open_at GROUP BY agentId, day"""

OPEN_BACKLOG_HOURLY_SQL = PER_ORDER_SQL + """,
known AS (SELECT conversation_started_at AS s, last_message_time AS e, first_agent_message AS a FROM per_order
          WHERE order_id IS NOT NULL AND conversation_started_at IS NOT NULL),
hours AS (SELECT unnest(generate_series(date_trunc('hour', (SELECT min(s) FROM known)),
                                        date_trunc('hour', (SELECT max(e) FROM known)), INTERVAL 1 HOUR)) AS hour)
SELECT h.hour, count(k.s) AS open_conversations,
       count(k.s) FILTER (WHERE k.a IS NULL OR k.a > h.hour) AS waiting_for_agent
FROM hours h LEFT JOIN known k ON k.s <= h.hour AND h.hour < k.e
GROUP BY h.hour"""

PRIORITY_ESCALATIONS_SQL = CLEANED_MESSAGES_SQL + """
SELECT * FROM (
    SELECT orderId, min(messageSentTime) AS started_at,
           min(messageSentTime) FILTER (WHERE priority) AS first_priority_at,
           date_diff('second', min(messageSentTime), min(messageSentTime) FILTER (WHERE priority))
               AS seconds_to_escalation
    FROM cleaned WHERE orderId IS NOT NULL AND messageSentTime IS NOT NULL GROUP BY orderId)
WHERE first_priority_at IS NOT NULL"""

REPEAT_CONTACTS_WITHIN_7_DAYS_SQL = CLEANED_MESSAGES_SQL + """,
contacts AS (SELECT customerId, orderId, min(messageSentTime) AS start FROM cleaned
             WHERE customerId IS NOT NULL AND orderId IS NOT NULL GROUP BY 1, 2 HAVING min(messageSentTime) IS NOT NULL),
ordered AS (SELECT customerId, orderId, start,
                   lag(orderId) OVER (PARTITION BY customerId ORDER BY start, orderId) AS previous_orderId,
                   lag(start) OVER (PARTITION BY customerId ORDER BY start, orderId) AS previous_start
            FROM contacts)
SELECT customerId, orderId, previous_orderId, date_diff('second', previous_start, start) AS gap_seconds
FROM ordered WHERE previous_orderId IS NOT NULL AND date_diff('second', previous_start, start) <= 604800"""

MESSAGE_VOLUME_ANOMALIES_SQL = CLEANED_MESSAGES_SQL + """,
counts AS (SELECT date_trunc('hour', messageSentTime) AS hour, count(*) AS n FROM cleaned
           WHERE messageSentTime IS NOT NULL GROUP BY 1),
hours AS (SELECT unnest(generate_series((SELECT min(hour) FROM counts), (SELECT max(hour) FROM counts),
                                        INTERVAL 1 HOUR)) AS hour),
series AS (SELECT h.hour, coalesce(c.n, 0) AS n FROM hours h LEFT JOIN counts c ON c.hour = h.hour),
base AS (SELECT s.hour, s.n, avg(b.n) AS baseline_mean, stddev_pop(b.n) AS baseline_std, count(b.n) AS k
         FROM series s JOIN series b
           ON b.hour IN (s.hour - INTERVAL 24 HOUR, s.hour - INTERVAL 48 HOUR, s.hour - INTERVAL 72 HOUR,
                         s.hour - INTERVAL 96 HOUR, s.hour - INTERVAL 120 HOUR, s.hour - INTERVAL 144 HOUR,
                         s.hour - INTERVAL 168 HOUR)
         GROUP BY s.hour, s.n)
SELECT hour, n AS messages, baseline_mean, baseline_std FROM base
WHERE k = 7 AND abs(n - baseline_mean) > 3 * baseline_std"""
