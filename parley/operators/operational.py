"""Reports for day-to-day operations: shift planning, backlog, reopened chats, clean order lookups.

All counts are grouped before they are joined or put in order, so a hot order,
agent or city costs its groups, not its messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.roles import is_customer
from parley.operators.conversations import summarize_orders
from parley.operators.threads import first_message_by, merge_role_aggregates, response_delay, role_aggregates
from parley.schemas import CONVERSATION_COLUMNS
from parley.session import run_dir, shared_dir

FORECAST_WEEKS = 4


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder and read from there, so that several uses of them cost one computation."""
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def agent_first_reply_by_hour(threads: DataFrame) -> DataFrame:
    """Median first agent reply per weekday (1 is Monday) and hour at which the customer wrote first.

    The median is the smallest delay that at least half of the threads don't exceed.
    """
    started = F.col("conversation_started_at")
    return (
        threads.where(F.col("first_agent_message").isNotNull() & (first_message_by() == "customer"))
        .select((F.weekday(started) + 1).alias("weekday"), F.hour(started).alias("hour"), response_delay().alias("delay"))
        .groupBy("weekday", "hour")
        .agg(
            F.count("*").alias("answered_threads"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").cast("int").alias("median_first_reply_seconds"),
        )
    )


def reopened_conversations(messages: DataFrame) -> DataFrame:
    """Orders whose customer wrote again after the first message that marked them resolved."""
    timed = messages.where(F.col("orderId").isNotNull() & F.col("messageSentTime").isNotNull()).select(
        "orderId", F.col("messageSentTime").alias("t"), F.coalesce("resolution", F.lit(False)).alias("resolves"), is_customer().alias("customer")
    )
    resolved = timed.where("resolves").groupBy("orderId").agg(F.min("t").alias("resolved_at"))
    return (
        timed.where("customer")
        .groupBy("orderId", "t")
        .agg(F.count("*").alias("n"))
        .join(resolved, "orderId")
        .where(F.col("t") > F.col("resolved_at"))
        .groupBy("orderId", "resolved_at")
        .agg(F.min("t").alias("reopened_at"), F.sum("n").alias("customer_messages_after"))
        .select(
            "orderId", "resolved_at", "reopened_at",
            F.timestamp_diff("SECOND", F.col("resolved_at"), F.col("reopened_at")).alias("seconds_to_reopen"),
            "customer_messages_after",
        )
    )


def city_backlog_daily(per_order: DataFrame, orders: DataFrame) -> DataFrame:
    """Open conversations, and those still without an agent, per city at the end of each day on which any starts.

    Every conversation adds one at its first day and takes one away when it closes, so the work grows with the
    conversations, not with the days they stay open.
    """
    shared_dir(per_order.sparkSession)
    cities = orders.where(F.col("orderId").isNotNull() & F.col("cityCode").isNotNull()).select("orderId", "cityCode").distinct()
    known = per_order.where(F.col("order_id").isNotNull() & F.col("conversation_started_at").isNotNull())
    day = F.to_date("conversation_started_at")
    closed = F.when(F.col("resolved"), F.to_date("last_message_time"))
    spans = known.join(cities, known["order_id"] == cities["orderId"], "left").select(
        F.col("cityCode").alias("city_code"), day.alias("started"), closed.alias("closed"), F.least(closed, F.to_date("first_agent_message")).alias("served")
    )

    def change(at: str, open_: int, waiting: int) -> Column:
        return F.struct(F.col(at).alias("day"), F.lit(open_).alias("open"), F.lit(waiting).alias("waiting"), F.lit(at == "started").alias("starts"))

    changes = (
        spans.select("city_code", F.explode(F.array(change("started", 1, 1), change("closed", -1, 0), change("served", 0, -1))).alias("c"))
        .where("c.day is not null")
        .groupBy("city_code", "c.day")
        .agg(F.sum("c.open").alias("open"), F.sum("c.waiting").alias("waiting"), F.bool_or("c.starts").alias("starts"))
        .checkpoint()
    )
    reported = changes.where("starts").select("day").distinct()
    last = reported.agg(F.max("day")).first()[0]
    so_far = Window.partitionBy("city_code").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.date_sub(F.lead("day").over(Window.partitionBy("city_code").orderBy("day")), 1), F.greatest(F.lit(last), F.col("day")))
    return (
        changes.select("city_code", "day", F.sum("open").over(so_far).alias("open"), F.sum("waiting").over(so_far).alias("waiting"), until.alias("until"))
        .where("open > 0")
        .select("city_code", F.explode(F.sequence("day", "until")).alias("day"), F.col("open").alias("open_conversations"), F.col("waiting").alias("waiting_for_agent"))
        .join(reported, "day", "left_semi")
        .select("city_code", "day", "open_conversations", "waiting_for_agent")
    )


def landing_duplicate_records(landings: DataFrame) -> DataFrame:
    """Payloads that landed more than once, with their records in landing order."""
    record = F.struct("landed_at", "landing_id")
    return (
        landings.groupBy("payload")
        .agg(
            F.count("*").alias("copies"),
            F.array_sort(F.collect_list(record)).alias("records"),
            F.count_distinct("file_name").alias("files"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where("copies > 1")
        .select("payload", "copies", F.col("records.landing_id").alias("landing_ids"), "files", "first_landed_at", "last_landed_at")
    )


def clean_city(city: str = "cityCode") -> Column:
    """A city code in upper case without surrounding white space; NULL if nothing is left."""
    trimmed = F.regexp_replace(F.col(city), r"(?U)^\s++|\s++$", "")
    return F.nullif(F.upper(trimmed), F.lit(""))


def orders_lookup(orders: DataFrame) -> DataFrame:
    """Each order once: its city where all its rows agree, and 'ok', 'missing' or 'conflict'."""
    city = clean_city()
    found = orders.where(F.col("orderId").isNotNull()).groupBy("orderId").agg(F.min(city).alias("low"), F.max(city).alias("high"))
    status = F.when(F.col("low").isNull(), "missing").when(F.col("low") == F.col("high"), "ok").otherwise("conflict")
    return found.select("orderId", F.when(status == "ok", F.col("low")).alias("cityCode"), status.alias("city_status"))


def orders_lookup_rejects(orders: DataFrame, lookup: DataFrame) -> DataFrame:
    """Order rows, unchanged, that have no order id or belong to an order with several cities."""
    conflicts = lookup.where("city_status = 'conflict'").select("orderId")
    return orders.where(F.col("orderId").isNull()).unionByName(orders.join(conflicts, "orderId", "left_semi").select(orders.columns))


def summary_change_feed(history: DataFrame, landed: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows of the per-order summary that landed messages add or change, and the columns that differ.

    Only orders with landed messages can change, so only those are summarised again. Both inputs are read once.
    """
    new = _stored(landed.groupBy("orderId").agg(*role_aggregates()), "summary_change_feed")
    old = history.groupBy("orderId").agg(*role_aggregates())
    touched = new.select(F.col("orderId").alias("landed_order"))
    old = _stored(old.join(touched, F.col("orderId").eqNullSafe(F.col("landed_order")), "left_semi"), "summary_change_feed")
    before = summarize_orders(old, orders)
    after = summarize_orders(merge_role_aggregates(old.unionByName(new), ["orderId"]), orders)
    earlier = before.select(F.struct("*").alias("before"))
    compared = [name for name in CONVERSATION_COLUMNS if name not in ("order_id", "city_code")]
    differing = F.filter(
        F.array(*[F.when(~F.col(name).eqNullSafe(F.col(f"before.{name}")), name) for name in compared]), lambda name: name.isNotNull()
    )
    is_new = F.col("before").isNull()
    return (
        after.join(earlier, F.col("order_id").eqNullSafe(F.col("before.order_id")), "left")
        .select(
            *CONVERSATION_COLUMNS, F.when(is_new, "new").otherwise("changed").alias("change"), F.when(~is_new, differing).alias("changed_columns")
        )
        .where((F.col("change") == "new") | (F.size("changed_columns") > 0))
    )


def message_volume_forecast(messages: DataFrame, start: str = "2026-04-24") -> DataFrame:
    """Messages expected in each hour of the week from ``start``: the mean of that hour in the weeks before.

    Up to ``FORECAST_WEEKS`` weeks count, as far as the messages reach back.
    """
    first = F.lit(start).cast("timestamp")
    hours = F.floor(F.timestamp_diff("SECOND", first, F.col("messageSentTime")) / 3600)
    past = (
        messages.where((F.col("messageSentTime") < first) & (F.col("messageSentTime") >= first - F.expr(f"INTERVAL {7 * FORECAST_WEEKS} DAYS")))
        .groupBy(hours.cast("long").alias("hour"))
        .agg(F.count("*").alias("n"))
        .groupBy(F.pmod("hour", F.lit(168)).alias("id"))
        .agg(F.sum("n").alias("n"), F.min("hour").alias("oldest"))
    )
    weeks = F.greatest(F.ceil(-F.min("oldest").over(Window.partitionBy(F.lit(1))) / 168), F.lit(1))
    week = messages.sparkSession.range(168)
    return week.join(past, "id", "left").select(
        (first + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("hour"), F.coalesce(F.col("n") / weeks, F.lit(0.0)).alias("forecast_messages")
    )

