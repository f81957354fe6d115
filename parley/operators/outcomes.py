"""How conversations turn out: time to resolution, cost of hand-overs, lasting changes, staffing.

All inputs are grouped per order first. ``lookup`` is the clean orders lookup (orderId, cityCode); orders that
aren't in it, or have no city there, form a group of their own.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.session import shared_dir

TS = "messageSentTime"


def _with_city(orders: DataFrame, lookup: DataFrame) -> DataFrame:
    return orders.join(lookup.select("orderId", "cityCode"), "orderId", "left")


def resolution_survival_by_city(messages: DataFrame, lookup: DataFrame) -> DataFrame:
    """The share of each city's conversations still unresolved after as many seconds (Kaplan-Meier estimate).

    A conversation runs from its first message to the first that marks it resolved; one without such a message
    counts as unresolved until the last message of all, and then leaves the count without being resolved. Conversations
    without a time, or resolved at an unknown one, are left out. One row per city and second at which any is
    resolved: those ``at_risk`` until then, those ``resolved`` then, and the ``unresolved_share`` after it.
    A city's rows are put in order once they are grouped by second, so they grow with the time span only.
    """
    shared_dir(messages.sparkSession)
    orders = (
        messages.where(F.col("orderId").isNotNull())
        .groupBy("orderId")
        .agg(
            F.min(TS).alias("start"),
            F.max(TS).alias("last"),
            F.min(F.when(F.col("resolution"), F.col(TS))).alias("resolved_at"),
            F.coalesce(F.bool_or("resolution"), F.lit(False)).alias("resolved"),
        )
        .checkpoint()
    )
    end = orders.agg(F.max("last")).first()[0]
    seconds = (
        _with_city(orders.where(F.col("start").isNotNull() & (~F.col("resolved") | F.col("resolved_at").isNotNull())), lookup)
        .groupBy("cityCode", F.timestamp_diff("SECOND", F.col("start"), F.coalesce("resolved_at", F.lit(end).cast("timestamp"))).alias("seconds"))
        .agg(F.count("*").alias("n"), F.count_if("resolved").alias("resolved"))
    )
    later = Window.partitionBy("cityCode").orderBy(F.desc("seconds")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sooner = Window.partitionBy("cityCode").orderBy("seconds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Nobody is left after a second at which all are resolved, so that share is 0 and the logarithm isn't needed.
    survived = F.sum(F.log1p(-F.col("resolved") / F.col("at_risk"))).over(sooner)
    return (
        seconds.withColumn("at_risk", F.sum("n").over(later))
        .where("resolved > 0")
        .withColumn("unresolved_share", F.when(F.col("resolved") == F.col("at_risk"), 0.0).otherwise(F.exp(survived)))
        .select("cityCode", "seconds", "at_risk", "resolved", "unresolved_share")
    )


def agent_handoff_cost(messages: DataFrame, lookup: DataFrame) -> DataFrame:
    """Seconds that a conversation takes longer per hand-over, by the agent who hands over and in total (NULL).

    A conversation with hand-overs is compared with the mean of those without one that agree in city, hour of the day
    and number of messages (by powers of two); what it takes longer is shared among its hand-overs. ``handoffs`` counts all
    hand-overs, ``compared`` those of conversations that have such a match. An agent's first message in
    an order is where the one before hands over.
    """
    timed = messages.where(F.col("orderId").isNotNull() & F.col(TS).isNotNull())
    seen = timed.groupBy("orderId", "agentId").agg(F.count("*").alias("n"), F.min(TS).alias("first"), F.max(TS).alias("last"))
    chain = F.sort_array(F.collect_list(F.when(F.col("agentId").isNotNull(), F.struct("first", "agentId"))))
    orders = _with_city(
        seen.groupBy("orderId").agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"), chain.alias("chain")), lookup
    ).select(
        F.coalesce("cityCode", F.lit("")).alias("city"),
        F.hour("first").alias("hour"),
        F.length(F.bin("n")).alias("band"),
        F.timestamp_diff("SECOND", F.col("first"), F.col("last")).alias("duration"),
        F.slice("chain.agentId", 1, F.greatest(F.size("chain") - 1, F.lit(0))).alias("from_agents"),
    )
    alike = ["city", "hour", "band"]
    usual = orders.where(F.size("from_agents") == 0).groupBy(*alike).agg(F.avg("duration").alias("usual"))
    return (
        orders.where(F.size("from_agents") > 0)
        .join(usual, alike, "left")
        .select(F.explode("from_agents").alias("from_agent"), ((F.col("duration") - F.col("usual")) / F.size("from_agents")).alias("cost"))
        .rollup("from_agent")
        .agg(F.count("*").alias("handoffs"), F.count("cost").alias("compared"), F.avg("cost").alias("extra_seconds"))
    )


def levels(values: np.ndarray) -> list[tuple[int, int]]:
    """The runs of a series that fit it best as constant levels, as first and end place.

    The cost is the squared distance of the values from the mean of their run, plus a price per run that grows with the
    noise between neighbours. Of equal costs, fewer runs win.
    """
    n = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0.0
    price, centred = 2 * math.log(n) * noise, values - values.mean()
    sums, squares = np.append(0, np.cumsum(centred)), np.append(0, np.cumsum(centred**2))
    cost, runs, begins = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    slack = 1e-12 * (squares[-1] + price)
    for end in range(1, n + 1):
        starts = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - starts)
        total = cost[:end] + np.maximum(spread, 0) + price
        near = np.flatnonzero(total <= total.min() + slack)
        begins[end] = near[np.argmin(runs[near])]
        cost[end], runs[end] = total[begins[end]], runs[begins[end]] + 1
    found, end = [], n
    while end:
        found.append((int(begins[end]), end))
        end = begins[end]
    return found[::-1]


def _city_levels(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day", ignore_index=True)
    delays = np.log1p(days["delay"].to_numpy(np.float64))
    rows = [(days["cityCode"][a], days["day"][a], days["day"][b - 1], b - a, math.expm1(delays[a:b].mean())) for a, b in levels(delays)]
    return pd.DataFrame(rows, columns=["cityCode", "from_day", "to_day", "days", "typical_delay_seconds"])


def response_time_change_points(per_order: DataFrame, lookup: DataFrame) -> DataFrame:
    """The lasting levels of each city's first response delay, and from which day to which they held.

    A day counts by its median delay, the smallest that half of its conversations don't exceed, on a logarithmic scale. Days without
    delays are skipped. A city's series has one value per day, so it fits into one task at any number of conversations.
    """
    known = per_order.where(F.col("order_id").isNotNull() & F.col("first_response_time_delay_seconds").isNotNull()).select(
        F.col("order_id").alias("orderId"), F.to_date("conversation_started_at").alias("day"), F.col("first_response_time_delay_seconds").alias("delay")
    )
    return (
        _with_city(known, lookup)
        .groupBy("cityCode", "day")
        .agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").alias("delay"))
        .groupBy("cityCode")
        .applyInPandas(_city_levels, "cityCode string, from_day date, to_day date, days long, typical_delay_seconds double")
    )


def _needed(load: Column, handling: Column, target: float, max_late: float) -> Column:
    """The smallest number of agents under the Erlang C model, and the share of chats that then wait too long.

    The chance that all of k agents are busy follows from that for k - 1, so it stays exact for thousands of
    them. Even if every chat had to wait, few enough would wait too long with the last number tried.
    """
    last = F.ceil(load - math.log(max_late) * handling / target).cast("int") + 1

    def step(state: Column, agents: Column) -> Column:
        # The share of chats that would find all agents busy if none could wait.
        blocked = load * state["blocked"] / (agents + load * state["blocked"])
        waits = blocked / (1 - load / agents * (1 - blocked))
        late = F.when(agents > load, waits * F.exp(-(agents - load) * target / handling))
        first = state["agents"].isNull() & (late <= max_late)
        return F.struct(
            blocked.alias("blocked"),
            F.when(first, agents).otherwise(state["agents"]).alias("agents"),
            F.when(first, late).otherwise(state["late"]).alias("late"),
        )

    start = F.struct(F.lit(1.0).alias("blocked"), F.lit(None).cast("int").alias("agents"), F.lit(None).cast("double").alias("late"))
    return F.aggregate(F.sequence(F.lit(1), last), start, step)


def staffing_need_hourly(sessions: DataFrame, target_seconds: int = 300, max_late_share: float = 0.2) -> DataFrame:
    """The fewest agents per hour with whom at most ``max_late_share`` of the chats wait over ``target_seconds``.

    Chats start as ``sessions`` do and take an agent the mean session time each. ``load`` is the number
    of agents they keep busy on average. One row per hour in which a session starts.
    """
    took = F.timestamp_diff("SECOND", F.col("session_start"), F.col("session_end"))
    everything = Window.partitionBy(F.lit(1))
    hours = (
        sessions.groupBy(F.date_trunc("hour", "session_start").alias("hour"))
        .agg(F.count("*").alias("arrivals"), F.sum(took).alias("took"))
        .withColumn("handling", F.sum("took").over(everything) / F.sum("arrivals").over(everything))
        .withColumn("load", F.col("arrivals") * F.col("handling") / 3600)
    )
    busy = F.col("handling") > 0
    need = F.when(busy, _needed(F.col("load"), F.col("handling"), float(target_seconds), max_late_share))
    return hours.withColumn("need", need).select(
        "hour", "arrivals", "load", F.coalesce("need.agents", F.lit(1)).alias("agents_needed"), F.coalesce("need.late", F.lit(0.0)).alias("late_share")
    )
