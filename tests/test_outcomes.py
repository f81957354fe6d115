"""Outcome reports against hand-worked curves, planted effects and brute force."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from parley import jobs
from parley.operators import operational, outcomes, timelines
from parley.operators.cleaning import clean_messages
from parley.sources import inputs

START = dt.datetime(2026, 3, 1, 9)
LOOKUP = "orderId long, cityCode string"


def chat(spark, rows):
    """Cleaned messages from (orderId, agentId, seconds after the start or None, resolution)."""
    timed = [(o, a, s if s is None else START + dt.timedelta(seconds=s), r) for o, a, s, r in rows]
    return spark.createDataFrame(timed, "orderId long, agentId long, messageSentTime timestamp, resolution boolean")


def test_survival_curve(spark):
    rows = [(1, 0, 0, None), (1, 0, 10, True), (1, 0, 30, True), (2, 0, 5, False), (2, 0, 15, True), (3, 0, 0, False), (3, 0, 20, True)]
    rows += [(4, 0, 70, False), (5, 0, 0, False), (5, 0, None, True), (6, 0, None, False), (None, 0, 500, True), (7, 0, 100, True), (8, 0, 95, None)]
    messages = chat(spark, rows + rows[:3])
    lookup = spark.createDataFrame([(1, "A"), (2, "A"), (3, "A"), (4, "A"), (5, "A"), (7, None)], LOOKUP)
    found = {(r.cityCode, r.seconds): tuple(r)[2:] for r in outcomes.resolution_survival_by_city(messages, lookup).collect()}
    # City A: resolved after 10, 10 and 20 seconds; order 4 is open for the 30 seconds up to the last message of all.
    assert found == {("A", 10): (4, 2, 0.5), ("A", 20): (2, 1, 0.25), (None, 0): (2, 1, 0.5)}
    assert outcomes.resolution_survival_by_city(messages.where("false"), lookup).collect() == []


def test_survival_ends_at_zero_when_all_are_resolved(spark):
    messages = chat(spark, [(i, 0, 0, False) for i in range(3)] + [(i, 0, i, True) for i in range(3)])
    found = outcomes.resolution_survival_by_city(messages, spark.createDataFrame([], LOOKUP)).collect()
    assert sorted((r.seconds, round(r.unresolved_share, 9)) for r in found) == [(0, 0.666666667), (1, 0.333333333), (2, 0.0)]


def test_handoff_cost_finds_a_planted_effect(spark):
    """Conversations of one kind take 600 seconds, and 90 more per hand-over."""
    rows = []
    for order in range(60):
        agents = [10 + (order + i) % 5 for i in range(order % 3 + 1)]
        length = 600 + 90 * (len(agents) - 1)
        rows += [(order, agent, 10 * i, None) for i, agent in enumerate(agents)]
        rows += [(order, agents[-1], 200, None)] * (7 - len(agents) - 1) + [(order, None, length, True)]
    rows += [(100, 10, 0, None), (100, 11, 5, None)]
    found = {r.from_agent: tuple(r)[1:] for r in outcomes.agent_handoff_cost(chat(spark, rows), spark.createDataFrame([], LOOKUP)).collect()}
    # Order 100 is short, and nothing like it has no hand-over.
    assert found[None] == (61, 60, 90.0)
    assert all(cost == 90.0 for _, _, cost in found.values())
    assert sum(n for agent, (n, _, _) in found.items() if agent) == 61
    assert outcomes.agent_handoff_cost(chat(spark, rows[:1]), spark.createDataFrame([], LOOKUP)).collect() == []


def test_handoff_cost_counts_the_hand_overs(spark, small_dir):
    handoffs = defaultdict(int)
    for r in jobs.agent_handoffs(spark, small_dir).collect():
        handoffs[r.from_agent] += 1
    found = {r.from_agent: r.handoffs for r in jobs.agent_handoff_cost(spark, small_dir).collect()}
    assert found == {**handoffs, None: sum(handoffs.values())}


def test_levels_cost_least_of_all_cuts():
    pick = random.Random(2)
    for n in [1, 2, 3, 5, 8, 9] * 4:
        values = np.array([pick.gauss(0, 0.3) + (2 if i > n // 2 else 0) for i in range(n)])
        price = 2 * math.log(n) * (np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0)

        def cost(cuts):
            edges = [0, *cuts, n]
            return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + price for a, b in zip(edges, edges[1:]))

        best = min((cuts for k in range(n) for cuts in combinations(range(1, n), k)), key=cost)
        assert outcomes.levels(values) == list(zip([0, *best], [*best, n]))
    assert outcomes.levels(np.full(30, 0.1)) == [(0, 30)]


def test_change_points_cover_the_days(spark, small_dir):
    """Each city's levels follow each other and hold all days with delays; the median is the lower one."""
    lookup = {r.orderId: r.cityCode for r in operational.orders_lookup(inputs.read_orders(spark, small_dir)).collect()}
    days = defaultdict(lambda: defaultdict(list))
    for r in jobs.conversation_summary_per_order(spark, small_dir).collect():
        if r.order_id is not None and r.first_response_time_delay_seconds is not None:
            days[lookup.get(r.order_id)][r.conversation_started_at.date()].append(r.first_response_time_delay_seconds)
    found = defaultdict(list)
    for r in jobs.response_time_change_points(spark, small_dir).collect():
        found[r.cityCode].append(r)
    assert set(found) == set(days)
    for city, rows in found.items():
        rows.sort(key=lambda r: r.from_day)
        series = sorted(days[city])
        assert [d for r in rows for d in series if r.from_day <= d <= r.to_day] == series
        for r in rows:
            inside = [math.log1p(sorted(days[city][d])[(len(days[city][d]) - 1) // 2]) for d in series if r.from_day <= d <= r.to_day]
            assert r.days == len(inside) and r.typical_delay_seconds == pytest.approx(math.expm1(np.mean(inside)))


def late_share(agents: int, load: float, handling: float, target: float) -> float:
    """The Erlang C formula as it stands."""
    busy = load**agents / math.factorial(agents) * agents / (agents - load)
    return busy / (busy + sum(load**k / math.factorial(k) for k in range(agents))) * math.exp(-(agents - load) * target / handling)


def test_staffing_is_the_smallest_by_the_formula(spark):
    rows = [(h, START + dt.timedelta(hours=h, seconds=i), START + dt.timedelta(hours=h, seconds=i + 700 + h)) for h, n in enumerate([1, 2, 9, 60, 300]) for i in range(n)]
    sessions = spark.createDataFrame(rows, "orderId long, session_start timestamp, session_end timestamp")
    handling = sum((b - a).total_seconds() for _, a, b in rows) / len(rows)
    found = outcomes.staffing_need_hourly(sessions).collect()
    assert sorted(r.arrivals for r in found) == [1, 2, 9, 60, 300]
    for r in found:
        load = r.arrivals * handling / 3600
        agents = next(c for c in range(math.floor(load) + 1, 1000) if late_share(c, load, handling, 300) <= 0.2)
        assert (r.agents_needed, r.load) == (agents, pytest.approx(load))
        assert r.late_share == pytest.approx(late_share(agents, load, handling, 300))
    still = sessions.withColumn("session_end", F.col("session_start"))
    assert {(r.agents_needed, r.late_share) for r in outcomes.staffing_need_hourly(still).collect()} == {(1, 0.0)}


def test_staffing_holds_for_thousands_of_agents(spark):
    sessions = spark.range(40_000).select(F.lit(START).alias("session_start"), F.timestamp_add("SECOND", F.lit(900), F.lit(START)).alias("session_end"))
    row = outcomes.staffing_need_hourly(sessions).first()
    assert 10_000 < row.agents_needed < 10_100 and 0 < row.late_share <= 0.2


def test_outcomes_of_the_tables(spark, data_dir):
    messages = clean_messages(inputs.read_messages(spark, f"{data_dir}/odd"))
    assert jobs.staffing_need_hourly(spark, f"{data_dir}/odd").agg(F.sum("arrivals")).first()[0] == timelines.conversation_sessions(messages).count()
    assert jobs.resolution_survival_by_city(spark, f"{data_dir}/odd").where("at_risk < resolved or unresolved_share not between 0 and 1").count() == 0
