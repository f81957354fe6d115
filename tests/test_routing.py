"""Path patterns against enumeration, and agent ranks against the dense solution."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from parley.operators import paths, routing

START = dt.datetime(2026, 3, 1, 23, 30)


def test_patterns_are_those_of_enumerating_all(spark):
    pick = random.Random(4)
    rows = []
    for order in range(40):
        at = 0
        for _ in range(pick.randint(1, 7)):
            at += pick.choice([0, 20, 300, 301, 4000])
            sender = pick.choice([1, 2, 2, 3, None])
            rows.append((order, 1, 2, sender, START + dt.timedelta(seconds=at), pick.random() < 0.2, pick.choice([None, False, False, True])))
    rows += rows[:50] + [(None, 1, 2, 1, START, True, True), (7, 1, 2, 1, None, True, True)]
    schema = "orderId long, customerId long, agentId long, fromId long, messageSentTime timestamp, priority boolean, resolution boolean"
    chats = defaultdict(set)
    for order, customer, agent, sender, at, flag, resolution in rows:
        if order is not None and at is not None:
            chats[order].add((at, {customer: "customer", agent: "agent"}.get(sender, "other"), flag, bool(resolution)))
    held, resolved = Counter(), Counter()
    for messages in chats.values():
        steps, last, flagged = [], None, False
        for at, side, flag, _ in sorted(messages):
            steps += ["pause"] * (last is not None and (at - last).total_seconds() > 300) + ["priority"] * (flag and not flagged) + [side]
            last, flagged = at, flagged or flag
        steps = [step for i, step in enumerate(steps) if not i or step != steps[i - 1]]
        for pattern in {tuple(c) for n in range(1, len(steps) + 1) for c in combinations(steps, n)}:
            held[pattern] += 1
            resolved[pattern] += any(r for *_, r in messages)
    messages = spark.createDataFrame(rows, schema)
    found = paths.conversation_path_patterns(messages, 0.2).collect()
    assert {tuple(r.pattern): (r.conversations, r.resolved) for r in found} == {p: (n, resolved[p]) for p, n in held.items() if n >= 8}
    assert len(found) == len({tuple(r.pattern) for r in found})
    assert paths.conversation_path_patterns(messages.where("false")).collect() == []


def test_paths_are_not_dealt_by_pattern(spark, monkeypatch):
    columns = ["orderId", "customerId", "agentId", "fromId", "priority", "resolution", "messageSentTime"]
    # Messages made up for the test.
    messages = spark.range(20).selectExpr(
        "id div 4", "1L", "2L", "1 + id % 2", "false", "false", "timestamp_seconds(id * 60)"
    ).toDF(*columns)
    plans, kind = [], type(messages)
    checkpoint = kind.checkpoint

    def noted(df, *args, **options):
        if "path" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, *args, **options)

    monkeypatch.setattr(kind, "checkpoint", noted)
    assert paths.conversation_path_patterns(messages, 0.2).count() > 0
    assert len(plans) > 2
    assert not any("hashpartitioning(pattern" in plan for plan in plans)


def handoffs(spark, pairs):
    return spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "orderId long, from_agent long, to_agent long")


def test_ranks_solve_the_walk(spark):
    pick = random.Random(6)
    pairs = [(a, b) for a, b in ((pick.randint(0, 14), int(pick.triangular(0, 19, 3))) for _ in range(120)) if a != b]
    agents = sorted({agent for pair in pairs for agent in pair})
    weights = np.zeros((len(agents), len(agents)))
    for a, b in pairs:
        weights[agents.index(a), agents.index(b)] += 1
    out = weights.sum(1, keepdims=True)
    assert (out == 0).any()
    steps = np.where(out > 0, weights / np.maximum(out, 1), 1 / len(agents)) * 0.85 + 0.15 / len(agents)
    system = np.vstack([steps.T - np.eye(len(agents)), np.ones(len(agents))])
    exact = np.linalg.lstsq(system, np.append(np.zeros(len(agents)), 1), rcond=None)[0]
    found = {r.agentId: r for r in routing.agent_escalation_rank(handoffs(spark, pairs)).collect()}
    assert sorted(found) == agents
    assert [found[a].rank_share for a in agents] == pytest.approx(exact, rel=1e-3)
    assert sum(r.rank_share for r in found.values()) == pytest.approx(1)
    assert {a: (r.received, r.handed_over) for a, r in found.items()} == {a: (weights[:, i].sum(), weights[i].sum()) for i, a in enumerate(agents)}
    assert routing.agent_escalation_rank(handoffs(spark, pairs).where("false")).collect() == []
