"""Approximate, sampled, graph and learned queries against exact or held-out checks."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from parley import jobs
from parley.operators import graph, sketches
from parley.sources import inputs


def test_distinct_customers_within_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    est = {r.day: r.customers_estimate for r in jobs.approx_distinct_customers_daily(spark, folder).collect()}
    cleaned = jobs._cleaned(spark, folder).where(
        F.col("customerId").isNotNull() & F.col("messageSentTime").isNotNull()
    )
    exact = {
        r.day: r.n
        for r in cleaned.groupBy(F.to_date("messageSentTime").alias("day"))
        .agg(F.count_distinct("customerId").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    errors = sorted(abs(est[d] - exact[d]) / exact[d] for d in exact)
    assert errors[-1] <= 0.10
    assert errors[int(0.95 * len(errors)) - 1] <= 0.05


def test_delay_quantiles_within_rank_bound(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    delays = sorted(r[0] for r in jobs.answered_thread_delays(spark, folder).select("first_response_time_delay_seconds").collect())
    n = len(delays)
    for row in jobs.approx_first_response_quantiles(spark, folder).collect():
        q, d = row.quantile, row.delay_seconds
        assert d in delays
        assert sum(1 for x in delays if x <= d) >= (q - 0.01) * n
        assert sum(1 for x in delays if x >= d) >= (1 - q - 0.01) * n


def test_heavy_hitters_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    raw = inputs.read_messages(spark, folder)
    n = raw.count()
    true = defaultdict(int)
    for r in raw.select("fromId", "agentId").collect():
        if r.fromId is not None and r.fromId == r.agentId:
            true[r.agentId] += 1
    found = {r.agentId: r.est_messages for r in jobs.heavy_hitter_agents(spark, folder).collect()}
    assert {a for a, c in true.items() if c >= 0.01 * n} <= found.keys()
    assert all(true[a] >= 0.009 * n and abs(found[a] - true[a]) <= 0.001 * n for a in found)


def test_audit_sample_is_repeatable_and_whole(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    raw = inputs.read_messages(spark, folder)
    a = {tuple(r) for r in sketches.conversation_audit_sample(raw, seed=11).collect()}
    b = {tuple(r) for r in sketches.conversation_audit_sample(raw.repartition(7), seed=11).collect()}
    assert a == b
    counts = {r.orderId: r.n for r in raw.where(F.col("orderId").isNotNull()).groupBy("orderId").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert all(counts[o] == m for o, m in a)
    n, rate = len(counts), 0.01
    assert abs(len(a) - n * rate) <= 4 * (n * rate * (1 - rate)) ** 0.5


def test_components_match_union_find(spark, small_dir):
    raw = inputs.read_messages(spark, small_dir)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in raw.select("customerId", "agentId").collect():
        if r.customerId is None or r.agentId is None:
            continue
        for x in (r.customerId, r.agentId):
            parent.setdefault(x, x)
        a, b = find(r.customerId), find(r.agentId)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for x in parent:
        members[find(x)].append(x)
    expected = {(x, min(m), len(m)) for m in members.values() for x in m}
    got = {tuple(r) for r in graph.interaction_components(raw).collect()}
    assert got == expected


def test_resolution_scores_beat_chance_on_held_out_orders(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scores = jobs.resolution_prediction(spark, folder)
    truth = jobs.conversation_summary_per_order(spark, folder).select("order_id", "resolved")
    rows = scores.join(truth, "order_id").collect()
    assert len(rows) >= 5000
    assert all(0.0 <= r.p_resolved <= 1.0 for r in rows)
    pos = [r.p_resolved for r in rows if r.resolved]
    neg = [r.p_resolved for r in rows if not r.resolved]
    ranked = sorted([(p, 1) for p in pos] + [(p, 0) for p in neg])
    # Mann-Whitney AUC with average ranks for ties.
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg = (i + j + 1) / 2
        rank_sum += avg * sum(1 for k in range(i, j) if ranked[k][1] == 1)
        i = j
    auc = (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))
    assert auc >= 0.57
    again = {tuple(r) for r in jobs.resolution_prediction(spark, folder).collect()}
    assert again == {tuple(r) for r in scores.collect()}
