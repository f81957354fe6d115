from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from conftest import columns, multiset
from fixtures import (
    EDGE_SUMMARY,
    EDGE_SUMMARY_PER_ORDER,
    GOLDEN_SUMMARY,
    edge_messages,
    edge_orders,
    golden_messages,
    golden_orders,
)
from parley import jobs
from parley.operators.cleaning import clean_messages
from parley.operators.conversations import conversation_summary, conversation_summary_per_order
from parley.schemas import CONVERSATIONS
from parley.sources import inputs


def test_golden_sample(spark):
    out = conversation_summary(clean_messages(golden_messages(spark)), golden_orders(spark))
    assert columns(out.schema) == columns(CONVERSATIONS)
    assert multiset(out.collect()) == multiset(GOLDEN_SUMMARY)


def test_golden_sample_per_order(spark):
    out = conversation_summary_per_order(clean_messages(golden_messages(spark)), golden_orders(spark))
    assert columns(out.schema) == columns(CONVERSATIONS)
    assert multiset(out.collect()) == multiset(GOLDEN_SUMMARY)


def test_edge_cases(spark):
    out = conversation_summary(clean_messages(edge_messages(spark)), edge_orders(spark))
    assert multiset(out.collect()) == multiset(EDGE_SUMMARY)


def test_edge_cases_per_order(spark):
    orders = edge_orders(spark).where(~((F.col("orderId") == 108) & (F.col("cityCode") == "BBB")))
    out = conversation_summary_per_order(clean_messages(edge_messages(spark)), orders)
    assert multiset(out.collect()) == multiset(EDGE_SUMMARY_PER_ORDER)


def test_summary_of_whole_tables(spark, small_dir):
    """Every thread once per answered delay and city of its order, worked out thread by thread."""
    orders = inputs.read_orders(spark, small_dir)
    messages = clean_messages(inputs.read_messages(spark, small_dir))
    threads, cities, urgent = defaultdict(list), defaultdict(set), set()
    for m in messages.collect():
        threads[m.orderId, m.customerId, m.agentId].append(m)
        if m.priority:
            urgent.add(m.orderId)
    for o in orders.where("orderId is not null").collect():
        cities[o.orderId].add(o.cityCode)

    def times(rows, sender=None):
        return [m.messageSentTime for m in rows if m.messageSentTime and (not sender or (m.fromId is not None and m.fromId == m[sender]))]

    delays = defaultdict(list)
    for (order, *_), rows in threads.items():
        if order is not None and times(rows, "agentId"):
            delays[order].append(int((min(times(rows, "agentId")) - min(times(rows))).total_seconds()))
    expected = Counter()
    for (order, *_), rows in threads.items():
        agent, customer = (min(times(rows, sender), default=None) for sender in ("agentId", "customerId"))
        sent = [sum(m.fromId is not None and m.fromId == m[sender] for m in rows) for sender in ("agentId", "customerId")]
        first = "customer" if agent and customer and customer < agent else "agent"
        span = [f(times(rows), default=None) for f in (min, max)]
        for delay in delays.get(order) or [None]:
            for city in cities.get(order, {None}):
                stage = str(int(order in urgent)) if order in cities else None
                expected[order, city, agent, customer, *sent, first, span[0], delay, span[1], stage, any(m.resolution for m in rows)] += 1
    assert multiset(conversation_summary(messages, orders).collect()) == expected


def test_summary_is_appended_to_the_table(spark, small_dir):
    rows = multiset(jobs.conversation_summary(spark, small_dir).collect())
    table = jobs.default_zones(spark).summary_table
    before = spark.table(table).count()
    jobs.conversation_summary(spark, small_dir).collect()
    assert spark.table(table).count() == before + sum(rows.values())


def test_input_order_is_irrelevant(spark):
    messages = clean_messages(edge_messages(spark))
    shuffled = messages.repartition(7).orderBy(F.rand(seed=3))
    a = conversation_summary(messages, edge_orders(spark)).collect()
    b = conversation_summary(shuffled, edge_orders(spark)).collect()
    assert multiset(a) == multiset(b)


def test_summary_plan_scans_messages_once_without_python(spark, small_dir):
    plan = jobs.conversation_summary_rows(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("chat_messages.parquet") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
