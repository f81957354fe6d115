"""The history of the orders lookup against a replay of hand-made loads."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from conftest import multiset
from parley.plans import history

DAYS = [dt.date(2026, 5, d) for d in (1, 2, 4, 9)]
LOADS = [{1: "A", 2: "B", 3: "C"}, {1: "A", 2: "X", 4: None}, {1: "A", 2: "B", 3: "C", 4: None}, {2: "B", 3: "D"}]


def test_history_of_loads(spark, scratch_dir):
    assert history.orders_history(spark, scratch_dir).collect() == []
    for day, load in zip(DAYS, LOADS):
        rows = spark.createDataFrame(list(load.items()), "orderId long, cityCode string")
        assert history.apply_load(rows, day, scratch_dir)
        assert not history.apply_load(rows.limit(1), day, scratch_dir)
    a, b, c, d = DAYS
    expected = [(1, "A", a, d), (2, "B", a, b), (2, "X", b, c), (2, "B", c, None), (3, "C", a, b), (3, "C", c, d), (3, "D", d, None), (4, None, b, d)]
    assert multiset(history.orders_history(spark, scratch_dir).collect()) == Counter(expected)
    for day, load in [*zip(DAYS, LOADS), (dt.date(2026, 5, 3), LOADS[1]), (dt.date(2026, 4, 1), {}), (dt.date(2027, 1, 1), LOADS[3])]:
        assert multiset(history.orders_as_of(spark, scratch_dir, day).collect()) == Counter(load.items())
    with pytest.raises(ValueError, match="2026-05-09"):
        history.apply_load(rows, a, scratch_dir)


def test_stopped_load_leaves_no_trace(spark, scratch_dir, monkeypatch):
    rows = spark.createDataFrame([(1, "A")], "orderId long, cityCode string")
    with monkeypatch.context() as patch, pytest.raises(Exception):
        patch.setattr(history, "LOG", "loaded_on date")
        history.apply_load(rows, DAYS[0], scratch_dir)
    assert history.apply_load(rows, DAYS[0], scratch_dir)
    assert history.orders_history(spark, scratch_dir).count() == 1
