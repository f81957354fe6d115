"""Alerts for silent conversations and dated summary versions, against the same rules over all records at once."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from parley.operators.cleaning import clean_messages
from parley.operators.conversations import conversation_summary_per_order
from parley.sources import inputs
from parley.streaming import versions

PARTS = 3


@pytest.fixture(scope="module")
def feed(spark, small_dir):
    """The landings in files that follow each other in landing time, some of which end within a day."""
    table, folder = inputs.read_landings(spark, small_dir), tempfile.mkdtemp(prefix="parley-feed-")
    times = sorted(r.landed_at for r in table.select("landed_at").collect())
    cuts = [times[len(times) * i // PARTS] for i in range(1, PARTS)]
    part = sum(F.when(F.col("landed_at") >= F.lit(cut), 1).otherwise(0) for cut in cuts)
    paths = []
    for i in range(PARTS):
        table.where(part == i).coalesce(1).write.parquet(f"{folder}/{i}")
        paths += [f"{folder}/{i}/{name}" for name in os.listdir(f"{folder}/{i}") if name.endswith(".parquet")]
    return table, paths


def land(paths: list[str], target: str, first: int) -> None:
    for i, path in enumerate(paths, first):
        shutil.copy(path, f"{target}/{i}.parquet")
        os.utime(f"{target}/{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))


def test_versions_do_not_cache_landed_payloads(spark, small_dir, feed, scratch_dir, monkeypatch):
    _, paths = feed
    history, orders = clean_messages(inputs.read_messages(spark, small_dir)), inputs.read_orders(spark, small_dir)
    os.mkdir(f"{scratch_dir}/in")
    land(paths[:1], f"{scratch_dir}/in", 0)
    cached, persist = [], type(history).persist
    monkeypatch.setattr(type(history), "persist", lambda rows, *level: cached.extend(rows.columns) or persist(rows, *level))
    assert not versions.summary_versions(spark, history, orders, f"{scratch_dir}/in", f"{scratch_dir}/out").isEmpty()
    assert "payload" not in cached
