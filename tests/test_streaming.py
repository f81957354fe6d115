"""Streaming jobs equal their batch counterparts, across batch splits and restarts."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from parley.operators.cleaning import clean_messages
from parley.operators.conversations import conversation_summary, conversation_summary_per_order
from parley.plans.merge import merge_landed_messages
from parley.plans.pipeline import extract_and_clean
from parley.sources import inputs
from parley.streaming import landings as stream
from parley.streaming.state import BucketState


@pytest.fixture(scope="module")
def feed(spark, small_dir):
    """The landing table split into three landing folders of files, by file name."""
    root = tempfile.mkdtemp(prefix="parley-feed-")
    table = inputs.read_landings(spark, small_dir)
    parts = []
    for i in range(3):
        folder = f"{root}/part{i}"
        table.where(F.pmod(F.xxhash64("file_name"), F.lit(3)) == i).repartition(2).write.parquet(folder)
        parts.append(folder)
    return table, parts


def landing_dir(parts, upto):
    """A landing folder holding the files of the first ``upto`` parts."""
    import os
    import shutil

    target = tempfile.mkdtemp(prefix="parley-landing-")
    for folder in parts[:upto]:
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                shutil.copy(f"{folder}/{name}", f"{target}/{os.path.basename(folder)}-{name}")
    return target


def test_streams_start_with_a_batch_without_valid_records(spark, small_dir, feed, scratch_dir):
    table, _ = feed
    bad = table.limit(2).withColumn("payload", F.lit("no record"))  # made up for the test
    bad.coalesce(1).write.parquet(f"{scratch_dir}/in")
    history = clean_messages(inputs.read_messages(spark, small_dir))
    orders = inputs.read_orders(spark, small_dir)
    assert stream.streaming_sla_alerts(spark, f"{scratch_dir}/in", f"{scratch_dir}/sla", buckets=2).collect() == []
    out = stream.incremental_summary(spark, history.where("false"), orders, f"{scratch_dir}/in", f"{scratch_dir}/sum", buckets=2)
    assert out.collect() == []
    kept = spark.read.parquet(f"{scratch_dir}/sum/quarantine")
    assert [r.payload for r in kept.collect()] == ["no record"] * 2


def test_landed_payloads_are_not_cached(spark, small_dir, feed, scratch_dir, monkeypatch):
    table, _ = feed
    table.limit(20).coalesce(1).write.parquet(f"{scratch_dir}/in")
    history, orders = clean_messages(inputs.read_messages(spark, small_dir)), inputs.read_orders(spark, small_dir)
    cached, persist = [], type(history).persist
    monkeypatch.setattr(type(history), "persist", lambda rows, *level: cached.extend(rows.columns) or persist(rows, *level))
    stream.incremental_summary(spark, history, orders, f"{scratch_dir}/in", f"{scratch_dir}/sum", buckets=2)
    assert "payload" not in cached


def test_replayed_batch_starts_from_the_same_state(spark, scratch_dir):
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("bucket", T.IntegerType())])
    state = BucketState(spark, f"{scratch_dir}/state", schema)

    def add(batch_id, n, bucket):
        before = sum(r.n for r in state.before(batch_id, [bucket]).collect())
        state.write(spark.createDataFrame([(before + n, bucket)], schema), batch_id, [bucket])

    for batch_id, n, bucket in [(0, 1, 0), (0, 5, 1), (1, 2, 0), (1, 2, 0), (2, 4, 0), (2, 4, 0), (2, 4, 0)]:
        add(batch_id, n, bucket)
    assert sorted(tuple(r) for r in state.latest([0, 1]).collect()) == [(5, 1), (7, 0)]
    assert len(list(Path(f"{scratch_dir}/state").glob("bucket=0/*"))) == 2
