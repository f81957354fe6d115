"""Operational reports and loads against plain Python versions and hand-written rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import multiset
from parley import jobs, schemas
from parley.operators import operational
from parley.operators.cleaning import clean_messages
from parley.operators.conversations import conversation_summary_per_order
from parley.operators.quality import raw_data_quality_profile
from parley.sources import files, inputs

DAY = dt.timedelta(days=1)


def test_json_arrays_come_back_as_stored(spark, small_dir):
    assert multiset(jobs.json_array_scan(spark, small_dir).collect()) == multiset(inputs.read_messages(spark, small_dir).collect())


def test_compressed_arrays_take_less_room(spark, small_dir, scratch_dir):
    orders, sizes = inputs.read_orders(spark, small_dir), []
    for codec in ("none", "gzip"):
        files.write_json_arrays(orders, f"{scratch_dir}/{codec}", compression=codec)
        assert multiset(files.read_json(spark, f"{scratch_dir}/{codec}", orders.schema).collect()) == multiset(orders.collect())
        sizes.append(sum(part.stat().st_size for part in Path(f"{scratch_dir}/{codec}").glob("part-*")))
    assert sizes[1] < sizes[0] / 2


def test_json_files_are_read_in_their_own_form(spark, small_dir, scratch_dir):
    orders, out = inputs.read_orders(spark, small_dir), f"{scratch_dir}/with space, 100%/in"
    files.write_json_arrays(orders, f"{out}/a", 40)
    files.write_json_lines(orders, f"{out}/b")
    # An indented array with keys in another order, one unknown and one missing, and an empty one.
    for name, text in {"c": '\n [\n {"x": [1],\n "cityCode": "[L]",\n "orderId": 7},\n {"orderId": 8} ]\n', "d": "[]"}.items():
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{out}/{name}")
    found = multiset(files.read_json(spark, f"{out}/*", orders.schema).collect())
    stored = multiset(orders.collect())
    assert found == stored + stored + Counter([(7, "[L]"), (8, None)])
    assert files.read_json(spark, f"{out}/d", orders.schema).collect() == []


# The records below are made up for the tests.
@pytest.mark.parametrize("record", ['{"orderId": "1"}', '{"orderId": 1.5}', '{"resolution": "true"}', '{"priority": 1}'])
@pytest.mark.parametrize("array", [True, False, None])
def test_json_of_wrong_type_fails(spark, scratch_dir, record, array):
    text = f"[{record}]" if array else record
    spark.createDataFrame([(text,)], "value string").write.text(f"{scratch_dir}/in")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        files.read_json(spark, f"{scratch_dir}/in", schemas.RAW_MESSAGES, array).collect()


@pytest.mark.parametrize("column", ["'yes' as priority", "2 as resolution", "17.9 as orderId", "'123' as customerId"])
def test_inputs_of_wrong_type_are_refused(spark, small_dir, column):
    rows = inputs.read_messages(spark, small_dir)
    name = column.split()[-1]
    with pytest.raises(TypeError, match=name):
        inputs.conform(rows.drop(name).withColumn(name, F.expr(column.split(" as ")[0])), schemas.RAW_MESSAGES)


def test_csv_lines_are_quoted_only_where_needed(spark, scratch_dir):
    values = ["#1", 'a "b"', "x,y", " z ", None]
    rows = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "a string, n int")
    files.write_csv(rows.coalesce(1), f"{scratch_dir}/csv", files.SUMMARY_TIME_FORMAT)
    lines = [r.value for r in spark.read.text(f"{scratch_dir}/csv").collect()]
    assert sorted(lines) == sorted(["a,n", "#1,0", '"a ""b""",1', '"x,y",2', " z ,3", ",4"])


def test_orders_lookup(spark):
    rows = [(1, " ab "), (1, "AB"), (1, None), (2, None), (2, " "), (3, "a"), (3, "b"), (3, "b"), (None, "x")]
    orders = spark.createDataFrame(rows, schemas.ORDERS)
    lookup = operational.orders_lookup(orders)
    assert multiset(lookup.collect()) == Counter([(1, "AB", "ok"), (2, None, "missing"), (3, None, "conflict")])
    assert multiset(operational.orders_lookup_rejects(orders, lookup).collect()) == Counter([(3, "a"), (3, "b"), (3, "b"), (None, "x")])


def test_backlog_counts_open_conversations(spark, small_dir):
    orders = inputs.read_orders(spark, small_dir)
    per_order = conversation_summary_per_order(clean_messages(inputs.read_messages(spark, small_dir)), orders)
    rows = [r for r in per_order.collect() if r.order_id is not None and r.conversation_started_at is not None]
    cities = defaultdict(set)
    for r in orders.collect():
        if r.cityCode is not None:
            cities[r.orderId].add(r.cityCode)
    expected = defaultdict(lambda: [0, 0])
    for day in {r.conversation_started_at.date() for r in rows}:
        for r in rows:
            if r.conversation_started_at.date() <= day and (not r.resolved or r.last_message_time.date() > day):
                for city in cities[r.order_id] or {None}:
                    expected[city, day][0] += 1
                    expected[city, day][1] += r.first_agent_message is None or r.first_agent_message.date() > day
    found = operational.city_backlog_daily(per_order, orders).collect()
    assert {(r.city_code, r.day): [r.open_conversations, r.waiting_for_agent] for r in found} == dict(expected)
    assert len(found) == len(expected)


def test_replies_reopenings_and_copies(spark, small_dir):
    history = clean_messages(inputs.read_messages(spark, small_dir))
    groups = defaultdict(list)
    for r in history.where("orderId is not null and messageSentTime is not null").collect():
        groups[r.orderId].append(r)
    expected = {}
    for order, rows in groups.items():
        solved = min((r.messageSentTime for r in rows if r.resolution), default=None)
        later = [r.messageSentTime for r in rows if solved and r.fromId is not None and r.fromId == r.customerId and r.messageSentTime > solved]
        if later:
            expected[order] = (solved, min(later), int((min(later) - solved).total_seconds()), len(later))
    assert {r.orderId: tuple(r)[1:] for r in operational.reopened_conversations(history).collect()} == expected
    threads = jobs.thread_metrics(spark, small_dir).where("first_message_by = 'customer'").collect()
    delays = defaultdict(list)
    for r in threads:
        start = r.conversation_started_at
        delays[start.isoweekday(), start.hour].append(int((r.first_agent_message - start).total_seconds()))
    medians = {key: (len(d), sorted(d)[(len(d) - 1) // 2]) for key, d in delays.items()}
    assert {(r.weekday, r.hour): tuple(r)[2:] for r in jobs.agent_first_reply_by_hour(spark, small_dir).collect()} == medians
    copies = defaultdict(list)
    for r in inputs.read_landings(spark, small_dir).collect():
        copies[r.payload].append((r.landed_at, r.landing_id, r.file_name))
    found = {r.payload: (r.copies, r.landing_ids, r.files) for r in jobs.landing_duplicate_records(spark, small_dir).collect()}
    assert found == {p: (len(c), [i for _, i, _ in sorted(c)], len({f for *_, f in c})) for p, c in copies.items() if len(c) > 1}


def test_forecast_beats_the_week_before(spark, data_dir):
    history = clean_messages(inputs.read_messages(spark, f"{data_dir}/sf0.1"))
    hours = Counter({r[0]: r[1] for r in history.groupBy(F.date_trunc("hour", "messageSentTime")).count().collect()})
    forecast = {r.hour: r.forecast_messages for r in operational.message_volume_forecast(history).collect()}
    assert len(forecast) == 168 and min(forecast.values()) >= 0
    error = sum(abs(n - hours[hour]) for hour, n in forecast.items())
    assert error <= 0.9 * sum(abs(hours[hour - 7 * DAY] - hours[hour]) for hour in forecast)


def test_far_date_does_not_stall_the_anomalies(spark, small_dir):
    history = clean_messages(inputs.read_messages(spark, small_dir))
    far = history.limit(1).withColumn("messageSentTime", F.lit("2926-01-01 00:00:00").cast("timestamp"))
    from parley.operators.timelines import message_volume_anomalies

    assert message_volume_anomalies(history.unionByName(far)).count() >= message_volume_anomalies(history).count()


def test_column_profile_deals_rows_before_it_keeps_their_values(spark, capsys):
    """Otherwise a task holds the distinct values of a whole file in memory."""
    # Ids and times are made up; one order has most of the messages.
    rows = [(None, 1, 1, None, True, 7, None, None, 2, f"2024-03-01T10:00:{k % 60:02}Z") for k in range(300)]
    rows += [("Web Agent", k, 2, k, False, k, True, False, 2, "") for k in range(20)] + [(None,) * 10]
    profile = raw_data_quality_profile(spark.createDataFrame(rows, schemas.RAW_MESSAGES))
    found = {r.column_name: (r.rows, r.nulls, r.distinct_values) for r in profile.collect()}
    columns = dict(zip(schemas.MESSAGE_COLUMNS, zip(*rows)))
    assert found == {name: (321, values.count(None), len({*values} - {None})) for name, values in columns.items()}
    profile.explain()
    assert "REBALANCE_PARTITIONS" in capsys.readouterr().out


def read_counter(spark, rows):
    """``rows``, and an accumulator of how many of them have been read."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(counted, rows.schema), read
