"""Send-time repair by example, the summary as a SQL file, and the response forecast."""

from __future__ import annotations

import datetime as dt
import re
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import multiset
from fixtures import edge_messages
from parley import jobs
from parley.operators.cleaning import clean_messages, repair_timestamps
from parley.operators.models import first_response_forecast
from parley.sources import inputs

REPAIRS = {
    "2019-08-19T08:01:47Z": "2019-08-19 08:01:47",
    "2019-08-19T8:01:047Z": "2019-08-19 08:01:04",
    "2019-08-19T7:59:337Z": "2019-08-19 07:59:33",
    "2019-08-19T8:1:47Z": "2019-08-19 08:01:47",
    "2019-08-19T08:01:47": "2019-08-19 08:01:47",
    "2019-08-19T08:01:47.987Z": "2019-08-19 08:01:47",
    "2019-08-19T08:01:47+0100": "2019-08-19 08:01:47",
    "2019-08-19T24:00:00Z": "2019-08-20 00:00:00",
    "20190819T08:01:47Z": "2019-08-19 08:01:47",
    "2019-08-19T08:01:47+01:00": None,
    "2019-08-19T08:01:4Z": None,
    "2019-08-19T08:01Z": None,
    "2019-08-19 08:01:47": None,
    "2019-08-19T08:01:47UTC": None,
    "2021-09-1T0:00:0Z": None,
    "2019-02-30T08:01:47Z": None,
    "2019-08-19T08:01:607Z": None,
    "2019-08-19T24:00:01Z": None,
    "": None,
    None: None,
}


def test_time_repair_by_example(spark):
    rows = spark.createDataFrame([(text, text) for text in REPAIRS], "raw string, messageSentTime string")
    found = repair_timestamps(rows).select("raw", F.date_format("messageSentTime", "yyyy-MM-dd HH:mm:ss")).collect()
    assert dict(map(tuple, found)) == REPAIRS


def test_sql_file_gives_the_summary(spark, small_dir):
    assert multiset(jobs.sql_file_transform(spark, small_dir).collect()) == multiset(jobs.conversation_summary_rows(spark, small_dir).collect())


@pytest.mark.parametrize("weeks", [1, 3])
def test_forecast_is_the_mean_of_past_weekdays(spark, small_dir, weeks):
    from parley.operators.conversations import conversation_summary_per_order

    per_order = conversation_summary_per_order(clean_messages(inputs.read_messages(spark, small_dir)), inputs.read_orders(spark, small_dir))
    delays = defaultdict(list)
    for r in per_order.where("city_code is not null and first_response_time_delay_seconds is not null").collect():
        delays[r.city_code, r.conversation_started_at.date()].append(r.first_response_time_delay_seconds)
    last = max(day for _, day in delays)
    found = [r.asDict() for r in first_response_forecast(per_order, weeks=weeks).where("city_code is not null").collect()]
    days = {value for r in found for value in r.values() if isinstance(value, dt.date)}
    assert days and min(days) > last and max(days) <= last + dt.timedelta(days=7)
    for r in found:
        day = next(v for v in r.values() if isinstance(v, dt.date))
        past = [delays.get((r["city_code"], day - dt.timedelta(days=7 * k))) for k in range(1, weeks + 1)]
        value = next(v for v in r.values() if isinstance(v, float))
        low, high = (f(s(d) for d in past if d) for f, s in ((min, statistics.median_low), (max, statistics.median_high)))
        assert low <= value <= high


def test_code_that_groups_by_repaired_times_is_small_enough_to_compile(spark, capsys):
    """The JVM only interprets methods of more than 8,000 bytes, which takes several times as long per message."""
    messages = clean_messages(edge_messages(spark))
    timed = messages.where("messageSentTime IS NOT NULL").groupBy("orderId", "messageSentTime").agg(F.bool_or("resolution"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        timed.explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
