"""Zone tables, file exports and database publishing."""

from __future__ import annotations

import glob
import uuid

from conftest import multiset
from fixtures import edge_messages, edge_orders, golden_messages, golden_orders
from parley import jobs
from parley.operators.cleaning import clean_messages
from parley.operators.conversations import conversation_summary
from parley.plans import pipeline
from parley.schemas import CONVERSATION_COLUMNS, MESSAGE_COLUMNS
from parley.sources import files, inputs
from parley.sources.tables import Zones, append_table, create_zone_tables, replace_table


def zones_for(scratch_dir) -> Zones:
    return Zones(root=scratch_dir, prefix=f"t{uuid.uuid4().hex[:8]}_")


def test_processed_csv_matches_the_golden_export(spark, scratch_dir):
    zones = zones_for(scratch_dir)
    pipeline.extract_and_clean(spark, golden_messages(spark), golden_orders(spark), zones)
    path = f"{zones.folder('processed')}/messages"
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{path}/part-*.csv")))
    header = ",".join(MESSAGE_COLUMNS)
    assert text.splitlines()[0] == header
    lines = files.read_csv_lines(spark, path, MESSAGE_COLUMNS).collect()
    assert sorted(r.line for r in lines) == sorted(
        [
            "Android Customer,17071099,17071099,16293039,False,59528555,False,True,16293039,2019-08-19 08:01:47+00:00",
            "Web Agent,17071099,16293039,17071099,False,59528555,False,False,16293039,2019-08-19 08:01:04+00:00",
            "Android Customer,17071099,17071099,16293039,False,59528555,True,False,16293039,2019-08-19 08:00:04+00:00",
            "Web Agent,12874122,18325287,12874122,True,59528038,False,False,18325287,2019-08-19 07:59:33+00:00",
        ]
    )
    assert {line for line in text.splitlines() if line != header} == {r.line for r in lines}


def test_summary_csv_writes_nulls_as_empty_fields_and_integers(spark, scratch_dir):
    summary = conversation_summary(clean_messages(golden_messages(spark)), golden_orders(spark))
    path = f"{scratch_dir}/summary"
    files.write_csv(summary, path, files.SUMMARY_TIME_FORMAT)
    lines = sorted(r.line for r in files.read_csv_lines(spark, path, CONVERSATION_COLUMNS).collect())
    assert lines == [
        "59528038,LGT,2019-08-19 07:59:33,,1,0,agent,2019-08-19 07:59:33,0,2019-08-19 07:59:33,0,False",
        "59528555,LOS,2019-08-19 08:01:04,2019-08-19 08:00:04,1,2,customer,2019-08-19 08:00:04,60,2019-08-19 08:01:47,1,True",
    ]


def test_csv_quotes_only_fields_that_need_it(spark, scratch_dir):
    # Made-up device names exercising the quoting rule.
    values = ["plain", " padded  ", "a,b", 'say "hi"', "two\nlines", "", None]
    df = spark.createDataFrame(list(enumerate(values)), "n int, s string").coalesce(1)
    path = f"{scratch_dir}/quoting"
    files.write_csv(df, path, files.SUMMARY_TIME_FORMAT)
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{path}/part-*.csv"))
    expected = ["0,plain", "1, padded  ", '2,"a,b"', '3,"say ""hi"""', '4,"two\nlines"', "5,", "6,"]
    assert text == "n,s\n" + "".join(line + "\n" for line in expected)
    lines = [r.line for r in files.read_csv_lines(spark, path, ["n", "s"]).collect()]
    assert sorted(lines) == sorted(expected)


def test_long_csv_exports_are_split_into_files(spark, scratch_dir):
    path = f"{scratch_dir}/long"
    files.write_csv(spark.range(0, 1_000_001, 1, 1), path, files.SUMMARY_TIME_FORMAT)
    assert len(glob.glob(f"{path}/part-*.csv")) == 3
    assert files.read_csv_lines(spark, path, ["id"]).distinct().count() == 1_000_001


def test_full_refresh_twice_leaves_the_same_summary(spark, scratch_dir):
    zones = zones_for(scratch_dir)
    expected = multiset(conversation_summary(clean_messages(edge_messages(spark)), edge_orders(spark)).collect())
    for _ in range(2):
        out = pipeline.full_refresh_run(spark, edge_messages(spark), edge_orders(spark), zones)
        assert multiset(out.collect()) == expected


def test_raw_zone_keeps_nulls_and_raw_text(spark, scratch_dir):
    zones = zones_for(scratch_dir)
    raw = edge_messages(spark)
    for _ in range(2):
        out = pipeline.raw_zone_landing(spark, raw, edge_orders(spark), zones)
    assert multiset(out.collect()) == multiset(raw.collect())
    text = "".join(open(p).read() for p in glob.glob(f"{zones.folder('raw')}/messages/part-*"))
    assert '"priority":null' in text and '"messageSentTime":"oops"' in text


def test_raw_copies_of_the_lake_are_compressed(spark, small_dir):
    jobs.raw_zone_landing(spark, small_dir)
    folder = f"{jobs.default_zones(spark).folder('raw')}/messages"
    assert glob.glob(f"{folder}/part-*.json.gz") and not glob.glob(f"{folder}/part-*.json")
    raw = inputs.read_messages(spark, small_dir)
    assert multiset(files.read_json(spark, folder, raw.schema).collect()) == multiset(raw.collect())


def test_processed_exports_of_the_lake_are_compressed(spark, small_dir):
    lines = jobs.processed_csv_export(spark, small_dir)
    folder = f"{jobs.default_zones(spark).folder('processed')}"
    for name in ("messages", "orders"):
        assert glob.glob(f"{folder}/{name}/part-*.csv.gz") and not glob.glob(f"{folder}/{name}/part-*.csv")
    assert lines.count() == inputs.read_messages(spark, small_dir).count()


def test_summary_exports_of_the_lake_are_compressed(spark, small_dir):
    folder = f"{jobs.default_zones(spark).folder('transformed')}/conversations"
    for job in (jobs.full_refresh_run, jobs.summary_csv_export):
        rows = job(spark, small_dir).count()
        assert glob.glob(f"{folder}/part-*.csv.gz") and not glob.glob(f"{folder}/part-*.csv")
        assert files.read_csv_lines(spark, folder, CONVERSATION_COLUMNS).count() == rows


def test_summary_append_adds_rows_each_time(spark, scratch_dir):
    zones = zones_for(scratch_dir)
    create_zone_tables(spark, zones)
    rows = conversation_summary(clean_messages(edge_messages(spark)), edge_orders(spark))
    once = multiset(rows.collect())
    append_table(spark, rows, zones.summary_table)
    append_table(spark, rows.select(*reversed(rows.columns)), zones.summary_table)
    twice = multiset(spark.table(zones.summary_table).collect())
    assert twice == once + once
    replace_table(spark, rows, zones.summary_table)
    assert multiset(spark.table(zones.summary_table).collect()) == once
