"""Named jobs over a folder of input tables.

Each job takes a session and the folder holding ``chat_messages``,
``delivery_orders`` and ``message_landings`` (Parquet), runs one operator or
pipeline on the whole tables and returns the result as a DataFrame. Jobs that
write zones or keep stream progress do so under the session's lake root (see
``parley.session``).
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.operators import (
    activity,
    cleaning,
    conversations,
    graph,
    landings,
    models,
    operational,
    outcomes,
    paths,
    quality,
    routing,
    sketches,
    threads,
    timelines,
)
from parley.plans import merge, pipeline
from parley.streaming import idle, versions
from parley.streaming import landings as landing_stream
from parley.schemas import CONVERSATION_COLUMNS, CONVERSATIONS, MESSAGE_COLUMNS
from parley.session import ensure_utc, is_local, lake_root, run_dir
from parley.sources import files, inputs, jdbc
from parley.sources.tables import Zones, append_table, create_zone_tables, replace_table, run_sql_file, store_table


def default_zones(spark: SparkSession) -> Zones:
    """The session's zones: standard database names under its lake root, JSON copies and CSV exports compressed."""
    return Zones(root=lake_root(spark), archive_compression="gzip")


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_messages(inputs.read_messages(spark, folder))


# --- cleaning -------------------------------------------------------------


def repair_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw send time with its repaired UTC instant and frequency."""
    return cleaning.repair_report(inputs.read_messages(spark, folder))


def rejected_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose send time cannot be repaired, raw text kept."""
    return cleaning.rejected_timestamps(inputs.read_messages(spark, folder))


def timestamp_form_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Message counts per send-time form."""
    return cleaning.timestamp_form_profile(inputs.read_messages(spark, folder))


# --- threads and the summary ---------------------------------------------


def thread_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-thread span, first messages, counts, first writer and resolution."""
    return threads.thread_metrics(_cleaned(spark, folder))


def answered_thread_delays(spark: SparkSession, folder: str) -> DataFrame:
    """First response delay of every answered thread."""
    return threads.answered_thread_delays(_cleaned(spark, folder))


def order_priority_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Per known (order, city) with messages: did any message carry priority."""
    return threads.order_priority_stage(inputs.read_messages(spark, folder), inputs.read_orders(spark, folder))


def messages_with_city(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned messages joined to their order rows."""
    return threads.messages_with_city(_cleaned(spark, folder), inputs.read_orders(spark, folder))


def conversation_summary_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The thread-grain conversation summary, not stored."""
    return conversations.conversation_summary(_cleaned(spark, folder), inputs.read_orders(spark, folder))


def conversation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the thread-grain summary and append it to the transformed table.

    The rows are written once to a run folder, appended from there, and the
    returned DataFrame reads that run folder: the summary is computed once
    and the result is exactly this run's rows.
    """
    ensure_utc(spark)
    zones = default_zones(spark)
    create_zone_tables(spark, zones)
    out = run_dir(spark, "conversation_summary")
    conversation_summary_rows(spark, folder).write.parquet(out)
    rows = spark.read.parquet(out)
    append_table(spark, rows, zones.summary_table)
    return rows


def conversation_summary_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per order across agent reassignment."""
    return conversations.conversation_summary_per_order(
        _cleaned(spark, folder), inputs.read_orders(spark, folder)
    )


def _per_order(spark: SparkSession, folder: str) -> DataFrame:
    return conversations.conversation_summary_per_order(_cleaned(spark, folder), inputs.read_orders(spark, folder))


def _thread_delays(spark: SparkSession, folder: str) -> DataFrame:
    t = threads.thread_aggregates(_cleaned(spark, folder))
    return t.withColumn(
        "delay", F.when(F.col("first_agent_message").isNotNull(), threads.response_delay())
    )


# --- data quality ----------------------------------------------------------


def order_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids that are NULL or repeated in the orders feed."""
    return quality.order_key_violations(inputs.read_orders(spark, folder))


def city_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose feed rows name more than one city."""
    return quality.city_code_conflicts(inputs.read_orders(spark, folder))


def duplicate_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw message rows emitted more than once, with their copy count."""
    return quality.duplicate_message_report(inputs.read_messages(spark, folder))


def deduplicated_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw messages with exact repeats removed."""
    return quality.deduplicated_messages(inputs.read_messages(spark, folder))


def raw_data_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs and distinct values per raw message column."""
    return quality.raw_data_quality_profile(inputs.read_messages(spark, folder))


def orders_without_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of the feed that never had a message."""
    return quality.orders_without_messages(inputs.read_messages(spark, folder), inputs.read_orders(spark, folder))


def messages_unknown_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids used by messages but missing from the feed."""
    return quality.messages_unknown_orders(_cleaned(spark, folder), inputs.read_orders(spark, folder))


def third_party_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages from neither the customer nor the agent, per order and sender."""
    return quality.third_party_messages(_cleaned(spark, folder))


def device_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and share per normalized device type."""
    return quality.device_type_mix(inputs.read_messages(spark, folder))


def unanswered_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders where the customer wrote and no agent ever did."""
    return quality.unanswered_orders(_cleaned(spark, folder))


def resolved_without_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved threads in which the agent never wrote."""
    return quality.resolved_without_agent(inputs.read_messages(spark, folder))


# --- activity and service levels -------------------------------------------


def daily_conversation_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations started per day, answered, resolved and their messages."""
    return activity.daily_conversation_volume(_per_order(spark, folder))


def hourly_message_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per hour and sending side."""
    return activity.hourly_message_volume(_cleaned(spark, folder))


def agent_workload_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per agent and day: messages handled and sent, orders and customers."""
    return activity.agent_workload_daily(_cleaned(spark, folder))


def agent_daily_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per agent and day: threads, answered, resolved, median first response."""
    return activity.agent_daily_scorecard(_thread_delays(spark, folder))


def city_weekly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations and resolutions per city and week with subtotals and total."""
    return activity.city_weekly_rollup(_per_order(spark, folder), inputs.read_orders(spark, folder))


def first_response_percentiles_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Exact delay percentiles and mean per city over answered threads."""
    return activity.first_response_percentiles_by_city(
        threads.answered_thread_delays(_cleaned(spark, folder)), inputs.read_orders(spark, folder)
    )


def reassignment_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Share of orders per day handled by more than one agent."""
    return activity.reassignment_rate_daily(_cleaned(spark, folder))


def resolution_by_response_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Resolution rate per first-response speed bucket."""
    return activity.resolution_by_response_speed(_per_order(spark, folder))


def agent_resolution_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per agent: threads, answered, resolved and resolution rate."""
    return activity.agent_resolution_rate(threads.thread_aggregates(_cleaned(spark, folder)))


def priority_response_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Priority versus other orders: counts, answer share, median and mean delay."""
    return activity.priority_response_comparison(_per_order(spark, folder))


def conversation_duration_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations and messages per duration bucket."""
    return activity.conversation_duration_buckets(_per_order(spark, folder))


def top_agents_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the ten agents who sent the most messages, ties kept."""
    return activity.top_agents_by_volume(activity.agent_workload_daily(_cleaned(spark, folder)))


def slowest_first_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 slowest answered threads, ties at the cut kept."""
    return activity.slowest_first_responses(threads.answered_thread_delays(_cleaned(spark, folder)))


def customer_contact_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: orders, messages written, first and last contact."""
    return activity.customer_contact_frequency(_cleaned(spark, folder))


def sla_breach_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders answered too late or not at all."""
    return activity.sla_breach_orders(_per_order(spark, folder))


# --- timelines --------------------------------------------------------------


def conversation_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's messages as one ordered list."""
    return timelines.conversation_transcripts(_cleaned(spark, folder))


def message_reply_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: answered share, mean and longest wait for an agent reply."""
    return timelines.message_reply_gaps(_cleaned(spark, folder))


def agent_handoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Reassignment chain of each order."""
    return timelines.agent_handoffs(_cleaned(spark, folder))


def conversation_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of each order's chat split by long silences."""
    return timelines.conversation_sessions(_cleaned(spark, folder))


def concurrent_conversations_per_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Peak open threads per agent and day."""
    return timelines.concurrent_conversations_per_agent(threads.thread_aggregates(_cleaned(spark, folder)))


def open_backlog_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Open and waiting conversations at every hour boundary."""
    return timelines.open_backlog_hourly(_per_order(spark, folder))


def priority_escalations(spark: SparkSession, folder: str) -> DataFrame:
    """Orders flagged priority, with time from start to the flag."""
    return timelines.priority_escalations(_cleaned(spark, folder))


def repeat_contacts_within_7_days(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations opened within a week of the customer's previous one."""
    return timelines.repeat_contacts_within_7_days(_cleaned(spark, folder))


def message_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Hours whose volume departs from the same hour on the previous week."""
    return timelines.message_volume_anomalies(_cleaned(spark, folder))


# --- sketches, graph and models --------------------------------------------


def approx_distinct_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers per day."""
    return sketches.approx_distinct_customers_daily(_cleaned(spark, folder))


def approx_first_response_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate delay quantiles over all answered threads."""
    return sketches.approx_first_response_quantiles(threads.answered_thread_delays(_cleaned(spark, folder)))


def heavy_hitter_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Agents sending at least 1% of all messages."""
    return sketches.heavy_hitter_agents(inputs.read_messages(spark, folder))


def conversation_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable 1% sample of orders with their message counts."""
    return sketches.conversation_audit_sample(inputs.read_messages(spark, folder))


def interaction_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of customers and agents who chatted."""
    return graph.interaction_components(inputs.read_messages(spark, folder))


def resolution_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Resolution probability of held-out orders."""
    return models.resolution_prediction(_per_order(spark, folder))


def first_response_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next week's daily median first response delay per city."""
    return models.first_response_forecast(_per_order(spark, folder))


# --- landings ---------------------------------------------------------------


def landed_json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Valid landed records as typed message rows."""
    return landings.landed_json_scan(inputs.read_landings(spark, folder))


def landing_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid landed records with the reason, also kept in a quarantine table of their own."""
    zones = default_zones(spark)
    found = landings.landing_quarantine(inputs.read_landings(spark, folder))
    return store_table(spark, found, zones, "processed", "invalid_landings")


def landing_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: records, invalid records and send-time range."""
    return landings.landing_file_stats(inputs.read_landings(spark, folder))


def late_landing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records that arrived over an hour late, or before their send time."""
    return landings.late_landing_report(inputs.read_landings(spark, folder))


# --- zones, exports and publishing -------------------------------------------

JDBC_URL_CONF = "parley.jdbc.url"
SUMMARY_SQL_FILE = str(Path(__file__).parent / "plans" / "conversation_summary.sql")


def extract_and_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Land raw copies, clean, store the processed zone as tables and CSV; returns processed messages."""
    return pipeline.extract_and_clean(
        spark, inputs.read_messages(spark, folder), inputs.read_orders(spark, folder), default_zones(spark)
    )


def raw_zone_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Archive both inputs into the raw zone as JSON and tables; returns the raw messages table."""
    return pipeline.raw_zone_landing(
        spark, inputs.read_messages(spark, folder), inputs.read_orders(spark, folder), default_zones(spark)
    )


def processed_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the processed zone as CSV; returns the processed messages CSV data lines."""
    zones = default_zones(spark)
    extract_and_clean(spark, folder)
    return files.read_csv_lines(spark, f"{zones.folder('processed')}/messages", MESSAGE_COLUMNS)


def summary_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the summary CSV export; returns its data lines."""
    zones = default_zones(spark)
    path = f"{zones.folder('transformed')}/conversations"
    files.write_csv(conversation_summary_rows(spark, folder), path, files.SUMMARY_TIME_FORMAT, compression=zones.archive_compression)
    return files.read_csv_lines(spark, path, CONVERSATION_COLUMNS)


def summary_table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the summary twice to an emptied table of its own; returns the table."""
    ensure_utc(spark)
    zones = Zones(root=lake_root(spark), prefix="append_")
    create_zone_tables(spark, zones)
    replace_table(spark, spark.createDataFrame([], CONVERSATIONS), zones.summary_table)
    out = run_dir(spark, "summary_table_append")
    conversation_summary_rows(spark, folder).write.parquet(out)
    for _ in range(2):
        append_table(spark, spark.read.parquet(out), zones.summary_table)
    return spark.table(zones.summary_table)


def jdbc_zone_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the summary to the database at ``parley.jdbc.url`` and read it back in ranges.

    Without that setting a local session uses an in-process Derby database.
    """
    ensure_utc(spark)
    url = spark.conf.get(JDBC_URL_CONF, None)
    if not url:
        if not is_local(spark):
            raise RuntimeError(f"set {JDBC_URL_CONF} to the database to publish to")
        url = "jdbc:derby:memory:parley_zones;create=true"
    out = run_dir(spark, "jdbc_zone_publish")
    conversation_summary_rows(spark, folder).write.parquet(out)
    return jdbc.publish_and_read(spark.read.parquet(out), url, "TRANSFORMED_CONVERSATIONS", "order_id")


def sql_file_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Fill the processed zone, run the summary SQL file against it; returns the transformed table."""
    zones = default_zones(spark)
    extract_and_clean(spark, folder)
    run_sql_file(spark, SUMMARY_SQL_FILE, zones)
    return spark.table(zones.summary_table)


def full_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """Create zones, extract and clean, load raw tables, replace and export the summary."""
    return pipeline.full_refresh_run(
        spark, inputs.read_messages(spark, folder), inputs.read_orders(spark, folder), default_zones(spark)
    )


# --- landing feed: merge and streams ------------------------------------------


def _landing_source(folder: str) -> str:
    return f"{folder.rstrip('/')}/{inputs.LANDINGS}.parquet"


def landed_messages_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge valid landed messages into the processed table, twice; returns the table."""
    zones = default_zones(spark)
    extract_and_clean(spark, folder)
    for _ in range(2):
        merge.merge_landed_messages(spark, inputs.read_landings(spark, folder), zones)
    return spark.table(zones.processed_messages)


def streaming_landing_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landings into valid and quarantine outputs; returns the quarantine."""
    root = run_dir(spark, "streaming_landing_validation")
    return landing_stream.streaming_landing_validation(
        spark, _landing_source(folder), f"{root}/valid", f"{root}/quarantine", f"{root}/checkpoint"
    )


def streaming_hourly_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landings into a running count of messages per send hour."""
    root = run_dir(spark, "streaming_hourly_message_counts")
    return landing_stream.streaming_hourly_message_counts(
        spark, _landing_source(folder), f"{root}/hourly", f"{root}/checkpoint"
    )


def streaming_sla_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landings into an alert table of orders waiting too long for an agent."""
    root = run_dir(spark, "streaming_sla_alerts")
    return landing_stream.streaming_sla_alerts(
        spark, _landing_source(folder), root
    )


def incremental_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Fold streamed landings into the thread-grain summary over the bulk history."""
    return landing_stream.incremental_summary(
        spark,
        _cleaned(spark, folder),
        inputs.read_orders(spark, folder),
        _landing_source(folder),
        run_dir(spark, "incremental_summary"),
    )


def summary_upsert_by_order(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed landings into the per-order summary table over the bulk history."""
    return landing_stream.summary_upsert_by_order(
        spark,
        _cleaned(spark, folder),
        inputs.read_orders(spark, folder),
        _landing_source(folder),
        run_dir(spark, "summary_upsert_by_order"),
    )


def streaming_idle_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for unresolved conversations that have gone silent after a landed message."""
    return idle.streaming_idle_conversations(
        spark, _cleaned(spark, folder), _landing_source(folder), run_dir(spark, "streaming_idle_conversations")
    )


def summary_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the per-order summary as one whole version per day of landings; returns the version log."""
    return versions.summary_versions(
        spark, _cleaned(spark, folder), inputs.read_orders(spark, folder), _landing_source(folder), run_dir(spark, "summary_versions")
    )


# --- operations -----------------------------------------------------------------


def _with_landed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Cleaned messages of the bulk export, and those of the valid landed records."""
    return _cleaned(spark, folder), landings.cleaned_landed_messages(inputs.read_landings(spark, folder)).select(*MESSAGE_COLUMNS)


def json_array_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write both exports as JSON array files and load them under their declared types; returns the messages."""
    out = run_dir(spark, "json_array_scan")
    for name, rows in (("messages", inputs.read_messages(spark, folder)), ("orders", inputs.read_orders(spark, folder))):
        files.write_json_arrays(rows, f"{out}/exports/{name}", compression="gzip")
        files.read_json(spark, f"{out}/exports/{name}", rows.schema).write.parquet(f"{out}/loaded/{name}")
    return spark.read.parquet(f"{out}/loaded/messages")


def orders_lookup_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the orders lookup and the quarantine of rows that can't be in it; returns the lookup."""
    orders, zones = inputs.read_orders(spark, folder), default_zones(spark)
    lookup = store_table(spark, operational.orders_lookup(orders), zones, "processed", "orders_lookup")
    store_table(spark, operational.orders_lookup_rejects(orders, lookup), zones, "processed", "orders_lookup_rejects")
    return lookup


def summary_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations that landed messages add or change, and in which columns."""
    history, landed = _with_landed(spark, folder)
    return operational.summary_change_feed(history, landed, inputs.read_orders(spark, folder))


def message_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Messages expected in each hour of the coming week."""
    return operational.message_volume_forecast(_cleaned(spark, folder))


def agent_first_reply_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Median first agent reply per weekday and hour."""
    return operational.agent_first_reply_by_hour(threads.thread_aggregates(_cleaned(spark, folder)))


def city_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Open conversations per city at the end of each day."""
    return operational.city_backlog_daily(_per_order(spark, folder), inputs.read_orders(spark, folder))


def landing_duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads that landed more than once."""
    return operational.landing_duplicate_records(inputs.read_landings(spark, folder))


def reopened_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations in which the customer wrote again after they were resolved."""
    history, landed = _with_landed(spark, folder)
    return operational.reopened_conversations(history.unionByName(landed))


# --- outcomes -------------------------------------------------------------------


def _lookup(spark: SparkSession, folder: str) -> DataFrame:
    return operational.orders_lookup(inputs.read_orders(spark, folder))


def resolution_survival_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """The share of conversations still unresolved after as many seconds, per city."""
    return outcomes.resolution_survival_by_city(_cleaned(spark, folder), _lookup(spark, folder))


def agent_handoff_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds that similar conversations take longer per hand-over."""
    return outcomes.agent_handoff_cost(_cleaned(spark, folder), _lookup(spark, folder))


def response_time_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """The lasting levels of each city's first response delay."""
    return outcomes.response_time_change_points(_per_order(spark, folder), _lookup(spark, folder))


def staffing_need_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The fewest agents that answer each hour's chats in time."""
    return outcomes.staffing_need_hourly(timelines.conversation_sessions(_cleaned(spark, folder)))


def conversation_path_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Courses that many conversations share, and how often they end resolved."""
    return paths.conversation_path_patterns(_cleaned(spark, folder))


def agent_escalation_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Agents by how much conversations end up with them through chains of hand-overs."""
    return routing.agent_escalation_rank(timelines.agent_handoffs(_cleaned(spark, folder)))
