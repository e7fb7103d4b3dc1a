"""Runnable jobs: each takes a session and a data directory and returns a DataFrame.

The data directory holds the landed inputs (``requests``, ``stream_records``,
``client_actions``) and the loaded tables (``tracked_events``,
``identifies``, ``catalog_columns``) as Parquet. Jobs that write (loads,
streams, compaction) keep their tables in a warehouse of their own under
the session's warehouse directory, named after the job and the input
folder, so re-running a job replaces its own output instead of adding to it.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import web
from ..functions.timestamps import seconds_between, utc_day, utc_minute, with_iso_timestamp
from ..operators import analytics, automation, capture, identity, ingest, load, members, segments
from ..session import checkpoint_dir
from ..sources.tables import read_stream, read_table
from ..streaming import client_calls
from ..streaming import jobs as streaming
from . import loading, upkeep, warehouse
from .versions import publish
from .warehouse import Warehouse

DEFAULT_SHARDS = 4
DEFAULT_SCAN_START = "2026-11-10T00:00:00Z"
DEFAULT_SCAN_END = "2026-11-12T06:00:00Z"


def job_warehouse(spark: SparkSession, data_dir: str, job: str) -> Warehouse:
    """The warehouse a job writes to, named after the job and its input folder."""
    slug = re.sub(r"[^A-Za-z0-9]+", "_", posixpath.basename(posixpath.normpath(data_dir)))
    folder = hashlib.md5(posixpath.normpath(data_dir).encode()).hexdigest()[:10]
    return Warehouse.under_session(spark, f"beaconflow_{job}_{slug}_{folder}")


def new_warehouse(spark: SparkSession, data_dir: str, job: str) -> Warehouse:
    """A warehouse for one run alone, for jobs that start from the loaded tables of the input folder."""
    return job_warehouse(spark, data_dir, f"{job}_{uuid.uuid4().hex[:12]}")


def _requests(spark, data_dir):
    return read_table(spark, data_dir, "requests")


def _records(spark, data_dir):
    return read_table(spark, data_dir, "stream_records")


def _actions(spark, data_dir):
    return read_table(spark, data_dir, "client_actions")


def _events(spark, data_dir):
    return read_table(spark, data_dir, "tracked_events")


def _catalog(spark, data_dir):
    return read_table(spark, data_dir, "catalog_columns")


# ---------------------------------------------------------------- API rules

def _parsed_requests(spark, data_dir) -> DataFrame:
    return ingest.parse_body(ingest.distinct_requests(_requests(spark, data_dir)))


def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and message the collection API answers to each landed call."""
    out = ingest.classify_requests(_parsed_requests(spark, data_dir))
    return out.select("request_id", "outcome", "status", "message")


def parse_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each call body is one JSON object, and its flat string map."""
    return _parsed_requests(spark, data_dir).select("request_id", "is_object", "payload")


def _accepted(spark, data_dir) -> DataFrame:
    classified = ingest.classify_requests(_parsed_requests(spark, data_dir))
    return ingest.enrich_payload(classified.where(F.col("outcome").isin("event", "identify")))


def enrich_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted payloads stamped with server time and caller IP."""
    return _accepted(spark, data_dir).select("request_id", "server_event_time", "ip_address", "payload")


def build_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed envelopes and stream partition keys of accepted calls."""
    return ingest.build_envelopes(_accepted(spark, data_dir)).select(
        "request_id", "type", "partition_key", "envelope_data")


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client clock text of each parsed body read as a UTC instant (NULL when invalid)."""
    parsed = _parsed_requests(spark, data_dir).where(
        F.col("is_object") & ingest.is_string_value("client_event_time"))
    raw = parsed.select("request_id", ingest.payload_value("client_event_time").alias("raw"))
    return with_iso_timestamp(raw, F.col("raw"), "parsed").withColumn("valid", F.col("parsed").isNotNull())


def _load_outcomes(spark, data_dir) -> DataFrame:
    return ingest.enrich_payload(ingest.load_outcomes(_parsed_requests(spark, data_dir)))


def discover_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payload key of loadable track calls, with counts and first sight."""
    events = _load_outcomes(spark, data_dir).where(F.col("outcome") == "event")
    return load.discover_keys(events)


def _events_catalog_columns(catalog: DataFrame) -> list[str]:
    return [r[0] for r in catalog.where(F.col("table_name") == "events").select("column_name").distinct().collect()]


def new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property columns the events table lacks for the keys seen in loadable track calls."""
    keys = discover_keys(spark, data_dir)
    return load.new_columns(keys, _events_catalog_columns(_catalog(spark, data_dir)))


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widen a warehouse events table for the new property keys; report its columns."""
    catalog = _catalog(spark, data_dir)
    wh = job_warehouse(spark, data_dir, "evolve_schema")
    warehouse.ensure_tables(spark, wh, catalog)
    names = sorted(r[0] for r in new_columns(spark, data_dir).select("column_name").collect())
    warehouse.evolve_schema(spark, wh, names)
    existing = catalog.where(F.col("table_name") == "events").select(
        "column_name", F.col("field_id").cast("int").alias("position"),
        F.col("column_type").alias("data_type"), F.lit(False).alias("added"))
    base = existing.agg(F.max("position")).first()[0] or 0
    added = spark.createDataFrame(
        [(n, base + i, "string", True) for i, n in enumerate(names, start=1)],
        "column_name string, position int, data_type string, added boolean")
    return existing.unionByName(added)


def load_requests(spark: SparkSession, data_dir: str, batch_id: int = 0) -> DataFrame:
    """Batch load of landed calls into events, identifies and rejects."""
    wh = job_warehouse(spark, data_dir, "load_requests")
    return loading.load_requests(_requests(spark, data_dir), wh, batch_id, _catalog(spark, data_dir))


def quarantine_rejects(spark: SparkSession, data_dir: str, batch_id: int = 0) -> DataFrame:
    """Calls set aside by the load, read back from the day-partitioned rejects table."""
    wh = job_warehouse(spark, data_dir, "quarantine_rejects")
    loading.load_requests(_requests(spark, data_dir), wh, batch_id, _catalog(spark, data_dir))
    rejects = spark.table(wh.table("rejects")).where(F.col("request_id").isNotNull())
    return rejects.select("request_id", "reason", "raw", "day")


def stream_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming load of landed calls; returns every call's outcome once the stream is drained."""
    wh = job_warehouse(spark, data_dir, "stream_requests")
    checkpoint = streaming.stream_checkpoint(spark, wh.database)
    streaming.stream_requests(read_stream(spark, data_dir, "requests"), wh, checkpoint, _catalog(spark, data_dir))
    return streaming.read_output(
        spark, posixpath.join(wh.root, "request_outcomes"),
        "request_id bigint, outcome string, status int, target string, event_time timestamp, day date")


def _published(spark, data_dir, shards: int) -> DataFrame:
    accepted = _load_outcomes(spark, data_dir).where(F.col("outcome").isin("event", "identify", "bad_timestamp"))
    envelopes = ingest.build_envelopes(accepted)
    return envelopes.withColumn("shard", web.md5_shard(F.col("partition_key"), shards))


def publish_envelopes(spark: SparkSession, data_dir: str, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """Envelopes of accepted calls, written as JSON text to a log folder split by shard."""
    wh = job_warehouse(spark, data_dir, "publish_envelopes")
    checkpoint_dir(spark)
    published = _published(spark, data_dir, shards)
    staged = published.select(
        "request_id", "type", "partition_key", "shard", F.col("envelope_data").alias("data"),
        ingest.envelope_json(published).alias("envelope"),
    ).checkpoint(eager=True)
    loading.write_envelope_log(staged, posixpath.join(wh.root, "envelope_log", f"run-{uuid.uuid4().hex}"))
    return staged.select("request_id", "type", "partition_key", "shard", "data")


def load_published_log(spark: SparkSession, data_dir: str, batch_id: int = 0, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """Publish accepted calls to a log, then load the tables from that log alone."""
    wh = job_warehouse(spark, data_dir, "load_published_log")
    published = _published(spark, data_dir, shards)
    log_dir = posixpath.join(wh.root, "envelope_log", f"run-{uuid.uuid4().hex}")
    loading.write_envelope_log(published.select("shard", ingest.envelope_json(published).alias("envelope")), log_dir)
    return loading.load_published_log(spark, log_dir, wh, batch_id, _catalog(spark, data_dir))


def shard_assignment(spark: SparkSession, data_dir: str, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """Shard of every partition key of accepted calls, with its call count."""
    return _published(spark, data_dir, shards).groupBy("partition_key", "shard").agg(
        F.count(F.lit(1)).alias("calls"))


def build_access_log(spark: SparkSession, data_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Seven-day audit log of calls before ``as_of`` (default: just after the latest call)."""
    classified = ingest.classify_requests(_parsed_requests(spark, data_dir))
    if as_of is None:
        latest = _requests(spark, data_dir).agg(F.max("received_at")).first()[0]
        cutoff = F.timestamp_micros(F.unix_micros(F.lit(latest)) + F.lit(1))
    else:
        cutoff = F.lit(as_of).cast("timestamp")
    return ingest.access_log(classified, cutoff, days)


def duplicate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls landed more than once, and whether their copies are identical."""
    requests = _requests(spark, data_dir)
    variants = requests.groupBy(*requests.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        variants.groupBy("request_id")
        .agg(F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("copies") > 1)
        .select("request_id", "copies", (F.col("variants") == 1).alias("identical"))
    )


def reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per day and outcome, with each outcome's share of the day."""
    outcomes = ingest.load_outcomes(_parsed_requests(spark, data_dir))
    counts = outcomes.groupBy(utc_day("received_at").alias("day"), "outcome").agg(
        F.count(F.lit(1)).alias("requests"))
    day = Window.partitionBy("day")
    return counts.withColumn("share", F.col("requests") / F.sum("requests").over(day))


def requests_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call volume per source IP and its busiest minute."""
    classified = ingest.classify_requests(_parsed_requests(spark, data_dir))
    per_minute = classified.groupBy("source_ip", utc_minute("received_at").alias("minute")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("outcome").isin("event", "identify")).alias("ok"),
    )
    peak = F.min(F.struct((-F.col("n")).alias("neg"), F.col("minute")))
    return per_minute.groupBy("source_ip").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.sum("ok").cast("bigint").alias("accepted"),
        peak["minute"].alias("peak_minute"),
        (-peak["neg"]).cast("bigint").alias("peak_requests"),
    )


def stream_live_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute counts of loaded events, maintained by a streaming aggregation."""
    wh = job_warehouse(spark, data_dir, "stream_live_counts")
    output = posixpath.join(wh.root, "live_counts")
    streaming.stream_live_counts(read_stream(spark, data_dir, "requests"), output,
                                 streaming.stream_checkpoint(spark, wh.database))
    return streaming.latest_live_counts(spark, output)


# ---------------------------------------------------------------- loader rules

def _decoded(spark, data_dir) -> DataFrame:
    return load.decode_records(load.distinct_records(_records(spark, data_dir)))


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream records decoded into typed envelopes, or the reason they cannot be."""
    d = _decoded(spark, data_dir)
    return d.select("shard_id", "sequence_number", "error", "type",
                    F.when(F.col("error").isNull(), F.col("data")).alias("data"))


def split_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target table of every decodable envelope."""
    return load.split_by_type(_decoded(spark, data_dir)).select("shard_id", "sequence_number", "target")


def _timed(spark, data_dir) -> DataFrame:
    routed = load.split_by_type(_decoded(spark, data_dir)).where(F.col("target") != "none")
    return load.derive_event_time(routed)


def derive_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both clocks of each routed envelope, with event time set to the server clock."""
    return _timed(spark, data_dir).select(
        "shard_id", "sequence_number", "event_time", "server_event_time", "client_event_time", "valid")


def conform_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadable event envelopes spread over base columns and a property map."""
    rows = _timed(spark, data_dir).where((F.col("target") == "events") & F.col("valid"))
    return load.conform_events(rows, keep=("shard_id", "sequence_number"))


def conform_identifies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadable identify envelopes projected on the identifies columns."""
    rows = _timed(spark, data_dir).where((F.col("target") == "identifies") & F.col("valid"))
    return load.conform_identifies(rows, keep=("shard_id", "sequence_number"))


def load_stream_records(spark: SparkSession, data_dir: str, batch_id: int = 0) -> DataFrame:
    """Batch loader of stream records into the warehouse tables."""
    wh = job_warehouse(spark, data_dir, "load_stream_records")
    return loading.load_stream_records(_records(spark, data_dir), wh, batch_id, _catalog(spark, data_dir))


def stream_load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming loader of stream records; outcomes once the stream is drained."""
    wh = job_warehouse(spark, data_dir, "stream_load_records")
    checkpoint = streaming.stream_checkpoint(spark, wh.database)
    streaming.stream_load_records(read_stream(spark, data_dir, "stream_records"), wh, checkpoint,
                                  _catalog(spark, data_dir))
    return streaming.read_output(
        spark, posixpath.join(wh.root, "record_outcomes"),
        "shard_id string, sequence_number bigint, outcome string, target string, event_time timestamp, day date")


def replay_batch(spark: SparkSession, data_dir: str, batch_id: int = 7, start=None, end=None) -> DataFrame:
    """Reload the records of one arrival interval as one batch, replacing its earlier rows.

    Default interval: the first UTC day of arrivals.
    """
    records = _records(spark, data_dir)
    if start is None or end is None:
        first = records.agg(F.min("approximate_arrival")).first()[0]
        day = records.sparkSession.createDataFrame([(first,)], "t timestamp").select(utc_day("t")).first()[0]
        start = start or f"{day.isoformat()}T00:00:00Z"
        end = end or f"{(day + timedelta(days=1)).isoformat()}T00:00:00Z"
    wh = job_warehouse(spark, data_dir, "replay_batch")
    return loading.replay_batch(records, wh, batch_id, start, end, _catalog(spark, data_dir))


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the analytics database and tables if absent; list their columns."""
    wh = job_warehouse(spark, data_dir, "ensure_tables")
    warehouse.ensure_tables(spark, wh, _catalog(spark, data_dir))
    return warehouse.describe_tables(spark, wh)


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, identifies and unknown records per arrival minute."""
    return load.batch_counts(_records(spark, data_dir))


def shard_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, keys and busiest key per stream shard."""
    records = load.distinct_records(_records(spark, data_dir))
    per_key = records.groupBy("shard_id", "partition_key").agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.struct((-F.col("n")).alias("neg"), F.col("partition_key")))
    shards = per_key.groupBy("shard_id").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("keys"),
        top.alias("_top"),
    )
    everything = Window.partitionBy(F.lit(0))
    return shards.select(
        "shard_id", "records", "keys",
        F.col("_top.partition_key").alias("top_key"),
        ((-F.col("_top.neg")) / F.col("records")).alias("top_key_share"),
        (F.col("records") / F.sum("records").over(everything)).alias("share"),
    )


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay between the API's stamp and arrival on the stream, per shard and day."""
    routed = load.split_by_type(_decoded(spark, data_dir)).where(F.col("target") != "none")
    timed = load.derive_event_time(routed).where(F.col("server_event_time").isNotNull())
    lag = seconds_between("approximate_arrival", "server_event_time")
    return timed.withColumn("lag", lag).groupBy("shard_id", utc_day("approximate_arrival").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("lag").alias("mean_lag"),
        F.max("lag").alias("max_lag"),
        F.count_if(F.col("lag") > 60).alias("late"),
    )


def stream_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream records passed on exactly once; read back from the de-duplicated output."""
    wh = job_warehouse(spark, data_dir, "stream_dedup_records")
    output = posixpath.join(wh.root, "records")
    streaming.stream_dedup_records(read_stream(spark, data_dir, "stream_records"), output,
                                   streaming.stream_checkpoint(spark, wh.database))
    return streaming.read_output(
        spark, output,
        "shard_id string, sequence_number bigint, partition_key string, approximate_arrival timestamp, data string")


# ---------------------------------------------------------------- tracker script

def _distinct_actions(spark, data_dir):
    return capture.distinct_actions(_actions(spark, data_dir))


def check_reserved_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.check_reserved_keys(_distinct_actions(spark, data_dir))


def stringify_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.stringify_properties(_distinct_actions(spark, data_dir))


def page_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.page_context(_distinct_actions(spark, data_dir))


def extract_cookie(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.extract_cookies(_distinct_actions(spark, data_dir))


def generate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.generate_ids(_actions(spark, data_dir))


def assign_client_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.assign_client_ids(_distinct_actions(spark, data_dir))


def assign_active_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.assign_active_user(_distinct_actions(spark, data_dir))


def capture_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.capture_pageviews(_distinct_actions(spark, data_dir))


def capture_form_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.capture_form_events(_distinct_actions(spark, data_dir))


def capture_client_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.capture_client_actions(_actions(spark, data_dir)).select(
        "client_id", "seq", "route", "rejected", "payload")


def build_track_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.build_track_payloads(capture.capture_client_actions(_actions(spark, data_dir)))


def build_identify_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.build_identify_payloads(capture.capture_client_actions(_actions(spark, data_dir)))


def actions_to_tables(spark: SparkSession, data_dir: str, batch_id: int = 0) -> DataFrame:
    """Browser actions through the posted calls and the API rules into the warehouse."""
    checkpoint_dir(spark)
    wh = job_warehouse(spark, data_dir, "actions_to_tables")
    warehouse.ensure_tables(spark, wh, _catalog(spark, data_dir))
    calls = capture.posted_calls(capture.capture_client_actions(_actions(spark, data_dir)))
    judged = ingest.enrich_payload(ingest.load_outcomes(calls)).withColumn("request_id", F.lit(None).cast("bigint"))
    staged = judged.checkpoint(eager=True)
    loading.write_request_batch(staged, wh, batch_id)
    loaded = F.col("outcome").isin("event", "identify")
    return staged.select(
        "client_id", "seq", "outcome", "target",
        F.when(F.col("outcome") == "event", ingest.payload_value("event_type")).alias("event_type"),
        F.when(F.col("route") == "/track", ingest.payload_value("user_id"))
        .otherwise(ingest.payload_value("prev_user_id")).alias("user_id"),
        F.when(loaded, F.col("event_time")).alias("event_time"),
    )


def stream_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ids of every browser session, kept in streaming state."""
    wh = job_warehouse(spark, data_dir, "stream_active_users")
    output = posixpath.join(wh.root, "active_user_updates")
    streaming.stream_active_users(read_stream(spark, data_dir, "client_actions"), output,
                                  streaming.stream_checkpoint(spark, wh.database))
    return streaming.latest_active_users(spark, output)


def stream_client_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls the tracker script posts, from actions that stream in and may come out of order."""
    wh = job_warehouse(spark, data_dir, "stream_client_calls")
    output = posixpath.join(wh.root, "client_calls")
    client_calls.stream_client_calls(read_stream(spark, data_dir, "client_actions"), output,
                                     streaming.stream_checkpoint(spark, wh.database))
    return client_calls.latest_client_calls(spark, output)


# ---------------------------------------------------------------- reports on loaded events

def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_event_counts(_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.session_summary(_events(spark, data_dir))


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.funnel_conversion(_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.retention_cohorts(_events(spark, data_dir))


def property_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.property_breakdown(_events(spark, data_dir))


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_pages(_events(spark, data_dir))


def referrer_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.referrer_breakdown(_events(spark, data_dir))


def browser_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.browser_breakdown(_events(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.page_transitions(_events(spark, data_dir))


def time_to_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.time_to_convert(_events(spark, data_dir))


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.new_vs_returning(_events(spark, data_dir))


def user_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.user_first_last_seen(_events(spark, data_dir))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hourly_traffic(_events(spark, data_dir))


def client_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.client_clock_skew(_events(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.late_arrivals(_events(spark, data_dir))


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.duplicate_events(_events(spark, data_dir))


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.revenue_by_day(_events(spark, data_dir))


def sessions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sessions_per_user(_events(spark, data_dir))


def bounce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.bounce_rate(_events(spark, data_dir))


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.active_users_rolling(_events(spark, data_dir))


def event_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.event_volume_anomalies(_events(spark, data_dir))


def form_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.form_engagement(_events(spark, data_dir))


def first_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.first_touch_attribution(_events(spark, data_dir))


def top_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_search_terms(_events(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cart_abandonment(_events(spark, data_dir))


def approx_distinct_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_users_daily(_events(spark, data_dir))


def approx_top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_top_paths(_events(spark, data_dir))


def approx_clock_skew_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_clock_skew_quantiles(_events(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Behaviour segments of users by k-means on frequency, depth and purchases."""
    return segments.user_segments(_events(spark, data_dir), k=k)


def bot_traffic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-session likelihood of automated traffic."""
    return segments.bot_traffic_scores(_events(spark, data_dir), _requests(spark, data_dir))


def automated_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that a session of the second site is run by a script, learned from reviewed sessions."""
    return automation.automated_sessions(
        read_table(spark, data_dir, "site_events"), read_table(spark, data_dir, "session_reviews"))


def order_likelihood(spark: SparkSession, data_dir: str, cutoff: datetime | None = None) -> DataFrame:
    """Chance that each member orders in the ten days from ``cutoff``, by their history before it."""
    return members.order_likelihood(read_table(spark, data_dir, "member_events"), cutoff)


def products_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that members put in the cart together, for recommendations."""
    return members.products_together(read_table(spark, data_dir, "member_events"))


def session_gap_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of a site whose browsers never rotate the session cookie."""
    return analytics.session_gap_split(read_table(spark, data_dir, "site_events"))


def stitched_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase funnel by person, over all ids that a person used."""
    return identity.stitched_funnel(_events(spark, data_dir), identity_stitching(spark, data_dir))


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.identity_stitching(read_table(spark, data_dir, "identifies"))


def stitched_users(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = identity.identity_stitching(read_table(spark, data_dir, "identifies"))
    return identity.stitched_users(_events(spark, data_dir), ids)


def events_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.events_view(_events(spark, data_dir))


def scan_time_range(spark: SparkSession, data_dir: str, start: str = DEFAULT_SCAN_START,
                    end: str = DEFAULT_SCAN_END) -> DataFrame:
    return warehouse.scan_time_range(_events(spark, data_dir), start, end)


def cluster_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the events by UTC day, time-ordered within files; per-day summary of the result."""
    wh = job_warehouse(spark, data_dir, "cluster_by_day")
    out = posixpath.join(wh.root, "events_by_day", f"run-{uuid.uuid4().hex}")
    events = _events(spark, data_dir).withColumn("day", utc_day("event_time"))
    warehouse.cluster_by_day(events).write.partitionBy("day").parquet(out)
    written = spark.read.parquet(out)
    return written.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )



# ---------------------------------------------------------------- upkeep of the loaded tables

def compact_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the loaded events into a warehouse table and rewrite its closed days into few files."""
    wh = new_warehouse(spark, data_dir, "compact_days")
    warehouse.take_over_events(_events(spark, data_dir), wh)
    return warehouse.compact_days(spark, wh)


def _published_tables(spark, data_dir, job: str) -> Warehouse:
    wh = new_warehouse(spark, data_dir, job)
    publish(_events(spark, data_dir), wh, "events")
    publish(read_table(spark, data_dir, "identifies"), wh, "identifies")
    return wh


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the extra rows that retried loads left; what stayed and went for each day and batch."""
    return upkeep.dedupe_events(spark, _published_tables(spark, data_dir, "dedupe_events"))


def erase_persons(spark: SparkSession, data_dir: str, ids: list[str] | None = None) -> DataFrame:
    """Erase persons under all their ids, by default those identified on the last day."""
    wanted = None if ids is None else spark.createDataFrame([(i,) for i in ids], "user_id string")
    return upkeep.erase_persons(spark, _published_tables(spark, data_dir, "erase_persons"), wanted)


def type_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the events with typed custom properties; the type and the misfits of each."""
    wh = new_warehouse(spark, data_dir, "type_properties")
    return upkeep.type_properties(spark, wh, _events(spark, data_dir))


def refresh_user_days(spark: SparkSession, data_dir: str, runs: int = 4) -> DataFrame:
    """Keep the daily activity of users up to date while the batches arrive in several runs."""
    wh, events, batch = new_warehouse(spark, data_dir, "refresh_user_days"), _events(spark, data_dir), F.col("batch_id")
    ends = events.select(batch).distinct().agg(F.percentile_approx("batch_id", [k / runs for k in range(1, runs + 1)])).first()[0]
    before = None
    for end in ends or [0]:
        new = batch <= end if before is None else (batch > before) & (batch <= end)
        upkeep.refresh_user_days(events, wh, batch <= end, new)
        before = end
    return spark.table(wh.table("user_days")).select(
        "day", "user_id", "events", "pageviews", "orders", "sessions", "first_time", "last_time")
