"""Physical plans: pruning, pushdown, and Python kept out of report plans."""

from __future__ import annotations

import os

import pytest

from beaconflow.operators import ingest
from beaconflow.plans import queries as jobs
from beaconflow.plans import warehouse
from conftest import data_root


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_range_scan_prunes_days_and_pushes_time(spark, scratch_dir):
    events = spark.read.parquet(str(data_root() / "sf0.01" / "tracked_events.parquet"))
    path = os.path.join(scratch_dir, "events_by_day")
    events.write.partitionBy("day").parquet(path)
    scan = warehouse.scan_time_range(spark.read.parquet(path), "2026-11-10T00:00:00Z", "2026-11-12T06:00:00Z")
    plan = plan_text(scan)
    assert "PartitionFilters: [isnotnull(day" in plan
    assert "(day#" in plan and ">= 2026-11-10" in plan and "<= 2026-11-12" in plan
    assert "GreaterThanOrEqual(event_time" in plan and "LessThan(event_time" in plan
    direct = events.where("event_time >= timestamp'2026-11-10 00:00:00' and event_time < timestamp'2026-11-12 06:00:00'")
    assert scan.count() == direct.count()


def test_flagship_reads_only_its_columns(spark):
    plan = plan_text(jobs.daily_event_counts(spark, str(data_root() / "sf0.01")))
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read.startswith("struct<event_time:timestamp,event_type:string,user_id:string>")


@pytest.mark.parametrize("name", [
    "daily_event_counts", "session_summary", "funnel_conversion", "retention_cohorts", "property_breakdown",
    "page_transitions", "user_first_last_seen", "active_users_rolling", "first_touch_attribution",
    "revenue_by_day", "bounce_rate", "event_volume_anomalies", "stitched_users", "scan_time_range",
])
def test_reports_run_without_python(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, str(data_root() / "sf0.01")))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


#: Filtered results of parsed calls and records.
FILTERED = {
    "discover_keys": jobs.discover_keys,
    "new_columns": jobs.new_columns,
    "shard_assignment": jobs.shard_assignment,
    "publish_envelopes": lambda spark, data_dir: jobs._published(spark, data_dir, jobs.DEFAULT_SHARDS),
    "stream_live_counts": lambda spark, data_dir: ingest.load_outcomes(jobs._parsed_requests(spark, data_dir)).where("outcome = 'event'"),
    "conform_events": jobs.conform_events,
    "arrival_lag": jobs.arrival_lag,
    "conform_identifies": jobs.conform_identifies,
}


@pytest.mark.parametrize("name", FILTERED)
def test_filters_do_not_repeat_the_parsing(spark, name):
    plan = FILTERED[name](spark, str(data_root() / "sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    parser = "_envelope_udf(" if name in ("conform_events", "arrival_lag", "conform_identifies") else "from_json("
    assert plan.count(parser) == 1
    assert plan.count("regexp_replace(") <= 12  # two for each reading of a clock
