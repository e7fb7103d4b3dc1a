"""Stream records on their way into the tables: every step's rows, for records made up for these tests."""

from __future__ import annotations

import base64
import datetime as dt
import json

import pytest

from beaconflow.plans import queries as jobs
from conftest import data_root

SERVER, CLIENT = dt.datetime(2026, 11, 3, 10, 0, 0), dt.datetime(2026, 11, 2, 23, 59, 59, 250000)
CLOCKS = {"server_event_time": "2026-11-03T10:00:00.000Z", "client_event_time": "2026-11-02T23:59:59.250Z"}
EVENT = {
    **CLOCKS, "event_type": "Added To Cart", "user_id": "u1", "session_id": "", "path": "/cart", "host": "shop.example",
    "Path": "own", "day": "Monday", "Plan": "upper", "plan": "lower", "event_time": "ignored", "note": None, "sku": " A-1 ",
}
IDENTIFY = {**CLOCKS, "prev_user_id": "u1", "new_user_id": None, "session_id": "s1", "plan": "dropped"}
ENVELOPES = {
    1: {"type": "event", "data": EVENT},
    2: {"type": "identify", "data": IDENTIFY},
    3: {"type": "Event", "data": EVENT},
    4: {"type": "event", "data": {**EVENT, "client_event_time": "not-a-time"}},
    5: {"type": "identify", "data": {"prev_user_id": "u2"}},
    6: {"data": EVENT},
    7: {"type": "event", "data": "text"},
}
OUTCOMES = {
    1: ("event", "events"), 2: ("identify", "identifies"), 3: ("unknown_type", "rejects"), 4: ("bad_timestamp", "rejects"),
    5: ("bad_timestamp", "rejects"), 6: ("bad_record", "rejects"), 7: ("bad_record", "rejects"), 8: ("bad_record", "rejects"),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """One shard's records, the first delivered twice and the last no base64, beside the sample catalog."""
    folder = str(tmp_path_factory.mktemp("landing"))
    data = {k: base64.b64encode(json.dumps(e).encode()).decode() for k, e in ENVELOPES.items()} | {8: "%%%"}
    rows = [(k, "shard-0", "u1", SERVER + dt.timedelta(seconds=k * 20), d) for k, d in data.items()]
    table = spark.createDataFrame(
        [*rows, rows[0]], "sequence_number bigint, shard_id string, partition_key string, approximate_arrival timestamp, data string")
    table.coalesce(1).write.parquet(f"{folder}/stream_records.parquet")
    spark.read.parquet(str(data_root() / "sf0.001" / "catalog_columns.parquet")).write.parquet(f"{folder}/catalog_columns.parquet")
    return folder


def test_decodable_envelopes_are_routed_by_their_exact_type(spark, data_dir):
    found = {r.sequence_number: r.target for r in jobs.split_by_type(spark, data_dir).collect()}
    assert found == {1: "events", 2: "identifies", 3: "none", 4: "events", 5: "identifies"}


def test_event_time_is_the_server_clock(spark, data_dir):
    found = {r.sequence_number: (r.event_time, r.server_event_time, r.client_event_time, r.valid)
             for r in jobs.derive_event_time(spark, data_dir).collect()}
    assert found == {1: (SERVER, SERVER, CLIENT, True), 2: (SERVER, SERVER, CLIENT, True),
                     4: (SERVER, SERVER, None, False), 5: (None, None, None, False)}


def test_events_are_spread_over_base_columns_and_properties(spark, data_dir):
    [row] = jobs.conform_events(spark, data_dir).collect()
    assert row.asDict() == {
        "shard_id": "shard-0", "sequence_number": 1, "event_time": SERVER, "event_type": "Added To Cart", "user_id": "u1",
        "session_id": "", "client_event_time": CLIENT, "server_event_time": SERVER, "ip_address": None, "host": "shop.example",
        "path": "/cart", "referrer": None, "user_agent": None,
        "properties": {"prop_path": "own", "prop_day": "Monday", "plan": "upper", "note": None, "sku": " A-1 "}}


def test_identifies_keep_their_fixed_columns_alone(spark, data_dir):
    [row] = jobs.conform_identifies(spark, data_dir).collect()
    assert row.asDict() == {
        "shard_id": "shard-0", "sequence_number": 2, "event_time": SERVER, "prev_user_id": "u1", "new_user_id": None,
        "session_id": "s1", "client_event_time": CLIENT, "server_event_time": SERVER, "ip_address": None, "host": None,
        "path": None, "referrer": None, "user_agent": None}


def test_records_are_counted_by_arrival_minute(spark, data_dir):
    found = {r.batch_start.minute: (r.records, r.events, r.identifies, r.unknown) for r in jobs.batch_counts(spark, data_dir).collect()}
    assert found == {0: (2, 1, 1, 0), 1: (3, 1, 1, 1), 2: (3, 0, 0, 3)}


@pytest.mark.parametrize("load", [jobs.load_stream_records, jobs.stream_load_records])
def test_every_record_is_loaded_or_set_aside_once(spark, data_dir, load):
    for _ in range(2):  # a second run adds nothing
        found = load(spark, data_dir).collect()
        assert len(found) == len(OUTCOMES)
        for r in found:
            loaded = r.target != "rejects"
            assert (r.outcome, r.target) == OUTCOMES[r.sequence_number]
            assert (r.event_time, r.day) == ((SERVER, SERVER.date()) if loaded else (None, None))
    wh = jobs.job_warehouse(spark, data_dir, load.__name__)
    tables = {name: spark.table(f"{wh.database}.{name}").collect() for name in ("events", "identifies", "rejects")}
    assert {name: len(rows) for name, rows in tables.items()} == {"events": 1, "identifies": 1, "rejects": 6}
    assert (tables["events"][0]["prop_path"], tables["events"][0]["sku"]) == ("own", " A-1 ")
    assert sorted(r.reason for r in tables["rejects"]) == sorted(o for o, t in OUTCOMES.values() if t == "rejects")


def test_decoding_matches_no_patterns_before_the_helper(spark, data_dir):
    plan = jobs.decode_records(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" not in plan and plan.count("_envelope_udf(") == 1
