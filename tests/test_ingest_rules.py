"""API and loader rules checked against a plain-Python restatement, row by row."""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from beaconflow.plans import queries as jobs
from conftest import data_root


def _strict_json(text):
    def reject(name):
        raise ValueError(name)

    return json.loads(text, parse_constant=reject)


def python_iso(text):
    """The loader's clock parser: ISO-8601 with Z read as +00:00; naive means UTC."""
    if not isinstance(text, str):
        return None
    try:
        parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    return parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)


def expected_outcome(row, check_clock):
    if row["http_method"] == "OPTIONS":
        return "preflight"
    if row["http_method"] != "POST":
        return "bad_method"
    if row["route"] not in ("/track", "/identify"):
        return "bad_route"
    try:
        body = _strict_json(row["body"]) if row["body"] is not None else None
    except ValueError:
        body = None
    if not isinstance(body, dict):
        return "bad_body"
    key = body.get("user_id" if row["route"] == "/track" else "prev_user_id")
    if key is None:
        return "missing_key"
    if not isinstance(key, str) or key == "" or len(key) > 256:
        return "bad_key"
    if check_clock and python_iso(body.get("client_event_time")) is None:
        return "bad_timestamp"
    return "event" if row["route"] == "/track" else "identify"


def distinct_requests(folder):
    rows = pq.read_table(str(data_root() / folder / "requests.parquet")).to_pylist()
    return {r["request_id"]: r for r in rows}


FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_classify_requests_matches_rules(spark, folder):
    reqs = distinct_requests(folder)
    got = {r["request_id"]: r for r in jobs.classify_requests(spark, str(data_root() / folder)).collect()}
    assert set(got) == set(reqs)
    status = {"preflight": 200, "event": 200, "identify": 200, "bad_method": 400, "bad_route": 400,
              "bad_body": 400, "missing_key": 500, "bad_key": 500}
    for rid, row in reqs.items():
        want = expected_outcome(row, check_clock=False)
        assert got[rid]["outcome"] == want, (rid, row["body"])
        assert got[rid]["status"] == status[want]
        msg = {"event": "Ok", "identify": "Ok", "bad_key": "Kinesis error"}.get(want)
        if status[want] == 400:
            msg = "Bad Request"
        assert got[rid]["message"] == msg


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_outcomes_match_rules(spark, folder):
    reqs = distinct_requests(folder)
    got = {r["request_id"]: r for r in jobs.load_requests(spark, str(data_root() / folder)).collect()}
    assert set(got) == set(reqs)
    for rid, row in reqs.items():
        want = expected_outcome(row, check_clock=True)
        assert got[rid]["outcome"] == want, (rid, row["body"])
        if want in ("event", "identify"):
            received = row["received_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
            expect_time = received.replace(microsecond=received.microsecond // 1000 * 1000)
            assert got[rid]["event_time"] == expect_time
            assert got[rid]["day"] == expect_time.date()
        else:
            assert got[rid]["event_time"] is None


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_body_payload_matches_json(spark, folder):
    reqs = distinct_requests(folder)
    got = {r["request_id"]: r for r in jobs.parse_body(spark, str(data_root() / folder)).collect()}
    for rid, row in reqs.items():
        try:
            body = _strict_json(row["body"]) if row["body"] is not None else None
        except ValueError:
            body = None
        is_object = isinstance(body, dict)
        assert got[rid]["is_object"] == is_object, (rid, row["body"])
        if not is_object:
            assert got[rid]["payload"] is None
            continue
        payload = got[rid]["payload"]
        assert set(payload) == set(body)
        for k, v in body.items():
            if v is None or isinstance(v, str):
                assert payload[k] == v
            else:
                # non-strings are compact JSON text of the same value
                assert json.loads(payload[k]) == v


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_timestamps_agree_with_iso_parser(spark, folder):
    got = jobs.parse_timestamps(spark, str(data_root() / folder)).collect()
    assert got
    for r in got:
        assert r["parsed"] == python_iso(r["raw"]), r["raw"]
        assert r["valid"] == (r["parsed"] is not None)


def test_timestamp_grammar_edge_cases(spark):
    from pyspark.sql import functions as F

    from beaconflow.functions.timestamps import with_iso_timestamp

    texts = [
        "2025-01-13T11:25:50+02:00", "2026-11-05", "20261105T101500Z", "2026-W45-3", "2026W453T10:00",
        "2026-W45", "2026W45", "2026-02-30T00:00:00Z", "2026", "2026-11", "10:15:00", "not-a-time",
        "1731000000000", "2026-11-05 10:15:00", "2026-11-05T24:00", "2026-11-05T10:15:00.1234567+05:30",
        " 2026-11-05", "2026-11-05 ", "2026-11-05T23:59:59.999999Z", "2026-W53-1", "2025-W53-1",
        "2020-W53-1", "2026-11-05T10:15:00,5Z", "2026-11-05T10", "2026-11-05T1015", "2026-11-05T101530.25",
        "2026-11-05T10:15:00-0530", "2026-11-05T10:15:00+05", "2026-11-05T10:15:00+05:30:15",
        "2026-11-05T10:60", "2026-13-01", "0000-01-01", "2024-02-29T12:00:00Z", "2023-02-29",
        "2026-11-05t10:15", "2026-11-05X10:15", "2026-11-05T10:15:00ZZ", "2026-11-05T10:15:00z",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["p"] for r in with_iso_timestamp(df, F.col("t"), "p").collect()}
    for t in texts:
        assert got[t] == python_iso(t), t


def test_usual_clocks_are_read_without_splitting_them_into_fields(spark):
    from beaconflow.functions.timestamps import usual_timestamp

    usual = ["2026-11-05T10:15:00Z", "2026-11-05T10:15:00.123Z", "2024-02-29T23:59:59.999999+05:30", "2026-11-05T00:00:00.5-11:00"]
    others = ["2026-11-05T24:00:00Z", "2023-02-29T10:15:00Z", "0000-01-01T00:00:00Z", "2026-11-05T10:15:00", "2026-11-05T10:15:00Z\n", "2026-11-05", None]
    df = spark.createDataFrame([(t,) for t in usual + others], "t string")
    assert [r["p"] for r in df.select(usual_timestamp("t").alias("p")).collect()] == [python_iso(t) for t in usual] + [None] * len(others)


def python_decode(data):
    try:
        raw = base64.b64decode(data)
    except (binascii.Error, ValueError):
        return "bad_base64", None, None
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None, None
    try:
        env = _strict_json(text)
    except ValueError:
        return "bad_json", None, None
    if not isinstance(env, dict):
        return "bad_json", None, None
    kind = env.get("type") if isinstance(env.get("type"), str) else None
    if "type" not in env:
        return "no_type", kind, None
    if not isinstance(env.get("data"), dict):
        return "no_data", kind, None
    return None, kind, env["data"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_records_matches_python(spark, folder):
    rows = pq.read_table(str(data_root() / folder / "stream_records.parquet")).to_pylist()
    records = {(r["shard_id"], r["sequence_number"]): r for r in rows}
    got = {(r["shard_id"], r["sequence_number"]): r
           for r in jobs.decode_records(spark, str(data_root() / folder)).collect()}
    assert set(got) == set(records)
    for key, rec in records.items():
        error, kind, data = python_decode(rec["data"])
        assert got[key]["error"] == error, key
        assert got[key]["type"] == kind, key
        if data is None:
            assert got[key]["data"] is None
        else:
            assert set(got[key]["data"]) == set(data)
            for k, v in data.items():
                if v is None or isinstance(v, str):
                    assert got[key]["data"][k] == v


def test_edge_case_requests(spark):
    from pyspark.sql import functions as F

    from beaconflow.operators import ingest

    # made-up calls covering each rule
    received = dt.datetime(2026, 11, 5, 23, 59, 59, 999999)
    cases = [
        (1, "OPTIONS", "/invalid", None, "preflight"),
        (2, "GET", "/track", "{}", "bad_method"),
        (3, "post", "/track", "{}", "bad_method"),
        (4, "POST", "/track/", "{}", "bad_route"),
        (5, "POST", "/track", "[]", "bad_body"),
        (6, "POST", "/track", "null", "bad_body"),
        (7, "POST", "/track", "", "bad_body"),
        (8, "POST", "/track", None, "bad_body"),
        (9, "POST", "/track", "{'user_id': 'a'}", "bad_body"),
        (10, "POST", "/track", '{"user_id": "a"} x', "bad_body"),
        (11, "POST", "/track", "{}", "missing_key"),
        (12, "POST", "/track", '{"user_id": null}', "missing_key"),
        (13, "POST", "/track", '{"user_id": ""}', "bad_key"),
        (14, "POST", "/track", '{"user_id": 123}', "bad_key"),
        (15, "POST", "/track", json.dumps({"user_id": "x" * 257}), "bad_key"),
        (16, "POST", "/identify", '{"user_id": "a"}', "missing_key"),
        (17, "POST", "/identify", '{"prev_user_id": "a", "client_event_time": "2025"}', "bad_timestamp"),
        (18, "POST", "/track", '{"user_id": "a", "user_id": "b", "client_event_time": "2025-01-13T11:25:50+02:00",'
                               ' "ip_address": "1.2.3.4", "event_time": "x"}', "event"),
    ]
    df = spark.createDataFrame(
        [(i, received, m, r, "9.9.9.9", None, b) for i, m, r, b, _ in cases],
        "request_id bigint, received_at timestamp, http_method string, route string, source_ip string, "
        "origin string, body string",
    )
    out = ingest.enrich_payload(ingest.load_outcomes(ingest.parse_body(df)))
    got = {r["request_id"]: r for r in out.collect()}
    for i, *_, want in cases:
        assert got[i]["outcome"] == want, i
    row = got[18]
    assert row["payload"]["user_id"] == "b"
    assert row["payload"]["ip_address"] == "9.9.9.9"
    assert row["payload"]["server_event_time"] == "2026-11-05T23:59:59.999Z"
    assert row["payload"]["event_time"] == "x"
    assert row["day"] == dt.date(2026, 11, 5)
    assert out.where(F.col("outcome") == "event").count() == 1


BASE_COLUMNS = ("event_time", "event_type", "user_id", "session_id", "client_event_time", "server_event_time",
                "ip_address", "host", "path", "referrer", "user_agent")


@pytest.mark.parametrize("folder", FOLDERS)
def test_discover_keys_and_new_columns(spark, folder):
    reqs = distinct_requests(folder)
    keys = {}
    for row in reqs.values():
        if expected_outcome(row, check_clock=True) != "event":
            continue
        body = _strict_json(row["body"])
        body["server_event_time"] = "stamped"
        body["ip_address"] = row["source_ip"]
        received = row["received_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        for k, v in body.items():
            agg = keys.setdefault(k, [0, 0, received])
            agg[0] += 1
            agg[1] += v is None
            agg[2] = min(agg[2], received)
    data_dir = str(data_root() / folder)
    got = {r["key_name"]: [r["requests"], r["null_values"], r["first_seen"]]
           for r in jobs.discover_keys(spark, data_dir).collect()}
    assert got == keys
    catalog = pq.read_table(str(data_root() / folder / "catalog_columns.parquet")).to_pylist()
    existing = {r["column_name"].lower() for r in catalog if r["table_name"] == "events"}
    expected = {}
    for k, (_, _, first) in keys.items():
        if k in BASE_COLUMNS:
            continue
        name = k.lower()
        if name in BASE_COLUMNS or name in ("day", "batch_id"):
            name = "prop_" + name
        if name.lower() in existing:
            continue
        expected[name] = min(first, expected.get(name, first))
    new = {r["column_name"]: r["first_seen"] for r in jobs.new_columns(spark, data_dir).collect()}
    assert new == expected
