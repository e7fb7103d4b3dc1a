"""Compaction by day, loads from logs, and page locations as browsers give them."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from beaconflow.functions.urls import page_location
from beaconflow.plans import loading, warehouse
from beaconflow.plans.queries import compact_days, load_published_log, load_requests, job_warehouse
from beaconflow.plans.warehouse import Warehouse

#: Addresses made up for the test, with path and host as browsers report them.
LOCATIONS = {
    "https://shop.example/a/b.html?q=1#x": ("/a/b.html", "shop.example"),
    "https://Shop.Example": ("/", "shop.example"),
    "https://h.example/x/../y": ("/y", "h.example"),
    "https://h.example/./z": ("/z", "h.example"),
    "https://h.example/a/%2E%2e/b/.": ("/b/", "h.example"),
    "https://h.example/a\\b": ("/a/b", "h.example"),
    "https://münchen.example/straße": ("/stra%C3%9Fe", "xn--mnchen-3ya.example"),
    "https://a b.example/": (None, None),
    "https://h.example:99999/": (None, None),
    "https://h.example:abc/": (None, None),
    "https://h.example:0443/p": ("/p", "h.example"),
    "http://u:p@h.example:8080/p q": ("/p%20q", "h.example:8080"),
    " https://h.example/p": ("/p", "h.example"),
    "http://127.1/": ("/", "127.0.0.1"),
    "http://[::1]:80/": ("/", "[::1]"),
    "https://h.example/p\n": ("/p", "h.example"),
    "/only/a/path": (None, None),
    "": (None, None),
}


def test_page_locations(spark):
    rows = spark.createDataFrame([(u,) for u in [*LOCATIONS, None]], "url string")
    got = {r["url"]: (r["at"]["path"], r["at"]["host"]) for r in rows.select("url", page_location("url").alias("at")).collect()}
    assert got == {**LOCATIONS, None: (None, None)}


def _events(spark, rows):
    """Made-up events: (time, user, batch)."""
    made = spark.createDataFrame(rows, "t string, user_id string, batch_id bigint")
    time = F.to_timestamp("t")
    return made.select(time.alias("event_time"), time.alias("server_event_time"), time.alias("client_event_time"),
                       "user_id", F.to_date("t").alias("day"), "batch_id")


def _users(spark, wh, table):
    return sorted((str(r["day"]), r["user_id"], r["batch_id"]) for r in spark.table(wh.table(table)).collect())


def test_compacted_days_hold_few_files_and_follow_replays(spark, scratch_dir):
    wh = Warehouse("wh_compact", os.path.join(scratch_dir, "wh"))
    warehouse.ensure_tables(spark, wh)
    rows = [(f"2026-11-0{1 + i % 3}T10:00:{i:02d}Z", f"u{i}", i // 3) for i in range(30)]
    warehouse.load_table_rows(_events(spark, rows + rows[:1]), wh)
    before = _users(spark, wh, "events")
    out = {str(r["day"]): (r["rows"], r["rewritten"]) for r in warehouse.compact_days(spark, wh).collect()}
    assert out == {"2026-11-01": (11, True), "2026-11-02": (10, True), "2026-11-03": (10, False)}
    assert _users(spark, wh, "all_events") == before
    assert len(spark.table(wh.table("events_closed")).inputFiles()) <= 3
    # a replayed batch shows up at once in a compacted day, and again after the next run
    batch = _events(spark, [("2026-11-01T11:00:00Z", "new", 4)]).withColumn(
        "properties", F.create_map(F.lit("colour"), F.lit("red")))
    for c in warehouse.EVENT_BASE_COLUMNS:
        if c not in batch.columns:
            batch = batch.withColumn(c, F.lit(None).cast("string"))
    warehouse.append_events(batch, wh, 4)
    wanted = sorted([r for r in before if r[2] != 4] + [("2026-11-01", "new", 4)])
    assert _users(spark, wh, "all_events") == wanted
    warehouse.compact_days(spark, wh)
    assert _users(spark, wh, "all_events") == wanted
    assert warehouse.closed_days(spark, wh) == {"2026-11-01", "2026-11-02"}
    assert spark.table(wh.table("all_events")).where("colour = 'red'").count() == 1


def test_published_log_loads_the_same_tables(spark, sf0001, scratch_dir):
    """Calls whose client clock is no text are left out: the log holds only their text."""
    requests = spark.read.parquet(os.path.join(sf0001, "requests.parquet"))
    odd_clock = F.coalesce(F.col("body").rlike(r'"client_event_time"\s*:\s*[^"\s]'), F.lit(False))
    requests.where(~odd_clock).write.parquet(os.path.join(scratch_dir, "requests.parquet"))
    spark.read.parquet(os.path.join(sf0001, "catalog_columns.parquet")).write.parquet(
        os.path.join(scratch_dir, "catalog_columns.parquet"))
    load_requests(spark, scratch_dir)
    outcomes = load_published_log(spark, scratch_dir)
    direct, by_log = job_warehouse(spark, scratch_dir, "load_requests"), job_warehouse(spark, scratch_dir, "load_published_log")
    for name in ("events", "identifies"):
        a, b = spark.table(direct.table(name)), spark.table(by_log.table(name))
        assert a.count() == outcomes.where(F.col("target") == name).count() > 0
        assert sorted(a.columns) == sorted(b.columns)
        b = b.select([warehouse.quote(c) for c in a.columns])
        assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_gateway_lines(spark, scratch_dir):
    """Lines made up for the test: calls with three kinds of empty body, and lines that are no calls."""
    def line(i, body, **more):
        return json.dumps({"extra": [1], "body": body, "httpMethod": "POST", "path": "/track", "request_id": i,
                           "requestContext": {"identity": {"sourceIp": "10.0.0.1"}}, "received_at_micros": 1_793_613_600_123_456, **more})

    bodies = [None, "", "null", '{ "a":\t"x\\n\\"é\\ud83d" }\r\n']
    whole = line(9, "x")
    bad = ["no json", "[1]", '"text"', "", '{"request_id": 9', "{}",
           f'{whole} {{"x": 1}}', f"{whole} }}", f"{whole}, {{}}", f'{whole}] {{"x": 1}}', whole.replace('"', "'")]
    lines = spark.createDataFrame([(x,) for x in [*[line(i, b) for i, b in enumerate(bodies)], *bad]], "value string")
    calls, unreadable = loading.read_gateway_log(lines)
    got = {r["request_id"]: r for r in calls.collect()}
    assert [got[i]["body"] for i in range(4)] == bodies
    assert (got[0]["route"], got[0]["source_ip"], got[0]["origin"], got[0]["received_at"].microsecond) == ("/track", "10.0.0.1", None, 123456)
    assert sorted(r["line"] for r in unreadable.collect()) == sorted(bad)


def test_compaction_counts_the_rows_of_its_own_run(spark, sf0001, scratch_dir):
    """The same folder with other rows gives the counts of those."""
    spark.read.parquet(os.path.join(sf0001, "catalog_columns.parquet")).write.parquet(os.path.join(scratch_dir, "catalog_columns.parquet"))
    events = spark.read.parquet(os.path.join(sf0001, "tracked_events.parquet"))
    for rows in (events, events.where("day < date'2026-11-09'")):
        rows.write.mode("overwrite").parquet(os.path.join(scratch_dir, "tracked_events.parquet"))
        expected = {r["day"]: r["count"] for r in rows.groupBy("day").count().collect()}
        assert {r["day"]: r["rows"] for r in compact_days(spark, scratch_dir).collect()} == expected


def test_a_load_that_stops_after_writing_leaves_no_outdated_copy(spark, scratch_dir, monkeypatch):
    wh = Warehouse("wh_stopped", os.path.join(scratch_dir, "wh"))
    warehouse.ensure_tables(spark, wh)
    warehouse.load_table_rows(_events(spark, [("2026-11-01T10:00:00Z", "old", 1), ("2026-11-02T10:00:00Z", "b", 1)]), wh)
    warehouse.compact_days(spark, wh)
    batch = _events(spark, [("2026-11-01T11:00:00Z", "new", 1)])
    text = [F.lit(None).cast("string").alias(c) for c in warehouse.EVENT_BASE_COLUMNS if c not in batch.columns]
    batch = batch.select("*", *text, F.create_map().cast("map<string,string>").alias("properties"))

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(warehouse, "empty_days", stop)
    with pytest.raises(RuntimeError):
        warehouse.append_events(batch, wh, 1)
    monkeypatch.undo()
    warehouse.compact_days(spark, wh)
    assert "new" in {user for _, user, _ in _users(spark, wh, "all_events")}
    assert "old" not in {user for _, user, _ in _users(spark, wh, "all_events")}


def test_a_history_of_small_batches_takes_few_files(spark, scratch_dir):
    wh = Warehouse("wh_history", os.path.join(scratch_dir, "wh"))
    rows = _events(spark, [(f"2026-11-0{1 + i % 2}T10:00:{i % 60:02d}Z", f"u{i}", i) for i in range(300)])
    warehouse.take_over_events(rows, wh)
    assert len(spark.table(wh.table("events")).inputFiles()) <= 16
    assert _users(spark, wh, "events") == sorted((str(r["day"]), r["user_id"], r["batch_id"]) for r in rows.collect())
    assert {str(r["day"]): r["rewritten"] for r in warehouse.compact_days(spark, wh).collect()} == {"2026-11-01": True, "2026-11-02": False}
    assert _users(spark, wh, warehouse.ALL_EVENTS) == _users(spark, wh, "events")
