"""Warehouse behaviour: table creation, schema widening, replay safety, streaming restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from beaconflow.plans import loading, warehouse
from beaconflow.plans.warehouse import Warehouse
from beaconflow.schemas import REQUESTS_SCHEMA, STREAM_RECORDS_SCHEMA
from beaconflow.streaming import jobs as streaming
from conftest import data_root


def _requests(spark, folder="sf0.01"):
    return spark.read.parquet(str(data_root() / folder / "requests.parquet"))


def _catalog(spark, folder="sf0.01"):
    return spark.read.parquet(str(data_root() / folder / "catalog_columns.parquet"))


def _counts(spark, wh):
    return {t: spark.table(wh.table(t)).count() for t in ("events", "identifies", "rejects")}


def test_ensure_tables_creates_and_leaves_alone(spark, scratch_dir):
    wh = Warehouse("wh_ensure", os.path.join(scratch_dir, "wh"))
    warehouse.ensure_tables(spark, wh, _catalog(spark))
    described = warehouse.describe_tables(spark, wh).collect()
    events = [r for r in described if r["table_name"] == "events"]
    assert [r["column_name"] for r in events][-2:] == ["day", "batch_id"]
    assert [r["data_type"] for r in events][-2:] == ["date", "bigint"]
    assert events[0]["column_name"] == "event_time" and events[0]["position"] == 1
    warehouse.ensure_tables(spark, wh, _catalog(spark))
    assert warehouse.describe_tables(spark, wh).collect() == described
    assert _counts(spark, wh) == {"events": 0, "identifies": 0, "rejects": 0}


def test_load_is_replay_safe_and_widens_schema(spark, scratch_dir):
    wh = Warehouse("wh_replay", os.path.join(scratch_dir, "wh"))
    reqs = _requests(spark)
    cut = reqs.approxQuantile("request_id", [0.5], 0)[0]
    first, second = reqs.where(F.col("request_id") < cut), reqs.where(F.col("request_id") >= cut)
    # batch 0 without one property key, so batch 1 must add its column
    first = first.where(~F.coalesce(F.col("body").contains('"utm_source"'), F.lit(False)))
    catalog = _catalog(spark).where(F.col("column_name") != "utm_source")
    out0 = loading.load_requests(first, wh, 0, catalog)
    assert "utm_source" not in warehouse.table_columns(spark, wh, "events")
    after0 = _counts(spark, wh)
    loading.load_requests(second, wh, 1, catalog)
    cols = warehouse.table_columns(spark, wh, "events")
    assert "utm_source" in cols and cols[-2:] == ["day", "batch_id"]
    events = spark.table(wh.table("events"))
    assert events.where((F.col("batch_id") == 0) & F.col("utm_source").isNotNull()).count() == 0
    assert events.where((F.col("batch_id") == 1) & F.col("utm_source").isNotNull()).count() > 0
    after1 = _counts(spark, wh)
    # replaying batch 1 replaces it; batch 0 stays as it was
    loading.load_requests(second, wh, 1, catalog)
    assert _counts(spark, wh) == after1
    batch0 = {t: spark.table(wh.table(t)).where(F.col("batch_id") == 0).count() for t in after0}
    assert batch0 == after0
    loaded = out0.where(F.col("target") == "events").count()
    assert spark.table(wh.table("events")).where(F.col("batch_id") == 0).count() == loaded


def test_request_law(spark, scratch_dir):
    wh = Warehouse("wh_law", os.path.join(scratch_dir, "wh"))
    reqs = _requests(spark, "odd")
    out = loading.load_requests(reqs, wh, 0, _catalog(spark, "odd"))
    by_target = {r["target"]: r["count"] for r in out.groupBy("target").count().collect()}
    distinct = reqs.select("request_id").distinct().count()
    counts = _counts(spark, wh)
    assert counts["events"] == by_target.get("events", 0)
    assert counts["identifies"] == by_target.get("identifies", 0)
    assert counts["rejects"] == by_target.get("rejects", 0)
    assert distinct == sum(by_target.values())


def _split_files(spark, table, folder, order_col, parts):
    """Land an input table as several files, oldest first (as a landing folder would)."""
    df = spark.read.parquet(str(data_root() / "sf0.01" / f"{table}.parquet"))
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order_col) >= edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order_col) < edges[i + 1])
        path = os.path.join(folder, f"part-{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _landing(spark, scratch_dir, table, schema, files):
    landing = os.path.join(scratch_dir, "landing", f"{table}.parquet")
    os.makedirs(landing)
    for i, src in enumerate(files):
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(landing, f"{i:04d}.parquet"))
    return landing


def test_stream_requests_restart_matches_batch(spark, scratch_dir):
    staging = os.path.join(scratch_dir, "staging")
    files = _split_files(spark, "requests", staging, "request_id", 3)
    landing = _landing(spark, scratch_dir, "requests", REQUESTS_SCHEMA, files[:2])
    wh = Warehouse("wh_stream", os.path.join(scratch_dir, "wh"))
    checkpoint = os.path.join(scratch_dir, "ck")

    def run():
        stream = (spark.readStream.schema(REQUESTS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing))
        streaming.stream_requests(stream, wh, checkpoint, _catalog(spark))

    run()
    # the last file arrives after a stop, together with redelivered copies of earlier calls
    src = [n for n in os.listdir(files[2]) if n.endswith(".parquet")][0]
    os.link(os.path.join(files[2], src), os.path.join(landing, "0002.parquet"))
    redelivered = os.path.join(staging, "again")
    spark.read.parquet(files[0]).limit(50).coalesce(1).write.parquet(redelivered)
    again = [n for n in os.listdir(redelivered) if n.endswith(".parquet")][0]
    os.link(os.path.join(redelivered, again), os.path.join(landing, "0003.parquet"))
    run()
    outcomes = spark.read.parquet(os.path.join(wh.root, "request_outcomes"))
    assert outcomes.count() == outcomes.select("request_id").distinct().count()
    batch_wh = Warehouse("wh_batch", os.path.join(scratch_dir, "wh_batch"))
    batch = loading.load_requests(_requests(spark), batch_wh, 0, _catalog(spark))
    cols = ["request_id", "outcome", "status", "target", "event_time", "day"]
    assert sorted(outcomes.select(cols).collect()) == sorted(batch.select(cols).collect())
    assert _counts(spark, wh) == _counts(spark, batch_wh)


def test_stream_records_dedup_and_load(spark, scratch_dir):
    staging = os.path.join(scratch_dir, "staging")
    files = _split_files(spark, "stream_records", staging, "sequence_number", 2)
    landing = _landing(spark, scratch_dir, "stream_records", STREAM_RECORDS_SCHEMA, files)
    stream = spark.readStream.schema(STREAM_RECORDS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    out = os.path.join(scratch_dir, "dedup")
    streaming.stream_dedup_records(stream, out, os.path.join(scratch_dir, "ck_dedup"))
    got = spark.read.parquet(out)
    rows = pq.read_table(str(data_root() / "sf0.01" / "stream_records.parquet")).to_pylist()
    assert got.count() == len({(r["shard_id"], r["sequence_number"]) for r in rows})
    assert got.count() == got.select("shard_id", "sequence_number").distinct().count()


def test_live_counts_stream_equals_batch(spark, scratch_dir):
    from beaconflow.functions.timestamps import utc_minute
    from beaconflow.operators import ingest
    from beaconflow.sources.tables import read_stream

    data_dir = str(data_root() / "odd")
    out = os.path.join(scratch_dir, "live")
    streaming.stream_live_counts(read_stream(spark, data_dir, "requests"), out, os.path.join(scratch_dir, "ck_live"))
    got = streaming.latest_live_counts(spark, out)
    reqs = ingest.distinct_requests(spark.read.parquet(os.path.join(data_dir, "requests.parquet")))
    events = ingest.load_outcomes(ingest.parse_body(reqs)).where(F.col("outcome") == "event")
    want = events.groupBy(utc_minute("received_at").alias("minute"),
                          ingest.payload_value("event_type").alias("event_type")).count()
    from collections import Counter

    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_active_users_stream_equals_last_action_state(spark, scratch_dir):
    from beaconflow.operators import capture
    from beaconflow.sources.tables import read_stream

    data_dir = str(data_root() / "odd")
    out = os.path.join(scratch_dir, "active")
    streaming.stream_active_users(read_stream(spark, data_dir, "client_actions"), out,
                                  os.path.join(scratch_dir, "ck_active"))
    got = {r["client_id"]: r for r in streaming.latest_active_users(spark, out).collect()}
    acts = capture.distinct_actions(spark.read.parquet(os.path.join(data_dir, "client_actions.parquet")))
    ids = {r["client_id"]: r for r in capture.client_ids(acts).collect()}
    rows = sorted(acts.collect(), key=lambda r: (r["client_id"], r["seq"]))
    expected = {}
    for r in rows:
        e = expected.setdefault(r["client_id"], {"user": ids[r["client_id"]]["client_user_id"], "n": 0})
        e["n"] += 1
        e["last"] = (r["seq"], r["action_time"])
        if r["action"] == "identify":
            e["user"] = r["new_user_id"]
    assert set(got) == set(expected)
    for cid, e in expected.items():
        g = got[cid]
        assert (g["user_id"], g["session_id"], g["actions"]) == (e["user"], ids[cid]["session_id"], e["n"])
        assert (g["last_seq"], g["last_action_time"]) == e["last"]
