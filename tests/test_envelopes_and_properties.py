"""Envelopes, shards, the envelope log, property naming and stitched users."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from beaconflow.operators import identity, load
from beaconflow.plans import queries as jobs
from conftest import data_root


def test_shard_assignment_matches_md5_ranges(spark):
    data_dir = str(data_root() / "sf0.01")
    rows = jobs.shard_assignment(spark, data_dir).collect()
    assert rows
    for r in rows:
        h = int.from_bytes(hashlib.md5(r["partition_key"].encode("utf-8")).digest(), "big")
        assert r["shard"] == (h * 4) >> 128
    assert sum(r["calls"] for r in rows) == jobs.publish_envelopes(spark, data_dir).count()


def test_envelope_log_is_split_by_shard(spark, scratch_dir):
    from beaconflow.plans.loading import write_envelope_log

    data_dir = str(data_root() / "sf0.001")
    published = {r["request_id"]: r for r in jobs.publish_envelopes(spark, data_dir).collect()}
    rows = jobs._published(spark, data_dir, 4).select(
        "shard", F.to_json(F.struct("type", F.col("envelope_data").alias("data"))).alias("envelope"))
    write_envelope_log(rows, os.path.join(scratch_dir, "log"))
    log = spark.read.text(os.path.join(scratch_dir, "log"))
    lines = log.collect()
    assert len(lines) == len(published)
    by_shard = {}
    for line in lines:
        env = json.loads(line["value"])
        assert set(env) == {"type", "data"} and env["type"] in ("event", "identify")
        by_shard.setdefault(line["shard"], 0)
        by_shard[line["shard"]] += 1
    expected = {}
    for r in published.values():
        expected[r["shard"]] = expected.get(r["shard"], 0) + 1
    assert by_shard == expected


def test_property_names_and_collisions(spark):
    # made-up payload keys exercising every naming rule
    data = {
        "event_type": "E", "user_id": "u", "Plan": "B", "plan": "a", "day": "1", "Path": "/x",
        "a.b c": "v", "host": "h", "event_time": "ignored", "nothing": None, "batch_id": "7",
    }
    df = spark.createDataFrame([(data,)], "data map<string,string>")
    props = df.select(load.custom_properties(F.col("data")).alias("p")).first()["p"]
    assert props == {"plan": "B", "prop_day": "1", "prop_path": "/x", "a.b c": "v", "nothing": None,
                     "prop_batch_id": "7"}


def test_stitched_users_sum_and_people(spark):
    data_dir = str(data_root() / "sf0.01")
    events = pq.read_table(str(data_root() / "sf0.01" / "tracked_events.parquet")).to_pylist()
    ids = {r["user_id"]: r["canonical_id"]
           for r in identity.identity_stitching(spark.read.parquet(f"{data_dir}/identifies.parquet")).collect()}
    expected = {}
    for e in events:
        person = ids.get(e["user_id"], e["user_id"])
        agg = expected.setdefault(person, {"events": 0, "ids": set(), "first": None, "last": None})
        agg["events"] += 1
        agg["ids"].add(e["user_id"])
        t = e["event_time"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        agg["first"] = t if agg["first"] is None else min(agg["first"], t)
        agg["last"] = t if agg["last"] is None else max(agg["last"], t)
    got = {r["person_id"]: r for r in jobs.stitched_users(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for person, agg in expected.items():
        r = got[person]
        assert (r["events"], r["ids"], r["first_event_time"], r["last_event_time"]) == (
            agg["events"], len(agg["ids"]), agg["first"], agg["last"])
    assert sum(r["events"] for r in got.values()) == len(events)
