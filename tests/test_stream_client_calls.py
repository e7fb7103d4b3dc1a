"""Calls from a stream of actions in any order equal those of the batch job."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from beaconflow.operators.capture import capture_client_actions
from beaconflow.schemas import CLIENT_ACTIONS_SCHEMA
from beaconflow.streaming.client_calls import FIELDS, ClientIds, latest_client_calls, stream_client_calls


def calls(df) -> list:
    return sorted((r.client_id, r.seq, r.route, str(r.rejected), sorted((r.payload or {}).items(), key=str)) for r in df.collect())


def test_any_order_and_a_restart_give_the_calls_of_the_batch_job(spark, sf0001, scratch_dir):
    made_up = [("c", s, f"2026-11-01T10:00:0{s}Z", a, f"userId=u{s}; sessionId=s{s}", new) for s, a, new in [
        (1, "hashless", None), (2, "load", None), (3, "identify", "x"), (4, "load", None), (5, "identify", None), (7, "load", None), (8, "identify", ""), (9, "focus", None)]]
    small = spark.createDataFrame(made_up, "client_id string, seq bigint, t string, action string, cookie string, new_user_id string").select(
        "client_id", "seq", F.to_timestamp("t").alias("action_time"), "action", F.lit("https://h.example/p").alias("url"), F.lit(None).cast("string").alias("referrer"),
        F.lit("").alias("user_agent"), "cookie", F.lit(None).cast("string").alias("event_type"), F.lit(None).cast("string").alias("properties"), "new_user_id")
    actions = spark.read.schema(CLIENT_ACTIONS_SCHEMA).parquet(os.path.join(sf0001, "client_actions.parquet")).unionByName(small)
    landed, output, checkpoint = (os.path.join(scratch_dir, n) for n in ("landed", "output", "checkpoint"))
    parts = actions.withColumn("part", F.pmod(F.xxhash64("client_id", "seq"), F.lit(4)))

    def run():
        stream = spark.readStream.schema(CLIENT_ACTIONS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landed)
        stream_client_calls(stream, output, checkpoint)

    for some in ((3, 1), (0, 2)):  # stopped after the first two files
        for part in some:
            parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(landed)
        run()
    small.where("seq > 6").coalesce(1).write.mode("append").parquet(landed)  # copies
    run()
    assert calls(latest_client_calls(spark, output)) == calls(capture_client_actions(actions))
    state = [os.path.join(d, f) for d, _, files in os.walk(os.path.join(checkpoint, "state")) for f in files]
    assert any(f.endswith(".zip") for f in state)  # snapshots of a store on disk


class Kept(dict):
    """State in memory, in place of Spark's."""

    getValue, updateValue = dict.get, dict.__setitem__


def test_one_call_to_python_takes_all_clients_of_a_group():
    processor = ClientIds()
    processor.clients, processor.blocks = Kept(), Kept()
    rows = pd.DataFrame([{**dict.fromkeys(FIELDS), "client_id": c, "seq": s, "start_user": f"u-{c}", "start_session": "s", "action": "load"}
                         for s in (1, 2) for c in ("a", "b")])
    [found] = processor.handleInputRows((7,), iter([rows[:3], rows[3:]]), None)
    assert sorted(zip(found["client_id"], found["seq"], found["user_id"])) == [("a", 1, "u-a"), ("a", 2, "u-a"), ("b", 1, "u-b"), ("b", 2, "u-b")]
    assert len(processor.blocks) == 2  # neighbouring actions are kept together
