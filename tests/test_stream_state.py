"""State that streams keep between micro-batches."""

from __future__ import annotations

import os

from beaconflow.session import settings
from beaconflow.sources.tables import read_stream
from beaconflow.streaming.jobs import stream_active_users


def test_state_has_no_more_partitions_than_the_cores_need(spark, sf0001, scratch_dir):
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        stream_active_users(read_stream(spark, sf0001, "client_actions"), os.path.join(scratch_dir, "output"), checkpoint)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    folders = [name for name in os.listdir(os.path.join(checkpoint, "state", "0")) if name.isdigit()]
    assert len(folders) == max(8, 2 * spark.sparkContext.defaultParallelism)
