"""Streams that resume in a new Spark application, and batches that are replayed from other records."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from beaconflow.plans import loading, queries
from beaconflow.plans.warehouse import Warehouse, ensure_tables
from beaconflow.sources.tables import read_stream, read_table

RUN = """
import sys
from pyspark.sql import SparkSession
from beaconflow.plans import queries
folder, shared = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.sql.warehouse.dir", shared + "/warehouse").config("spark.checkpoint.dir", shared + "/checkpoints").getOrCreate())
found = queries.stream_requests(spark, folder)
print("FOUND", found.count(), found.select("request_id").distinct().count())
"""


def stream_once(folder: Path, shared: Path) -> tuple[int, int]:
    done = subprocess.run([sys.executable, "-c", RUN, str(folder), str(shared)], capture_output=True, text=True, timeout=600, env=os.environ)
    line = next((x for x in done.stdout.splitlines() if x.startswith("FOUND")), None)
    assert line, done.stderr[-2000:]
    return tuple(map(int, line.split()[1:]))


def test_a_stream_goes_on_in_a_new_application(spark, sf0001, scratch_dir):
    land, shared = Path(scratch_dir, "land"), Path(scratch_dir, "shared")
    table, archive = land / "requests.parquet", Path(scratch_dir, "archive")
    for d in (table, archive, shared):
        d.mkdir(parents=True)
    read_table(spark, sf0001, "catalog_columns").write.parquet(str(land / "catalog_columns.parquet"))
    calls = read_table(spark, sf0001, "requests").dropDuplicates(["request_id"]).limit(80).toPandas().sort_values("request_id")
    calls["received_at"] = calls["received_at"].astype("datetime64[us]").dt.tz_localize("UTC")
    assert stream_once(land, shared) == (0, 0)  # nothing has landed yet
    calls[:50].to_parquet(table / "first.parquet")
    assert stream_once(land, shared) == (50, 50)
    (table / "first.parquet").rename(archive / "first.parquet")
    calls[50:].to_parquet(table / "second.parquet")
    assert stream_once(land, shared) == (80, 80)


def test_replaying_a_batch_from_other_records_leaves_only_those(spark, sf001, scratch_dir):
    records = read_table(spark, sf001, "stream_records")
    wh = Warehouse("replay_test", scratch_dir + "/replay_test")
    rows = lambda batch: {t: spark.table(wh.table(t)).where(F.col("batch_id") == batch).count() for t in ("events", "identifies", "rejects")}
    loading.replay_batch(records, wh, 8, "2026-11-06T00:00:00Z", "2026-11-07T00:00:00Z").collect()
    loading.replay_batch(records, wh, 7, "2026-11-02T00:00:00Z", "2026-11-05T00:00:00Z").collect()
    other = rows(8)
    outcomes = loading.replay_batch(records, wh, 7, "2026-11-09T00:00:00Z", "2026-11-10T00:00:00Z").collect()
    expected = {"event": 0, "identify": 0, "other": 0} | {r.outcome: r.rows for r in outcomes if r.outcome in ("event", "identify")}
    found = rows(7)
    assert (found["events"], found["identifies"]) == (expected["event"], expected["identify"]) and rows(8) == other
    # the tables' folders hold no old rows either
    for name in ("events", "identifies", "rejects"):
        spark.sql(f"DROP TABLE {wh.table(name)}")
    ensure_tables(spark, wh)
    assert rows(7) == found and rows(8) == other


def test_input_folders_of_the_same_name_have_tables_of_their_own(spark):
    assert queries.job_warehouse(spark, "/a/land", "x") != queries.job_warehouse(spark, "/b/land", "x")


@pytest.mark.parametrize("name", ["requests", "stream_records", "client_actions"])
def test_small_files_share_a_micro_batch(spark, sf0001, scratch_dir, name):
    rows, sizes = read_table(spark, sf0001, name), []
    rows.repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    stream = read_stream(spark, scratch_dir, name).writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
    stream.option("checkpointLocation", f"{scratch_dir}/progress").trigger(availableNow=True).start().awaitTermination()
    assert sizes == [rows.count()]
