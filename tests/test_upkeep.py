"""Published versions, removing copies, erasing people, typed properties and daily activity.

All rows here are made up for the tests.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from beaconflow.plans import queries as jobs
from beaconflow.plans import upkeep
from beaconflow.plans.versions import publish, published_version, unused_folders, versions
from beaconflow.plans.warehouse import Warehouse


@pytest.fixture
def wh(scratch_dir) -> Warehouse:
    return Warehouse("wh_" + os.path.basename(scratch_dir).replace("-", "_").lower(), os.path.join(scratch_dir, "wh"))


def events(spark, rows):
    """(day of November, user, sku, batch)"""
    made = spark.createDataFrame(rows, "d int, user_id string, sku string, batch_id bigint")
    time = F.timestamp_seconds(F.lit(1_793_491_200) + F.col("d") * 86_400)
    return made.select(time.alias("event_time"), "user_id", "sku", "batch_id", F.make_date(F.lit(2026), F.lit(11), F.col("d") + 1).alias("day"))


def identifies(spark, rows):
    """(day of November, previous id, new id, batch)"""
    made = spark.createDataFrame(rows, "d int, prev_user_id string, new_user_id string, batch_id bigint")
    time = F.timestamp_seconds(F.lit(1_793_491_200) + F.col("d") * 86_400)
    return made.select(time.alias("event_time"), "prev_user_id", "new_user_id", "batch_id",
                       F.make_date(F.lit(2026), F.lit(11), F.col("d") + 1).alias("day"))


def contents(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_a_version_keeps_the_folders_of_other_days(spark, wh):
    publish(events(spark, [(d, f"u{d}", None, 0) for d in range(3)]), wh, "events")
    reader = spark.table(wh.table("events"))
    before = contents(reader)
    files = set(reader.inputFiles())
    day = reader.where("user_id = 'u1'").first()["day"]

    publish(events(spark, [(1, "new", None, 1)]), wh, "events", [day])
    now = spark.table(wh.table("events"))
    assert {r["user_id"] for r in now.collect()} == {"u0", "new", "u2"}
    assert len(files & set(now.inputFiles())) == 2
    assert contents(reader) == before  # a query that started earlier still has its rows
    assert len(unused_folders(spark, wh, "events")) == 1

    publish(events(spark, []), wh, "events", [day])
    assert {r["user_id"] for r in spark.table(wh.table("events")).collect()} == {"u0", "u2"}


def test_readers_see_the_old_version_until_the_switch(spark, wh, monkeypatch):
    publish(events(spark, [(0, "a", None, 0), (1, "b", None, 0)]), wh, "events")
    seen, run = [], spark.sql

    def watched(statement, *more):
        seen.append(sorted(r["user_id"] for r in run(f"SELECT * FROM {wh.table('events')}").collect()))
        return run(statement, *more)

    monkeypatch.setattr(spark, "sql", watched)
    publish(events(spark, [(0, "c", None, 1), (1, "d", None, 1)]), wh, "events")
    monkeypatch.undo()
    assert len(seen) > 2 and all(s == ["a", "b"] for s in seen)
    assert sorted(r["user_id"] for r in spark.table(wh.table("events")).collect()) == ["c", "d"]


def test_one_copy_stays_in_the_first_batch(spark, wh):
    rows = [(0, "a", None, 3), (0, "a", None, 3), (0, "a", None, 1), (0, "a", "", 1), (0, "A", None, 1), (1, "b", "x", 2), (2, "c", "x", 5), (2, "c", "x", 4)]
    publish(events(spark, rows), wh, "events")
    publish(identifies(spark, [(0, "p", None, 1), (0, "p", None, 1)]), wh, "identifies")
    untouched = {f for f in spark.table(wh.table("events")).inputFiles() if "day=2026-11-02" in f}
    report = {(r.table_name, r.day.day, r.batch_id): (r.kept, r.removed) for r in upkeep.dedupe_events(spark, wh).collect()}
    assert report == {("events", 1, 1): (3, 0), ("events", 1, 3): (0, 2), ("events", 2, 2): (1, 0), ("events", 3, 4): (1, 0),
                      ("events", 3, 5): (0, 1), ("identifies", 1, 1): (1, 1)}
    left = spark.table(wh.table("events"))
    assert contents(left.select("user_id", "sku", "batch_id")) == Counter(
        [("a", None, 1), ("a", "", 1), ("A", None, 1), ("b", "x", 2), ("c", "x", 4)])
    assert untouched <= set(left.inputFiles())
    version = published_version(spark, wh, "events")
    assert all(r.removed == 0 for r in upkeep.dedupe_events(spark, wh).collect())
    assert published_version(spark, wh, "events") == version


def test_removed_rows_are_those_that_the_report_counts(spark, sf001):
    removed = jobs.dedupe_events(spark, sf001).where("table_name = 'events'").agg(F.sum("removed")).first()[0]
    assert removed == jobs.duplicate_events(spark, sf001).agg(F.sum(F.col("copies") - 1)).first()[0] > 0


def test_a_person_is_erased_under_every_id(spark, wh):
    publish(events(spark, [(0, u, None, 0) for u in ("a", "b", "c", "A", "z", "", "a")] + [(1, "z", None, 0), (2, "c", None, 1)]), wh, "events")
    publish(identifies(spark, [(0, "a", "b", 0), (1, "b", "c", 0), (1, "z", None, 0), (2, "y", "", 1), (2, "q", "r", 1)]), wh, "identifies")
    ids = spark.createDataFrame([("b",), (None,), ("",), ("nobody",)], "user_id string")
    report = {(r.table_name, r.day.day): (r.erased, r.kept) for r in upkeep.erase_persons(spark, wh, ids).collect()}
    assert report == {("events", 1): (4, 3), ("events", 2): (0, 1), ("events", 3): (1, 0),
                      ("identifies", 1): (1, 0), ("identifies", 2): (1, 1), ("identifies", 3): (0, 2)}
    for name, columns in (("events", ["user_id"]), ("identifies", ["prev_user_id", "new_user_id"])):
        table = spark.table(wh.table(name))
        in_files = spark.read.parquet(*table.inputFiles())
        assert not {v for c in columns for (v,) in in_files.select(c).collect()} & {"a", "b", "c"}
        assert versions(spark, wh, name) == [published_version(spark, wh, name)]
        assert unused_folders(spark, wh, name)
    assert all(r.erased == 0 for r in upkeep.erase_persons(spark, wh, ids).collect())


def test_those_identified_last_are_erased_by_default(spark, sf001):
    source = os.path.join(sf001, "identifies.parquet")
    canonical = {r.user_id: r.canonical_id for r in jobs.identity_stitching(spark, sf001).collect()}
    rows = spark.read.parquet(source).collect()
    last = max(r.day for r in rows)
    persons = {canonical.get(r.new_user_id, r.new_user_id) for r in rows if r.day == last and r.new_user_id}
    gone = lambda *ids: any(i and canonical.get(i, i) in persons for i in ids)
    stored = [("identifies", r.day, gone(r.prev_user_id, r.new_user_id)) for r in rows]
    stored += [("events", r.day, gone(r.user_id)) for r in spark.read.parquet(os.path.join(sf001, "tracked_events.parquet")).collect()]
    counts = Counter(stored)
    expected = {(name, day): (counts[name, day, True], counts[name, day, False]) for name, day, _ in stored}
    assert {(r.table_name, r.day): (r.erased, r.kept) for r in jobs.erase_persons(spark, sf001).collect()} == expected
    assert sum(e for e, _ in expected.values()) > 0


@pytest.mark.parametrize("texts, data_type, misfits", [
    (["1", " 2 ", "-0", "9223372036854775807", "", None], "bigint", {}),
    (["1"] * 9 + ["007"], "bigint", {"007"}),
    (["1"] * 8 + ["007", "x"], "string", {}),
    (["12.50", "1e3", "9223372036854775808", "5"], "double", {}),
    (["1.5"] * 18 + ["NaN", "1e999"], "double", {"NaN", "1e999"}),
    (["TRUE", "false\n"], "boolean", {}),
    (["1.", ".5", "+1", "١"], "string", {}),
    ([None, " "], "string", {}),
])
def test_types_of_properties(spark, wh, texts, data_type, misfits):
    rows = events(spark, [(0, "u", t, i) for i, t in enumerate(texts)]).withColumn("misfits", F.lit("taken"))
    found = {r.property: r for r in upkeep.type_properties(spark, wh, rows).collect()}
    assert (found["sku"].data_type, found["sku"].misfits) == (data_type, len(misfits))
    typed = spark.table(wh.table("typed_events"))
    assert typed.count() == len(texts) and dict(typed.dtypes)["sku"] == data_type
    assert {v for r in typed.collect() for v in r["misfits_"].values()} == set(misfits)
    if data_type != "string":
        filled = sum(bool(t and t.strip()) for t in texts)
        assert typed.where("sku is not null").count() == filled - len(misfits)


def test_daily_activity_is_the_same_for_any_number_of_runs(spark, sf001):
    once = contents(jobs.refresh_user_days(spark, sf001, runs=1))
    assert once == contents(jobs.refresh_user_days(spark, sf001, runs=7)) and once


def test_late_batches_leave_other_days_alone(spark, wh):
    table = events(spark, [(0, "a", None, 0), (1, "b", None, 0), (1, "b", None, 1), (1, "c", None, 1)]).withColumns(
        {"event_type": F.lit("Pageview"), "session_id": F.col("user_id")})
    upkeep.refresh_user_days(table, wh, F.col("batch_id") <= 0, F.col("batch_id") <= 0)
    first = set(spark.table(wh.table("user_days")).inputFiles())
    for _ in range(2):  # a repeated run changes nothing
        upkeep.refresh_user_days(table, wh, F.col("batch_id") <= 1, F.col("batch_id") == 1)
        now = spark.table(wh.table("user_days"))
        assert {(r.user_id, r.events, r.pageviews, r.sessions) for r in now.collect()} == {("a", 1, 1, 1), ("b", 1, 1, 1), ("c", 1, 1, 1)}
        assert [f for f in first & set(now.inputFiles()) if "day=2026-11-01" in f]
