"""Predictions are right on rows they weren't learned from, and don't depend on how the events are laid out."""

from __future__ import annotations

from datetime import timedelta

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from beaconflow.operators import automation, members, segments


def pairs_in_order(scored: list[tuple[float, bool]]) -> float:
    """Share of (true, false) pairs in which the true one has the higher score; ties count half."""
    yes = [s for s, label in scored if label]
    no = [s for s, label in scored if not label]
    return sum((a > b) + 0.5 * (a == b) for a in yes for b in no) / (len(yes) * len(no))


@pytest.fixture(scope="module")
def member_events(spark):
    return spark.read.parquet(str(data_root() / "sf0.1" / "member_events.parquet"))


def test_members_who_order_have_higher_likelihoods(spark, member_events):
    for days_before in (9, 14):
        cutoff = members.default_cutoff(member_events, days_before)
        buyers = {r[0] for r in member_events.where(
            (F.col("event_type") == "Order Completed") & (F.col("event_time") >= F.lit(cutoff))
            & (F.col("event_time") < F.lit(cutoff + timedelta(days=10)))).select("user_id").distinct().collect()}
        rows = members.order_likelihood(member_events, cutoff).collect()
        scored = [(r["likelihood"], r["user_id"] in buyers) for r in rows]
        assert all(0 <= s <= 1 for s, _ in scored)
        assert pairs_in_order(scored) >= 0.8
        assert abs(sum(s for s, _ in scored) / len(scored) - sum(b for _, b in scored) / len(scored)) < 0.1


def test_later_events_and_copies_leave_likelihoods_alone(spark, member_events):
    cutoff = members.default_cutoff(member_events)
    once = sorted(members.order_likelihood(member_events, cutoff).collect())
    before = member_events.where(F.col("event_time") < F.lit(cutoff))
    copied = before.unionByName(before.withColumn("batch_id", F.col("batch_id") + 1000)).repartition(13)
    assert sorted(members.order_likelihood(copied, cutoff).collect()) == once
    assert members.order_likelihood(member_events.limit(0)).collect() == []


def test_automated_sessions_are_told_from_people_on_held_out_reviews(spark):
    events, reviews = (spark.read.parquet(str(data_root() / "sf0.1" / f"{t}.parquet")) for t in ("site_events", "session_reviews"))
    held_out = F.crc32("session_id") % 3 == 0
    scores = automation.automated_sessions(events, reviews.where(~held_out))
    assert scores.count() == events.where("session_id IS NOT NULL").select("session_id").distinct().count()
    scored = [tuple(r) for r in scores.join(reviews.where(held_out), "session_id").select("score", "automated").collect()]
    assert pairs_in_order(scored) > 0.88  # about 3% of the verdicts are wrong
    unlearned = automation.automated_sessions(events, reviews.where("automated"))
    assert unlearned.where("score IS NOT NULL").isEmpty()


def test_segments_do_not_depend_on_partitioning(spark, sf001):
    events = spark.read.parquet(f"{sf001}/tracked_events.parquet")
    once = sorted(segments.user_segments(events).collect())
    assert {r["segment"] for r in once} == {0, 1, 2, 3}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert sorted(segments.user_segments(events.repartition(7, "path")).collect()) == once
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert segments.user_segments(events.limit(0)).collect() == []
