"""The funnel by person, long id chains, and estimated top pages, each against plain Python."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from beaconflow.operators import analytics, identity
from beaconflow.plans import queries as jobs
from beaconflow.sources.tables import read_table

START = datetime(2026, 11, 1)
LINK = "prev_user_id string, new_user_id string, event_time timestamp"


def test_signing_in_keeps_a_person_in_the_funnel(spark):
    # made-up events: one person signs in before paying, another never does
    names = analytics.FUNNEL_STEPS
    rows = [("anon" if i < 2 else "acct", name, START + timedelta(hours=i)) for i, name in enumerate(names)]
    events = spark.createDataFrame(rows + [("other", names[0], START)], "user_id string, event_type string, event_time timestamp")
    links = spark.createDataFrame([("anon", "acct", START)], LINK)
    found = identity.stitched_funnel(events, identity.identity_stitching(links)).orderBy("step").collect()
    assert [(r["event_type"], r["persons"], r["conversion"]) for r in found] == [
        (names[0], 2, 1.0), (names[1], 1, 0.5), (names[2], 1, 0.5), (names[3], 1, 0.5)]


def test_without_links_persons_are_users(spark, sf0001):
    events = read_table(spark, sf0001, "tracked_events")
    nobody = identity.identity_stitching(spark.createDataFrame([], LINK))
    by_person = identity.stitched_funnel(events, nobody).orderBy("step").collect()
    assert [tuple(r) for r in by_person] == [tuple(r) for r in analytics.funnel_conversion(events).orderBy("step").collect()]


def test_chains_and_cycles_of_many_lengths(spark):
    # made-up ids: chains, a cycle, and chains that run into it and hold smaller ids than it does
    step = {f"c{i}": f"c{i + 1}" for i in range(21)}
    step |= {f"m{i}": f"m{(i + 1) % 11}" for i in range(11)} | {"a1": "a2", "a2": "a3", "a3": "m7", "x": "y", "y": "x"}
    links = spark.createDataFrame([(a, b, START) for a, b in step.items()], LINK)
    expected = set()
    for user in {*step, *step.values()}:
        walk = [user]
        while walk[-1] in step and step[walk[-1]] not in walk:
            walk.append(step[walk[-1]])
        last = walk[-1]
        canonical = min(walk[walk.index(step[last]):]) if last in step else last
        expected.add((user, canonical, walk.index(canonical)))
    assert {tuple(r) for r in identity.identity_stitching(links).collect()} == expected


def test_top_paths_keep_their_bounds(spark, sf001):
    events = read_table(spark, sf001, "tracked_events")
    paths = events.where("event_type = 'Pageview' and path is not null").select("path").toPandas()["path"]
    true, n = Counter(paths), len(paths)
    found = {r["path"]: r["views_estimate"] for r in jobs.approx_top_paths(spark, sf001).collect()}
    assert {p for p, views in true.items() if views >= 0.01 * n} <= set(found)
    assert all(true[p] >= 0.005 * n and abs(v - true[p]) <= 0.001 * n for p, v in found.items())
    assert analytics.approx_top_paths(events.limit(0)).count() == 0
