"""Loads whose clients invent property names without limit, on rows made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from beaconflow.plans import warehouse
from beaconflow.plans.warehouse import MORE, Warehouse


def conformed(spark, rows: int, keys: int, start: int = 0):
    """``rows`` events with ``keys`` properties each that no other event has, and two that all have."""
    made = spark.range(start, start + rows).select(F.col("id").alias("i"), F.timestamp_seconds(F.lit(1_793_491_200) + F.col("id")).alias("t"))
    names = F.transform(F.sequence(F.lit(0), F.lit(keys - 1)), lambda k: F.concat(F.lit("key"), (F.col("i") * keys + k).cast("string")))
    pairs = F.map_from_arrays(names, F.transform(names, lambda n: F.concat(F.lit("v-"), n)))
    shared = F.create_map(F.lit("colour"), F.lit("red"), F.lit(MORE), F.when(F.col("i") % 2 == 0, F.lit("")))
    text = [F.lit(None).cast("string").alias(c) for c in warehouse.EVENT_BASE_COLUMNS if c not in warehouse.TIME_COLUMNS]
    return made.select(*[F.col("t").alias(c) for c in warehouse.TIME_COLUMNS], *text, F.map_concat(shared, pairs).alias("properties"))


def test_a_hundred_thousand_keys_share_a_bounded_number_of_columns(spark, scratch_dir):
    wh = Warehouse("wh_open", os.path.join(scratch_dir, "wh"))
    warehouse.ensure_tables(spark, wh)
    rows = conformed(spark, 2000, 50)
    added = warehouse.append_events(rows, wh, 0, max_columns=20)
    assert len(added) == 20 and "colour" in added and MORE not in added
    table = spark.table(wh.table("events"))
    assert dict(table.dtypes)[MORE] == "map<string,string>" and len(warehouse.property_columns(table)) == 20
    stored = warehouse.events_view(table).select(F.explode("properties").alias("k", "v"))
    sent = rows.select(F.explode("properties").alias("k", "v")).where("v is not null")
    assert stored.exceptAll(sent).isEmpty() and sent.exceptAll(stored).isEmpty()

    columns = table.columns  # the same batch again adds no rows and no columns
    assert warehouse.append_events(rows, wh, 0, max_columns=20) == []
    table = spark.table(wh.table("events"))
    assert table.columns == columns and table.count() == 2000

    counts = {r["property"]: (r["rows"], r["in_map"]) for r in warehouse.property_counts(table).collect()}
    assert len(counts) == 100_002 and counts["colour"] == (2000, False) and counts[MORE] == (1000, True)
    assert Counter(in_map for _, in_map in counts.values()) == {False: 20, True: 99_982}


def test_few_properties_need_no_map(spark, scratch_dir):
    wh = Warehouse("wh_few", os.path.join(scratch_dir, "wh"))
    warehouse.ensure_tables(spark, wh)
    rows = conformed(spark, 3, 2).withColumn("properties", F.map_filter("properties", lambda k, v: k != MORE))
    assert len(warehouse.append_events(rows, wh, 0)) == 7
    assert MORE not in spark.table(wh.table("events")).columns
    # the map comes with the first batch that needs it, also in compacted days
    warehouse.compact_days(spark, wh, "2026-11-30")
    warehouse.append_events(conformed(spark, 3, 2, start=100_000), wh, 1, max_columns=7)
    everything = warehouse.events_view(spark.table(wh.table("all_events"))).select(F.explode("properties").alias("k", "v"))
    assert everything.where("k = 'colour'").count() == 6
    assert everything.where("k like 'key%'").count() == 12
