"""Upkeep of the published ``events`` and ``identifies`` tables.

Removing what retried loads left behind, erasing people, giving custom
properties their types and keeping a daily summary up to date. Each job reads
the published tables, works out which days change, and publishes new contents
for those days alone (see :mod:`beaconflow.plans.versions`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.analytics import ORDER_COMPLETED, PAGEVIEW
from ..operators.identity import identity_stitching
from ..operators.properties import property_types, typed_events
from ..session import materialize
from .versions import forget_old_versions, publish
from .warehouse import TABLES, Warehouse, quote


def published(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    return spark.table(wh.table(name))


def changed_days(report: DataFrame, changed: str) -> list:
    """Days with a positive count; there are no more of them than days in the table."""
    return [r["day"] for r in report.where(F.col(changed) > 0).select("day").distinct().collect()]


# ---------------------------------------------------------------- extra copies

def split_copies(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that occur once, and one row for each distinct repeated row and batch.

    Rows are copies when they are equal in all columns but ``batch_id``. The
    second frame has ``n``, their number in the batch, and ``stays``: 1 in the
    first batch that has the row, else 0. Only hashes of whole rows are
    shuffled to find repeated ones; those alone are then compared in full.
    """
    same = [quote(c) for c in rows.columns if c != "batch_id"]
    keyed = rows.withColumn("_row_hash", F.xxhash64(*same))
    repeated = materialize(keyed.groupBy("day", "_row_hash").count().where("count > 1").select("day", "_row_hash"), "repeated-rows")
    once = keyed.join(repeated, ["day", "_row_hash"], "left_anti").select(*map(quote, rows.columns))
    groups = keyed.join(repeated, ["day", "_row_hash"], "left_semi").groupBy(*map(quote, rows.columns)).agg(F.count(F.lit(1)).alias("n"))
    first = F.min("batch_id").over(Window.partitionBy(*same))  # one row for each batch that has the copy
    return once, materialize(groups.withColumn("stays", (F.col("batch_id") == first).cast("bigint")), "row-copies")


def dedupe_table(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    """Publish a table with one copy of each row; ``day, batch_id, kept, removed`` for what it held."""
    rows = published(spark, wh, name)
    once, copies = split_copies(rows)
    gone = copies.groupBy("day", "batch_id").agg(F.sum(F.col("n") - F.col("stays")).alias("removed"))
    counts = rows.groupBy("day", "batch_id").agg(F.count(F.lit(1)).alias("n")).join(gone, ["day", "batch_id"], "left")
    removed = F.coalesce("removed", F.lit(0)).cast("bigint")
    report = materialize(counts.select("day", "batch_id", (F.col("n") - removed).alias("kept"), removed.alias("removed")), "dedupe-report")
    if days := changed_days(report, "removed"):
        stay = copies.where("stays = 1").select(*map(quote, rows.columns))
        publish(once.unionByName(stay).where(F.col("day").isin(days)), wh, name, days)
    return report


def dedupe_events(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Remove the extra rows of retried and replayed loads from both tables.

    One copy stays, in the first batch that has it. Returns ``table_name, day,
    batch_id, kept, removed`` for every day and batch there was before.
    """
    return reduce(DataFrame.unionByName, [
        dedupe_table(spark, wh, name).select(F.lit(name).alias("table_name"), "day", "batch_id", "kept", "removed") for name in TABLES])


# ---------------------------------------------------------------- erasing people

def latest_identified(identifies: DataFrame) -> DataFrame:
    """The ids (``user_id``) that people took on the last day of ``identifies``."""
    last = identifies.agg(F.max("day").alias("day"))
    ids = identifies.join(F.broadcast(last), "day").select(F.col("new_user_id").alias("user_id"))  # one row
    return ids.where("user_id <> ''").distinct()


def ids_of_persons(ids: DataFrame, identifies: DataFrame) -> DataFrame:
    """All ids (``user_id``) of the persons that ``ids`` belong to; an id that never changed stands for itself."""
    wanted = ids.select("user_id").where("user_id <> ''").distinct()
    known = identity_stitching(identifies)
    persons = known.join(wanted, "user_id", "left_semi").select("canonical_id").distinct()
    return materialize(known.join(persons, "canonical_id", "left_semi").select("user_id").unionByName(wanted).distinct(), "ids-to-erase")


def erase_persons(spark: SparkSession, wh: Warehouse, ids: DataFrame | None = None) -> DataFrame:
    """Erase the persons behind ``ids`` (column ``user_id``) from both tables, under every id they used.

    By default those whom :func:`latest_identified` names. The published
    tables have no file with an erased row, and earlier versions leave the
    catalog. Their files are for the storage to remove:
    :func:`beaconflow.plans.versions.unused_folders` names them.

    Returns ``table_name, day, erased, kept`` for every day there was before.
    """
    identifies = published(spark, wh, "identifies")
    gone = ids_of_persons(latest_identified(identifies) if ids is None else ids, identifies)
    reports = []
    for name, columns in (("events", ["user_id"]), ("identifies", ["prev_user_id", "new_user_id"])):
        rows = published(spark, wh, name)
        kept = rows
        for column in columns:
            erased = gone.select(F.col("user_id").alias("_erased_id"))
            kept = kept.join(erased, F.col(column) == F.col("_erased_id"), "left_anti")
        left = kept.groupBy("day").agg(F.count(F.lit(1)).alias("kept"))
        counts = rows.groupBy("day").agg(F.count(F.lit(1)).alias("n")).join(left, "day", "left").withColumn("kept", F.coalesce("kept", F.lit(0)))
        report = materialize(counts.select(F.lit(name).alias("table_name"), "day", (F.col("n") - F.col("kept")).alias("erased"), "kept"), "erase-report")
        if days := changed_days(report, "erased"):
            publish(kept.where(F.col("day").isin(days)), wh, name, days)
        forget_old_versions(spark, wh, name)
        reports.append(report)
    return reduce(DataFrame.unionByName, reports)


# ---------------------------------------------------------------- typed properties

def type_properties(spark: SparkSession, wh: Warehouse, events: DataFrame, name: str = "typed_events") -> DataFrame:
    """Publish ``events`` as table ``name`` with a fitting type for each custom property.

    A value that doesn't fit is null there, and its text is in the map
    column ``misfits`` of its row. Returns ``property, data_type, filled,
    misfits`` for every custom property.
    """
    types = materialize(property_types(events), "property-types")
    # one row for each column of the table
    publish(typed_events(events, {r["property"]: r["data_type"] for r in types.collect()}), wh, name)
    return types


# ---------------------------------------------------------------- daily activity of users

def user_days(events: DataFrame) -> DataFrame:
    """Activity of every user on each UTC day; rows equal in all but ``batch_id`` count once."""
    distinct = events.select(*[quote(c) for c in events.columns if c != "batch_id"]).distinct()
    return distinct.groupBy("day", "user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == PAGEVIEW).alias("pageviews"),
        F.count_if(F.col("event_type") == ORDER_COMPLETED).alias("orders"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def refresh_user_days(events: DataFrame, wh: Warehouse, arrived: Column, new: Column, name: str = "user_days") -> DataFrame:
    """Bring the published table of :func:`user_days` up to date with newly arrived batches.

    ``arrived`` picks the rows of all batches so far, ``new`` those of the
    batches since the last run. Days that have new rows are counted again from
    all their rows, so late rows and copies from other runs come out right
    and a repeated run changes nothing; all other days keep their files.
    """
    days = [r["day"] for r in events.where(new).select("day").distinct().collect()]
    return publish(user_days(events.where(arrived & F.col("day").isin(days))), wh, name, days, time_col=None)
