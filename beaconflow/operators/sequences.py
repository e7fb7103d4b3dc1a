"""Ordered work inside a key (session, browser) without one task per key.

A window partitioned by a key puts all of that key's rows in one task, and
one bot session or probe user can hold a large share of all rows. These
helpers split every key into buckets (e.g. by hour), do the ordered work
inside ``(key, bucket)``, and stitch bucket boundaries through a small
summary table that holds one row per ``(key, bucket)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def adjacent_pairs(rows: DataFrame, key: str, bucket: Column, order: list[Column], value: str) -> DataFrame:
    """Every pair of consecutive rows within ``key`` in ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a key (an hour
    of the ordering time, for instance). Returns ``key, from_value,
    to_value``; a key with n rows yields n - 1 pairs.
    """
    staged = rows.select(F.col(key).alias("_key"), bucket.alias("_bucket"),
                         *[o.alias(f"_o{i}") for i, o in enumerate(order)], F.col(value).alias("_v"))
    order_cols = [F.col(f"_o{i}") for i in range(len(order))]
    inner = Window.partitionBy("_key", "_bucket").orderBy(*order_cols)
    within = (
        staged.withColumn("_next", F.lead("_v").over(inner))
        .withColumn("_is_last", F.lead(F.lit(1)).over(inner).isNull())
        .where(~F.col("_is_last"))
        .select(F.col("_key").alias(key), F.col("_v").alias("from_value"), F.col("_next").alias("to_value"))
    )
    # one summary row per (key, bucket): its first and last value in order
    ordered_struct = F.struct(*order_cols, F.col("_v").alias("v"))
    summary = staged.groupBy("_key", "_bucket").agg(
        F.min(ordered_struct)["v"].alias("_first"), F.max(ordered_struct)["v"].alias("_last"),
    )
    across = Window.partitionBy("_key").orderBy("_bucket")
    boundary = (
        summary.withColumn("_next_first", F.lead("_first").over(across))
        .withColumn("_has_next", F.lead(F.lit(1)).over(across).isNotNull())
        .where(F.col("_has_next"))
        .select(F.col("_key").alias(key), F.col("_last").alias("from_value"), F.col("_next_first").alias("to_value"))
    )
    return within.unionByName(boundary)


def carry_forward(rows: DataFrame, key: str, bucket: Column, order: Column, marker: Column, value: Column) -> DataFrame:
    """For each row, ``value`` of the latest *earlier* row in ``key`` where ``marker`` holds.

    Adds ``carried`` (NULL when no earlier marked row exists) and
    ``carried_found`` (whether one exists, so a carried NULL value can be
    told apart from none). ``bucket`` must be non-decreasing along ``order``.
    Earlier means strictly lower ``order``.
    """
    staged = rows.withColumn("_bucket", bucket).withColumn("_ord", order) \
        .withColumn("_mark", F.coalesce(marker, F.lit(False))).withColumn("_val", value)
    marked = F.when(F.col("_mark"), F.struct(F.col("_ord"), F.col("_val").alias("v")))
    inner = Window.partitionBy(F.col(key), F.col("_bucket")).orderBy("_ord") \
        .rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("_in_bucket", F.max(marked).over(inner))
    # latest marked row of each (key, bucket), then the latest from earlier buckets
    summary = staged.where(F.col("_mark")).groupBy(F.col(key), F.col("_bucket")).agg(
        F.max(F.struct(F.col("_ord"), F.col("_val").alias("v"))).alias("_bucket_last"))
    earlier = Window.partitionBy(F.col(key)).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    every_bucket = staged.select(F.col(key), F.col("_bucket")).distinct()
    all_buckets = every_bucket.join(summary.select(F.col(key), F.col("_bucket"), F.col("_bucket_last")),
                                    [key, "_bucket"], "left")
    all_buckets = all_buckets.withColumn(
        "_carry_in", F.max("_bucket_last").over(earlier)).select(key, "_bucket", "_carry_in")
    joined = staged.join(all_buckets, [key, "_bucket"], "left")
    best = F.coalesce(F.col("_in_bucket"), F.col("_carry_in"))
    return joined.withColumn("carried", best["v"]).withColumn("carried_found", best.isNotNull()) \
        .drop("_bucket", "_ord", "_mark", "_val", "_in_bucket", "_carry_in")
