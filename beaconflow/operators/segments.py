"""Behaviour segments of users and automated-traffic scores of sessions.

Both start from one partial aggregation per user or per session, so their
cost is one shuffle of the events; the segmentation then trains Spark ML's
k-means on the (much smaller) per-user feature table.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import web
from ..functions.timestamps import seconds_between, utc_day
from ..session import materialize, temporary_tables
from .analytics import ORDER_COMPLETED, PAGEVIEW

SEGMENT_FEATURES = ("active_days", "sessions", "events_per_session", "orders")


def user_features(events: DataFrame) -> DataFrame:
    """Visit frequency, depth and purchases per user id."""
    per_user = events.groupBy("user_id").agg(
        F.count_distinct(utc_day("event_time")).alias("active_days"),
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == ORDER_COMPLETED).alias("orders"),
    )
    return per_user.withColumn(
        "events_per_session", F.col("events") / F.greatest(F.col("sessions"), F.lit(1)))


def _rounded_log(name: str) -> Column:
    return F.round(F.log1p(F.col(name).cast("double")), 1)


def user_segments(events: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster users on log-scaled, standardised behaviour features.

    Users with equal rounded features count as one weighted point. The points
    are few, and they reach k-means in a fixed order, so the segments depend
    neither on how the events are partitioned nor on shuffle settings.
    Returns ``user_id``, the features and ``segment`` (0..k-1, by rising
    events per session at the segment's centre).
    """
    logs = [f"_l_{c}" for c in SEGMENT_FEATURES]
    users = user_features(events).select(
        "user_id", *SEGMENT_FEATURES, *[_rounded_log(c).alias(f"_l_{c}") for c in SEGMENT_FEATURES])
    result = ("user_id", *SEGMENT_FEATURES)
    with temporary_tables(events.sparkSession):
        points = materialize(
            users.groupBy(*logs).agg(F.count(F.lit(1)).cast("double").alias("_users")).coalesce(1).sortWithinPartitions(*logs),
            "segment-points").coalesce(1).sortWithinPartitions(*logs)
        total, *moments = points.agg(
            F.sum("_users"),
            *[F.sum(F.col("_users") * F.col(c)) for c in logs],
            *[F.sum(F.col("_users") * F.col(c) * F.col(c)) for c in logs]).first()
        if not total:
            return users.select(*result, F.lit(None).cast("int").alias("segment"))
        means = [m / total for m in moments[:len(logs)]]
        spreads = [max(s / total - m * m, 0.0) ** 0.5 or 1.0 for m, s in zip(means, moments[len(logs):])]
        scaled = [((F.col(c) - m) / s).alias(c) for c, m, s in zip(logs, means, spreads)]
        assembler = VectorAssembler(inputCols=logs, outputCol="_features")
        model = KMeans(featuresCol="_features", predictionCol="_cluster", weightCol="_users", k=k, seed=seed).fit(
            assembler.transform(points.select("_users", *scaled)))
    depth = SEGMENT_FEATURES.index("events_per_session")
    centers = [tuple(c) for c in model.clusterCenters()]
    ranks = {c: i for i, c in enumerate(sorted(range(len(centers)), key=lambda c: (centers[c][depth], centers[c])))}
    segment = F.element_at(F.array(*[F.lit(ranks[c]) for c in range(len(centers))]), F.col("_cluster") + 1)
    return model.transform(assembler.transform(users.select(*result, *scaled))).select(*result, segment.alias("segment"))


def bot_traffic_scores(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Likelihood in [0, 1] that a session is automated traffic.

    Signals: a crawler or monitor user agent, an empty agent, a high event
    rate, very few distinct pages over many events, and an IP sending a large
    share of all API calls.
    """
    sessions = events.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == PAGEVIEW).alias("pageviews"),
        F.count_distinct("path").alias("distinct_paths"),
        F.min("event_time").alias("_start"),
        F.max("event_time").alias("_end"),
        F.max(web.browser_family("user_agent") == "Bot").alias("agent_bot"),
        F.max(F.coalesce(F.col("user_agent"), F.lit("")) == "").alias("agent_empty"),
        F.max("ip_address").alias("ip_address"),
    )
    calls = requests.dropDuplicates(["request_id"]).groupBy("source_ip").agg(F.count(F.lit(1)).alias("ip_requests"))
    total = calls.agg(F.sum("ip_requests")).first()[0] or 1
    minutes = F.greatest(seconds_between("_end", "_start") / 60.0, F.lit(1.0))
    scored = (
        sessions.join(calls, sessions["ip_address"] == calls["source_ip"], "left")
        .withColumn("events_per_minute", F.col("events") / minutes)
        .withColumn("ip_requests", F.coalesce("ip_requests", F.lit(0)))
    )
    score = (
        F.when(F.col("agent_bot"), 0.5).otherwise(0.0)
        + F.when(F.col("agent_empty"), 0.15).otherwise(0.0)
        + F.when(F.col("events_per_minute") > 10, 0.15).otherwise(0.0)
        + F.when((F.col("events") >= 20) & (F.col("distinct_paths") <= F.col("events") * 0.1), 0.1).otherwise(0.0)
        + F.when(F.col("ip_requests") > F.lit(total) * 0.01, 0.1).otherwise(0.0)
    )
    return scored.select(
        "session_id", "user_id", "events", "pageviews", "distinct_paths", "events_per_minute",
        "agent_bot", "ip_requests", F.least(score, F.lit(1.0)).alias("score"),
    )
