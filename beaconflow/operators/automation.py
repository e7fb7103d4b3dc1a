"""Sessions run by scripts, learned from what reviewers decided.

Scripts differ from people in pace more than in volume: their pauses are
short and even, they hardly go back to a page, and they seldom touch forms
and buttons. A logistic regression weighs these signs by reviewed sessions; a few wrong verdicts do little
harm, since no single session decides a weight.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import web
from ..functions.timestamps import seconds_between, utc_hour
from .analytics import PAGEVIEW

SIGNS = ("log_events", "log_pause", "pause_spread", "path_share", "pageview_share", "hours", "crawler", "without_pause")


def session_signs(events: DataFrame) -> DataFrame:
    """Pace and navigation of every session, one row per non-null ``session_id``.

    Pauses are taken between events within one UTC hour, so that a session
    that never ends is spread over its hours. Repeated rows count once.
    """
    rows = events.where(F.col("session_id").isNotNull()).select(
        "session_id", "event_time", "event_type", "path",
        F.coalesce(web.browser_family("user_agent") == "Bot", F.lit(False)).alias("crawler"),
        utc_hour("event_time").alias("hour"),
    ).distinct()
    in_hour = Window.partitionBy("session_id", "hour").orderBy("event_time", "event_type", "path")
    pause = F.log(seconds_between("event_time", F.lag("event_time").over(in_hour)) + 0.1)
    return (
        rows.withColumn("pause", pause)
        .groupBy("session_id").agg(
            F.count(F.lit(1)).alias("events"),
            F.avg("pause").alias("log_pause"),
            F.stddev_pop("pause").alias("pause_spread"),
            F.count_distinct("path").alias("paths"),
            F.count_if(F.col("event_type") == PAGEVIEW).alias("pageviews"),
            F.count_distinct("hour").alias("hour_count"),
            F.max("crawler").cast("double").alias("crawler"))
        .select(
            "session_id", "events",
            F.log("events").alias("log_events"),
            F.coalesce("log_pause", F.lit(2.0)).alias("log_pause"),
            F.coalesce("pause_spread", F.lit(0.0)).alias("pause_spread"),
            (F.col("paths") / F.col("events")).alias("path_share"),
            (F.col("pageviews") / F.col("events")).alias("pageview_share"),
            F.log(F.col("hour_count").cast("double")).alias("hours"),
            "crawler",
            F.col("log_pause").isNull().cast("double").alias("without_pause"))
    )


def learn(signs: DataFrame, reviews: DataFrame) -> PipelineModel | None:
    """Fit the weights of the signs to reviewed sessions (``session_id``, ``automated``).

    Returns None unless both verdicts occur among the sessions at hand.
    """
    reviewed = signs.join(
        reviews.where(F.col("automated").isNotNull()).select("session_id", F.col("automated").cast("double").alias("label")),
        "session_id")
    if reviewed.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(SIGNS), outputCol="raw_signs"),
        StandardScaler(inputCol="raw_signs", outputCol="scaled_signs", withMean=True),
        LogisticRegression(featuresCol="scaled_signs", regParam=0.01, probabilityCol="chances"),
    ]).fit(reviewed)


def automated_sessions(events: DataFrame, reviews: DataFrame) -> DataFrame:
    """Chance that each session is run by a script: ``session_id``, ``events``, ``score`` from 0 to 1.

    ``score`` is null if there is nothing to learn from: no reviewed session, or the same verdict for all.
    """
    signs = session_signs(events)
    model = learn(signs, reviews)
    if model is None:
        return signs.select("session_id", "events", F.lit(None).cast("double").alias("score"))
    return model.transform(signs).select("session_id", "events", vector_to_array("chances")[1].alias("score"))
