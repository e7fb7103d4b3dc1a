"""Identity stitching: resolve every id to its final id through chains of identifies.

Each id maps to at most one newer id (its latest identify), so the ids form
a functional graph: following the map either ends at an id with no mapping
or enters a cycle. Instead of walking step by step (as many joins as the
longest chain, or a depth cap that silently truncates), the resolution uses
pointer doubling: round ``k`` knows where ``2**k`` steps lead, and the rounds
end when all ids have settled. Their number follows the logarithm of the
longest chain or cycle, not the number of ids.
Every round is written to the shared checkpoint folder and read back, which
cuts both lineage and plan growth between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir, materialize
from .analytics import FUNNEL_STEPS, funnel_conversion


def identity_links(identifies: DataFrame) -> DataFrame:
    """``(user_id, next_id)``: each id's latest change by event time.

    Links are rows whose ``new_user_id`` is non-empty and differs from
    ``prev_user_id``; ties on time go to the greatest new id.
    """
    links = identifies.where(
        F.col("new_user_id").isNotNull() & (F.col("new_user_id") != "")
        & F.col("prev_user_id").isNotNull() & (F.col("prev_user_id") != "")
        & (F.col("new_user_id") != F.col("prev_user_id"))
    )
    latest = F.max(F.struct("event_time", "new_user_id"))
    return links.groupBy(F.col("prev_user_id").alias("user_id")).agg(latest["new_user_id"].alias("next_id"))


def identity_stitching(identifies: DataFrame) -> DataFrame:
    """``(user_id, canonical_id, hops)`` for every non-empty id seen in identifies.

    ``canonical_id`` is where the chain ends, or the least id (binary order)
    of the cycle it enters; ``hops`` counts map steps to the first arrival
    at it.
    """
    checkpoint_dir(identifies.sparkSession)
    ids = (
        identifies.select(F.explode(F.array("prev_user_id", "new_user_id")).alias("user_id"))
        .where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
        .distinct()
    )
    links = identity_links(identifies)
    # step(x): the next id, or x itself when the chain ends there
    step = materialize(
        ids.join(links, "user_id", "left").select("user_id", F.coalesce("next_id", "user_id").alias("to")),
        "identity-step",
    )
    # jump k: where 2^k steps lead, and the least id among those steps. The
    # canonical id is the least one seen from there, once it is the same for
    # every id and its next one: then each cycle agrees on its least id, and a
    # chain's end is a cycle of one.
    jump = step.select("user_id", F.col("to").alias("next"), "to", F.least("user_id", "to").alias("low"))
    jumps, settled = [jump], False
    while not settled:
        jump = materialize(jump.alias("a").join(jump.alias("b"), F.col("a.to") == F.col("b.user_id")).select(
            "a.user_id", "a.next", "b.to",
            F.least(F.col("a.low"), F.col("b.low")).alias("low"),
            F.col("b.low").alias("canonical_id"),
        ), "identity-jump")
        jumps.append(jump)
        settled = jump.alias("a").join(jump.alias("b"), F.col("a.next") == F.col("b.user_id")).where(
            F.col("a.canonical_id") != F.col("b.canonical_id")).isEmpty()
    canon = jump.select("user_id", "canonical_id")

    # hops by binary lifting: first[k](x) = least i < 2^k with step^i(x) = canonical(x)
    first = canon.select("user_id", "canonical_id",
                         F.when(F.col("user_id") == F.col("canonical_id"), F.lit(0)).alias("hops"))
    for k in range(1, len(jumps) + 1):
        half = 1 << (k - 1)
        moved = jumps[k - 1].select("user_id", F.col("to").alias("mid"))
        later = first.select(F.col("user_id").alias("mid"), F.col("hops").alias("later_hops"))
        first = materialize(
            first.join(moved, "user_id").join(later, "mid")
            .select("user_id", "canonical_id",
                    F.coalesce(F.col("hops"), F.col("later_hops") + F.lit(half)).alias("hops")),
            "identity-hops",
        )
    return first.select("user_id", "canonical_id", F.col("hops").cast("int").alias("hops"))


def stitched_users(events: DataFrame, identities: DataFrame) -> DataFrame:
    """Events per person, where a person is the canonical id of a user id.

    Events are first reduced to one row per ``user_id`` (a partial
    aggregation, so a hot user costs one row per task); only that per-id
    summary is joined with the identity map.
    """
    per_id = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    mapped = per_id.join(identities.select("user_id", "canonical_id"), "user_id", "left").withColumn(
        "person_id", F.coalesce("canonical_id", "user_id"))
    return mapped.groupBy("person_id").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count("user_id").alias("ids"),
        F.min("first_event_time").alias("first_event_time"),
        F.max("last_event_time").alias("last_event_time"),
    )


def stitched_funnel(events: DataFrame, identities: DataFrame) -> DataFrame:
    """Persons reaching each funnel step, so that signing in on the way doesn't lose anybody.

    Only the distinct times of funnel events are joined with the identity map.
    """
    steps = events.where(F.col("event_type").isin(*FUNNEL_STEPS)).select("user_id", "event_type", "event_time").distinct()
    persons = steps.join(identities.select("user_id", "canonical_id"), "user_id", "left").select(
        F.coalesce("canonical_id", "user_id").alias("user_id"), "event_type", "event_time")
    return funnel_conversion(persons).withColumnRenamed("users", "persons")
