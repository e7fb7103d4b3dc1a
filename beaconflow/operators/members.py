"""What members will do next and what they buy together.

Both reports first reduce the events to one row per member and visit, or per
basket and product, so that a busy member or a popular product is spread over
many tasks before anything is joined.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timestamps import utc_day
from .analytics import ADDED_TO_CART, ORDER_COMPLETED, without_batch_copies

#: Points at which the share of a member's visits with an order is weighed, denser near 0.
SHARE_STEPS = 60


def default_cutoff(events: DataFrame, days_before: int = 9) -> dt.datetime | None:
    """00:00 UTC ``days_before`` days before the day of the last event; None for a table without events."""
    last = events.agg(F.date_sub(utc_day(F.max("event_time")), days_before)).first()[0]
    return last and dt.datetime.combine(last, dt.time(), dt.timezone.utc)


def member_habits(events: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Per member with an event before ``cutoff``: visits, visits with an order, orders, days since the first event.

    A visit is a session, or a day where the session is not known. Copies of an order count once.
    """
    before = events.where(F.col("event_time") < F.lit(cutoff))
    is_order = F.col("event_type") == ORDER_COMPLETED
    visits = before.groupBy("user_id", "session_id", F.when(F.col("session_id").isNull(), utc_day("event_time")).alias("day")).agg(
        F.coalesce(F.max(is_order), F.lit(False)).alias("ordered"), F.min("event_time").alias("start"))
    members = visits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if("ordered").alias("order_visits"),
        (F.datediff(F.lit(cutoff.date()), utc_day(F.min("start"))) + F.lit(1)).cast("long").alias("days"))
    orders = without_batch_copies(before.where(is_order)).groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"))
    return members.join(orders, "user_id", "left").withColumn("orders", F.coalesce("orders", F.lit(0)).cast("long"))


def _spread(habits: DataFrame) -> tuple[float, float, float, float]:
    """Shapes of how visit rates (gamma) and order shares (beta) vary between members, from sums of whole numbers.

    Sums of whole numbers don't depend on the order of rows, so equal input gives equal chances.
    """
    v, k, t = (F.col(c).cast("decimal(18,0)") for c in ("visits", "order_visits", "days"))
    sums = habits.agg(*[
        F.coalesce(F.sum(x), F.lit(0)).cast("double").alias(name)
        for name, x in {"v": v, "k": k, "t": t, "vv": v * v, "vt": v * t, "tt": t * t, "kk": k * k, "kv": k * v}.items()
    ]).first()
    if not sums["v"]:
        return 1.0, 1.0, 1.0, 1.0
    rate = sums["v"] / sums["t"]
    variance = (sums["vv"] - 2 * rate * sums["vt"] + rate * rate * sums["tt"] - sums["v"]) / sums["tt"]
    variance = max(variance, 0.01 * rate * rate)
    share = min(max(sums["k"] / sums["v"], 0.5 / (sums["v"] + 1)), 1 - 0.5 / (sums["v"] + 1))
    scatter = (sums["kk"] - 2 * share * sums["kv"] + share * share * sums["vv"]) / (share * (1 - share)) - sums["v"]
    alike = min(max(scatter / max(sums["vv"] - sums["v"], 1.0), 0.01), 0.9)
    strength = 1 / alike - 1
    return rate * rate / variance, rate / variance, share * strength, (1 - share) * strength


def order_likelihood(events: DataFrame, cutoff: dt.datetime | None = None, horizon_days: int = 10) -> DataFrame:
    """Chance that each member orders within ``horizon_days`` from ``cutoff``, learned from the events before it.

    Members differ in how often they visit and in how many visits end with an
    order. Both spreads are learned from all members; a member's own history
    then moves their chance away from the average, the more the longer it is.
    Returns ``user_id``, ``orders`` before the cutoff and ``likelihood``.
    """
    cutoff = cutoff or default_cutoff(events) or dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    habits = member_habits(events, cutoff)
    shape, pace, ordered, left = _spread(habits)
    points = [((i + 0.5) / SHARE_STEPS) ** 2 for i in range(SHARE_STEPS)]

    def each_point(value) -> Column:
        return F.array(*[value(p) for p in points])

    def total(values) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    # weight of each share: its chance under the history; the steps' widths grow with the root of the share
    weights = each_point(lambda p: (F.col("order_visits") + F.lit(ordered - 0.5)) * F.lit(math.log(p))
                         + (F.col("visits") - F.col("order_visits") + F.lit(left - 1)) * F.lit(math.log1p(-p)))
    none = each_point(lambda p: F.pow(
        (F.col("days") + F.lit(pace)) / (F.col("days") + F.lit(pace + horizon_days * p)), F.col("visits") + F.lit(shape)))
    return (
        habits.withColumn("w", weights)
        .withColumn("w", F.transform("w", lambda x: F.exp(x - F.array_max("w"))))
        .withColumn("quiet", total(F.zip_with("w", none, lambda a, b: a * b)) / total(F.col("w")))
        .select("user_id", "orders", F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - F.col("quiet"))).alias("likelihood"))
    )


def products_together(events: DataFrame) -> DataFrame:
    """Pairs of products that share a basket, and how much more often than by chance (``lift``).

    A basket is a session with a product in the cart; products are compared
    in upper case without outer spaces. The pairs of one basket are joined by
    its session, and only counts of pairs go on from there.
    """
    product = F.upper(F.trim("sku"))
    items = events.where(
        (F.col("event_type") == ADDED_TO_CART) & F.col("session_id").isNotNull() & (product != "")
    ).select("session_id", product.alias("sku")).distinct()
    totals = items.groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        items.withColumnRenamed("sku", "sku_a").join(items.withColumnRenamed("sku", "sku_b"), "session_id")
        .where(F.col("sku_a") < F.col("sku_b"))
        .groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("baskets"))
    )
    all_baskets = items.agg(F.count_distinct("session_id")).first()[0]
    return (
        pairs.join(totals.select(F.col("sku").alias("sku_a"), F.col("n").alias("baskets_a")), "sku_a")
        .join(totals.select(F.col("sku").alias("sku_b"), F.col("n").alias("baskets_b")), "sku_b")
        .select("sku_a", "sku_b", "baskets", "baskets_a", "baskets_b",
                (F.col("baskets").cast("double") * all_baskets
                 / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"))
    )
