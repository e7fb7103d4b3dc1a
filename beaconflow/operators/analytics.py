"""Product-analytics reports over the loaded ``events`` table.

Every report takes the stored events DataFrame (base columns, custom
property columns, ``day`` and ``batch_id``) and returns a small result.
Aggregations are partial before their shuffle, so a hot user or session
costs one row per task; ordered work uses :mod:`.sequences`.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import web
from ..functions.text import normalized_term
from ..functions.timestamps import MICROS_PER_DAY, seconds_between, utc_day, utc_hour
from ..schemas import EVENT_BASE_COLUMNS, PARTITION_COLUMNS
from .sequences import adjacent_pairs

PAGEVIEW = "Pageview"
ADDED_TO_CART = "Added To Cart"
CHECKOUT_STARTED = "Checkout Started"
ORDER_COMPLETED = "Order Completed"
FUNNEL_STEPS = (PAGEVIEW, ADDED_TO_CART, CHECKOUT_STARTED, ORDER_COMPLETED)
FUNNEL_WINDOW_DAYS = 7


def custom_columns(events: DataFrame) -> list[str]:
    return [c for c in events.columns if c not in EVENT_BASE_COLUMNS and c not in PARTITION_COLUMNS]


def without_batch_copies(events: DataFrame) -> DataFrame:
    """Drop rows equal in every column except ``batch_id`` (replayed batches)."""
    cols = [c for c in events.columns if c != "batch_id"]
    return events.dropDuplicates(cols)


def _scalar_range(df: DataFrame, col: str):
    """Least and greatest value of one column (a single-row aggregate)."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return row["lo"], row["hi"]


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Events and distinct users per UTC day and exact event type."""
    return (
        events.groupBy(utc_day("event_time").alias("day"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
    )


def session_summary(events: DataFrame) -> DataFrame:
    """Start, end, length, size and entry/exit page of every session."""
    rows = events.where(F.col("session_id").isNotNull())
    first = F.min(F.struct("event_time", F.col("path").isNull().alias("_n"), "path"))
    last = F.max(F.struct("event_time", F.col("path").isNotNull().alias("_n"), "path"))
    return (
        rows.groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_type") == PAGEVIEW).alias("pageviews"),
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            first["path"].alias("entry_path"),
            last["path"].alias("exit_path"),
            F.count_distinct("user_id").alias("users"),
        )
        .withColumn("duration_seconds", seconds_between("end_time", "start_time"))
        .select("session_id", "events", "pageviews", "start_time", "end_time", "duration_seconds",
                "entry_path", "exit_path", "users")
    )


def funnel_conversion(events: DataFrame) -> DataFrame:
    """Users reaching each funnel step in order within seven days of their first Pageview.

    One row per user carries the time of every step reached so far; each
    further step joins that row once, and one aggregate counts them all.
    """
    steps = events.where(F.col("event_type").isin(*FUNNEL_STEPS)).select(
        "user_id", "event_type", F.col("event_time").alias("t")).distinct()
    last = len(FUNNEL_STEPS)
    reached = steps.where(F.col("event_type") == PAGEVIEW).groupBy("user_id").agg(F.min("t").alias("t1"))
    for i, name in enumerate(FUNNEL_STEPS[1:], start=2):
        deadline = F.timestamp_micros(F.unix_micros("t1") + F.lit(FUNNEL_WINDOW_DAYS * MICROS_PER_DAY))
        in_time = (F.col("t") >= F.col(f"t{i - 1}")) & (F.col("t") <= deadline)
        candidates = steps.where(F.col("event_type") == name).select("user_id", "t")
        reached = reached.join(candidates, "user_id", "left").groupBy(
            "user_id", *[f"t{k}" for k in range(1, i)]).agg(F.min(F.when(in_time, F.col("t"))).alias(f"t{i}"))
    total = reached.agg(*[F.count(f"t{i}").alias(f"n{i}") for i in range(1, last + 1)])
    counts = total.select(F.posexplode(F.array(*[f"n{i}" for i in range(1, last + 1)])).alias("step", "users")).withColumn(
        "step", F.col("step") + 1)
    names = F.create_map(*[x for i, n in enumerate(FUNNEL_STEPS, start=1) for x in (F.lit(i), F.lit(n))])
    first = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return counts.select(
        F.col("step").cast("int").alias("step"),
        names[F.col("step")].alias("event_type"),
        F.col("users").cast("bigint").alias("users"),
        F.when(F.first("users").over(first) > 0, F.col("users") / F.first("users").over(first)).alias("conversion"),
    )


def _user_days(events: DataFrame) -> DataFrame:
    return events.select("user_id", utc_day("event_time").alias("day")).distinct()


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Daily cohorts by first active day and how many return on each later day."""
    active = _user_days(events)
    first = active.groupBy("user_id").agg(F.min("day").alias("cohort_day"))
    _, last_day = _scalar_range(active, "day")
    retained = (
        active.join(first, "user_id")
        .withColumn("day_number", F.datediff("day", "cohort_day"))
        .groupBy("cohort_day", "day_number").agg(F.count(F.lit(1)).alias("retained_users"))
    )
    cohorts = first.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_size"))
    if last_day is None:
        grid = cohorts.withColumn("day_number", F.lit(0)).where(F.lit(False))
    else:
        grid = cohorts.withColumn(
            "day_number", F.explode(F.sequence(F.lit(0), F.datediff(F.lit(last_day), F.col("cohort_day")))))
    return (
        grid.join(retained, ["cohort_day", "day_number"], "left")
        .select(
            "cohort_day",
            F.col("day_number").cast("int").alias("day_number"),
            F.col("cohort_size").cast("bigint").alias("cohort_size"),
            F.coalesce("retained_users", F.lit(0)).cast("bigint").alias("retained_users"),
        )
        .withColumn("retention", F.col("retained_users") / F.col("cohort_size"))
    )


def property_breakdown(events: DataFrame) -> DataFrame:
    """Events and users for every non-null value of every custom property column."""
    custom = custom_columns(events)
    if not custom:
        return events.sparkSession.createDataFrame(
            [], "property string, value string, events bigint, users bigint")
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("property"), F.col(f"`{c}`").cast("string").alias("value")) for c in custom]))
    return (
        events.select("user_id", pairs.alias("p"))
        .where(F.col("p.value").isNotNull())
        .groupBy(F.col("p.property").alias("property"), F.col("p.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
    )


def _pageviews(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_type") == PAGEVIEW)


def top_pages(events: DataFrame, limit: int = 20) -> DataFrame:
    """The most viewed ``(host, path)`` pages by Pageview count."""
    pages = _pageviews(events).groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("users"))
    order = [F.col("views").desc(), F.col("host").asc_nulls_first(), F.col("path").asc_nulls_first()]
    top = pages.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "host", "path", "views", "users")


def referrer_breakdown(events: DataFrame) -> DataFrame:
    return (
        _pageviews(events).groupBy(web.referrer_host("referrer").alias("referrer_host"))
        .agg(F.count(F.lit(1)).alias("pageviews"), F.count_distinct("user_id").alias("users"))
    )


def browser_breakdown(events: DataFrame) -> DataFrame:
    return (
        events.groupBy(web.browser_family("user_agent").alias("family"), web.is_mobile_agent("user_agent").alias("mobile"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
    )


def page_transitions(events: DataFrame) -> DataFrame:
    """Counts of consecutive Pageview pairs within sessions."""
    views = (
        _pageviews(events).where(F.col("session_id").isNotNull())
        .select("session_id", "event_time", "path").distinct()
    )
    pairs = adjacent_pairs(
        views, "session_id", utc_hour("event_time"),
        [F.col("event_time"), F.col("path").isNotNull(), F.col("path")], "path",
    )
    return (
        pairs.groupBy(F.col("from_value").alias("from_path"), F.col("to_value").alias("to_path"))
        .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("session_id").alias("sessions"))
    )


def time_to_convert(events: DataFrame) -> DataFrame:
    """Per buyer, time from first Pageview to the first completed order at or after it."""
    first_view = _pageviews(events).groupBy("user_id").agg(F.min("event_time").alias("first_pageview_time"))
    orders = events.where(F.col("event_type") == ORDER_COMPLETED).select("user_id", "event_time")
    # one row per (user, order time) before the join keeps a hot user's side small
    orders = orders.distinct()
    first_order = (
        orders.join(first_view, "user_id")
        .where(F.col("event_time") >= F.col("first_pageview_time"))
        .groupBy("user_id", "first_pageview_time").agg(F.min("event_time").alias("first_order_time"))
    )
    return first_order.withColumn(
        "seconds_to_convert", seconds_between("first_order_time", "first_pageview_time"))


def new_vs_returning(events: DataFrame) -> DataFrame:
    active = _user_days(events)
    first = active.groupBy("user_id").agg(F.min("day").alias("first_day"))
    return (
        active.join(first, "user_id")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("active_users"),
             F.count_if(F.col("day") == F.col("first_day")).alias("new_users"))
        .withColumn("returning_users", F.col("active_users") - F.col("new_users"))
    )


def user_first_last_seen(events: DataFrame) -> DataFrame:
    last = F.max(F.struct("event_time", F.col("host").isNotNull().alias("_n"), "host"))
    return events.groupBy("user_id").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct(utc_day("event_time")).alias("active_days"),
        last["host"].alias("last_host"),
    )


def hourly_traffic(events: DataFrame) -> DataFrame:
    return (
        events.groupBy(utc_hour("event_time").alias("hour"), web.site_of_host("host").alias("site"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
    )


def _skew() -> Column:
    return seconds_between("server_event_time", "client_event_time")


def client_clock_skew(events: DataFrame) -> DataFrame:
    return (
        events.withColumn("_skew", _skew())
        .groupBy(utc_day("event_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.avg("_skew").alias("mean_skew"),
            F.min("_skew").alias("min_skew"),
            F.max("_skew").alias("max_skew"),
            F.count_if(F.col("_skew") > 3600).alias("queued"),
            F.count_if(F.col("_skew") < -60).alias("ahead"),
        )
    )


def late_arrivals(events: DataFrame, threshold_seconds: float = 86400.0) -> DataFrame:
    return events.withColumn("delay_seconds", _skew()).where(F.col("delay_seconds") > threshold_seconds).select(
        "user_id", "session_id", "event_type", "client_event_time", "server_event_time", "delay_seconds", "day")


def duplicate_events(events: DataFrame) -> DataFrame:
    """Groups of rows equal in every column except ``batch_id``."""
    cols = [c for c in events.columns if c != "batch_id"]
    return (
        events.groupBy(*[F.col(f"`{c}`") for c in cols])
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("batch_id").alias("batches"))
        .where(F.col("copies") > 1)
        .select("user_id", "session_id", "event_type", "event_time", "copies", "batches")
    )


_AMOUNT_DIGITS = r"\A[0-9]+\z"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def revenue_by_day(events: DataFrame) -> DataFrame:
    if "amount_cents" not in events.columns or "currency" not in events.columns:
        raise ValueError("revenue needs the amount_cents and currency columns")
    orders = without_batch_copies(events.where(F.col("event_type") == ORDER_COMPLETED))
    amount = F.col("amount_cents")
    good = F.coalesce(amount.rlike(_AMOUNT_DIGITS), F.lit(False))
    # amounts and sums beyond a bigint count as the largest one
    most = F.lit(2**63 - 1).cast("decimal(28,0)")
    cents = F.least(F.coalesce(amount.try_cast("decimal(28,0)"), most), most)
    return (
        orders.groupBy(utc_day("event_time").alias("day"), F.upper(_strip(F.col("currency"))).alias("currency"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.least(F.coalesce(F.sum(F.when(good, cents)), F.lit(0)), most).cast("bigint").alias("revenue_cents"),
            F.count_if(~good).alias("bad_amounts"),
        )
    )


def sessions_per_user(events: DataFrame) -> DataFrame:
    per_user = events.groupBy("user_id").agg(F.count_distinct("session_id").alias("sessions"))
    return per_user.groupBy("sessions").agg(F.count(F.lit(1)).alias("users"))


def bounce_rate(events: DataFrame) -> DataFrame:
    rows = without_batch_copies(events.where(F.col("session_id").isNotNull()))
    sessions = rows.groupBy("session_id").agg(
        F.min("event_time").alias("start"),
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("event_type") == PAGEVIEW).alias("any_view"),
    )
    bounced = (F.col("n") == 1) & F.col("any_view")
    return (
        sessions.groupBy(utc_day("start").alias("day"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(bounced).alias("bounced_sessions"))
        .withColumn("bounce_rate", F.col("bounced_sessions") / F.col("sessions"))
    )


def active_users_rolling(events: DataFrame) -> DataFrame:
    """DAU, WAU and MAU for every day from the first to the last, on trailing windows.

    A user counts in a window of ``n`` days from an active day until ``n`` days
    later, or until the next active day takes over. So each active day adds one
    on its day and takes one away at that end, and running sums over the days
    give the totals.
    """
    active = _user_days(events)
    first_day, last_day = _scalar_range(active, "day")
    spark = events.sparkSession
    if first_day is None:
        return spark.createDataFrame([], "day date, dau bigint, wau bigint, mau bigint")
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    windows = {"dau": 1, "wau": 7, "mau": 30}
    ends = [F.struct(F.least(F.date_add("day", n), F.col("following")).alias("day"), *[
        F.lit(-1 if other == name else 0).alias(other) for other in windows]) for name, n in windows.items()]
    start = F.struct("day", *[F.lit(1).alias(name) for name in windows])
    changes = active.withColumn("following", following).select(F.explode(F.array(start, *ends)).alias("c")).select("c.*")
    per_day = changes.groupBy("day").agg(*[F.sum(name).alias(name) for name in windows])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
    return days.join(per_day, "day", "left").select(
        "day", *[F.sum(F.coalesce(c, F.lit(0))).over(so_far).cast("bigint").alias(c) for c in windows])


def event_volume_anomalies(events: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Per day and type, the count against the previous seven days' mean and spread."""
    counts = events.groupBy(utc_day("event_time").alias("day"), "event_type").agg(F.count(F.lit(1)).alias("events"))
    first_day, last_day = _scalar_range(counts, "day")
    spark = events.sparkSession
    schema = ("day date, event_type string, events bigint, baseline_mean double, baseline_std double, "
              "z double, anomaly boolean")
    if first_day is None:
        return spark.createDataFrame([], schema)
    types = counts.select("event_type").distinct()
    grid = types.withColumn("day", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))))
    g, c = grid.alias("g"), counts.alias("c")
    filled = g.join(
        c, (F.col("g.day") == F.col("c.day")) & F.col("g.event_type").eqNullSafe(F.col("c.event_type")), "left"
    ).select("g.day", "g.event_type", F.coalesce("c.events", F.lit(0)).alias("events"))
    week = Window.partitionBy("event_type").orderBy("day").rowsBetween(-7, -1)
    scored = (
        filled.withColumn("_n", F.count(F.lit(1)).over(week))
        .withColumn("baseline_mean", F.when(F.col("_n") == 7, F.avg("events").over(week)))
        .withColumn("baseline_std", F.when(F.col("_n") == 7, F.stddev_pop("events").over(week)))
        .withColumn("z", F.when(F.col("baseline_std") > 0,
                                (F.col("events") - F.col("baseline_mean")) / F.col("baseline_std")))
        .withColumn("anomaly", F.coalesce(F.abs("z") > z_threshold, F.lit(False)))
    )
    return scored.select("day", "event_type", F.col("events").cast("bigint").alias("events"),
                         "baseline_mean", "baseline_std", "z", "anomaly")


FORM_FOCUSED = "Form Field Focused"
FORM_BLURRED = "Form Field Blurred"
FORM_SUBMITTED = "Form Submitted"


def form_engagement(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("session_id").isNotNull() & F.col("event_type").isin(FORM_FOCUSED, FORM_BLURRED, FORM_SUBMITTED))
    et = F.col("event_type")
    return rows.groupBy(utc_day("event_time").alias("day")).agg(
        F.count_distinct(F.when(et == FORM_FOCUSED, F.col("session_id"))).alias("focused_sessions"),
        F.count_distinct(F.when(et == FORM_SUBMITTED, F.col("session_id"))).alias("submitted_sessions"),
        F.count_if(et == FORM_FOCUSED).alias("focus_events"),
        F.count_if(et == FORM_BLURRED).alias("blur_events"),
        F.count_if(et == FORM_SUBMITTED).alias("submit_events"),
    )


def first_touch_attribution(events: DataFrame) -> DataFrame:
    """Credit each user to the campaign source of their first tagged Pageview."""
    if "utm_source" not in events.columns:
        source = F.lit(None).cast("string")
    else:
        source = F.lower(_strip(F.col("utm_source")))
    tagged = (F.col("event_type") == PAGEVIEW) & source.isNotNull() & (source != "")
    per_user = events.groupBy("user_id").agg(
        F.min(F.when(tagged, F.struct(F.col("event_time"), source.alias("s")))).alias("_first"),
        F.max(F.col("event_type") == ORDER_COMPLETED).alias("_buyer"),
    )
    return (
        per_user.groupBy(F.coalesce(F.col("_first.s"), F.lit("(none)")).alias("source"))
        .agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("_buyer")).alias("buyers"))
        .withColumn("conversion", F.col("buyers") / F.col("users"))
    )


def top_search_terms(events: DataFrame, limit: int = 50) -> DataFrame:
    if "search_query" not in events.columns:
        raise ValueError("search terms need the search_query column")
    rows = events.where((F.col("event_type") == "Search") & F.col("search_query").isNotNull())
    terms = rows.select("user_id", normalized_term(F.col("search_query")).alias("term")).where(F.col("term") != "")
    counted = terms.groupBy("term").agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("users"))
    order = [F.col("searches").desc(), F.col("term").asc()]
    top = counted.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "term", "searches", "users")


def cart_abandonment(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("session_id").isNotNull() & F.col("event_type").isin(ADDED_TO_CART, ORDER_COMPLETED))
    sessions = rows.groupBy("session_id").agg(
        F.min(F.when(F.col("event_type") == ADDED_TO_CART, F.col("event_time"))).alias("first_cart"),
        F.max(F.col("event_type") == ORDER_COMPLETED).alias("ordered"),
    ).where(F.col("first_cart").isNotNull())
    return (
        sessions.groupBy(utc_day("first_cart").alias("day"))
        .agg(F.count(F.lit(1)).alias("cart_sessions"), F.count_if(~F.col("ordered")).alias("abandoned_sessions"))
        .withColumn("abandonment_rate", F.col("abandoned_sessions") / F.col("cart_sessions"))
    )


def approx_distinct_users_daily(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per day (``rsd`` relative error)."""
    return events.groupBy(utc_day("event_time").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"))


def approx_clock_skew_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50/p90/p99 of client clock lag per day from one pass of a quantile sketch."""
    q = F.percentile_approx(_skew(), [0.5, 0.9, 0.99], accuracy)
    return events.groupBy(utc_day("event_time").alias("day")).agg(q.alias("_q")).select(
        "day", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_top_paths(events: DataFrame, support: float = 0.01, epsilon: float = 0.001) -> DataFrame:
    """Paths holding about ``support`` of Pageviews or more, with estimated view counts.

    One pass of a frequent-items sketch, whose size follows from ``epsilon``
    (the largest error, as a share of all views) and not from the number of
    paths. No path from ``support`` on is missed, and none below ``support -
    2 * epsilon`` is reported.
    """
    tracked = math.ceil(4 / epsilon)
    most = math.ceil(1 / (support - 2 * epsilon))
    views = _pageviews(events).where(F.col("path").isNotNull())
    sketch = views.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(path, {most}, {tracked})").alias("top"))
    return sketch.select("n", F.explode("top").alias("found")).where(
        F.col("found.count") >= F.lit(support - epsilon) * F.col("n")).select(
        F.col("found.item").alias("path"), F.col("found.count").cast("double").alias("views_estimate"))


def session_gap_split(events: DataFrame, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Visits within each session: a pause longer than ``gap`` begins a new one.

    Rows are first summed up per session and time slot as long as ``gap``. No
    pause inside a slot can split it, so only slots are put in order, and a
    session with very many events costs no more than its slots.
    """
    micros = gap // timedelta(microseconds=1)
    slots = events.where(F.col("session_id").isNotNull()).groupBy(
        "session_id", F.expr(f"(unix_micros(event_time) - pmod(unix_micros(event_time), {micros})) div {micros}").alias("slot")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"),
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == PAGEVIEW).alias("pageviews"))
    in_order = Window.partitionBy("session_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begun = slots.withColumn("begins", F.when(pause <= micros, 0).otherwise(1))
    return begun.withColumn("visit", F.sum("begins").over(in_order).cast("int")).groupBy("session_id", "visit").agg(
        F.min("first").alias("start_time"), F.max("last").alias("end_time"),
        F.sum("events").alias("events"), F.sum("pageviews").alias("pageviews"))
