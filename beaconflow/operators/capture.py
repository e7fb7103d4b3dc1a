"""The tracker script's rules, applied to a logged table of browser actions.

One row of ``client_actions`` is one browser action (page load, history
navigation, form interaction, explicit ``track``/``identify`` call) within a
browser session (``client_id``, ordered by ``seq``). These operators derive
the calls the script would post: ids from cookies or generated, the user id
carried across identifies, page context from the URL, and the flat payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import web
from ..functions.jsonvalues import stringify_properties_json
from ..functions.timestamps import format_utc_millis
from ..functions.urls import page_location
from ..schemas import RESERVED_PROPERTY_KEYS
from .sequences import carry_forward

NAVIGATIONS = ("load", "popstate", "hashchange")
FORM_EVENTS = {"submit": "Form Submitted", "focus": "Form Field Focused", "blur": "Form Field Blurred"}
POSTING_ACTIONS = (*NAVIGATIONS, *FORM_EVENTS, "track", "identify")
# Rows per bucket of a browser session when carrying ids forward.
SEQ_BUCKET = 4096


def distinct_actions(actions: DataFrame) -> DataFrame:
    """One row per ``(client_id, seq)``; logged copies repeat the whole row."""
    return actions.dropDuplicates(["client_id", "seq"])


def reserved_key(properties: Column) -> Column:
    """First top-level key, in written order, that the script refuses."""
    keys = F.map_keys(F.from_json(properties, "map<string,string>"))
    return F.get(F.filter(keys, lambda k: k.isin(*RESERVED_PROPERTY_KEYS)), 0)


def check_reserved_keys(actions: DataFrame) -> DataFrame:
    return actions.where(F.col("action") == "track").select(
        "client_id", "seq", reserved_key(F.col("properties")).alias("reserved_key"),
    ).withColumn("rejected", F.col("reserved_key").isNotNull())


def stringify_properties(actions: DataFrame) -> DataFrame:
    rows = actions.where((F.col("action") == "track") & F.col("properties").isNotNull())
    s = stringify_properties_json(F.col("properties"))
    return rows.select("client_id", "seq", s.alias("_s")).select(
        "client_id", "seq", F.col("_s.rejected").alias("rejected"), F.col("_s.properties").alias("properties"))


def page_context(actions: DataFrame) -> DataFrame:
    return actions.select(
        "client_id", "seq",
        page_location("url")["path"].alias("path"),
        page_location("url")["host"].alias("host"),
        format_utc_millis("action_time").alias("client_event_time"),
    )


def extract_cookies(actions: DataFrame) -> DataFrame:
    return actions.select(
        "client_id", "seq",
        web.extract_cookie("cookie", "userId").alias("user_id_cookie"),
        web.extract_cookie("cookie", "sessionId").alias("session_id_cookie"),
    )


def generate_ids(actions: DataFrame) -> DataFrame:
    clients = actions.select("client_id").distinct()
    return clients.select(
        "client_id",
        web.base36_id(F.concat(F.col("client_id"), F.lit(":userId"))).alias("generated_user_id"),
        web.base36_id(F.concat(F.col("client_id"), F.lit(":sessionId"))).alias("generated_session_id"),
    )


def client_ids(actions: DataFrame) -> DataFrame:
    """Per ``client_id``, the user and session ids its cookies held at its first action."""
    first = F.min(F.struct(
        F.col("seq"),
        web.extract_cookie("cookie", "userId").alias("u"),
        web.extract_cookie("cookie", "sessionId").alias("s"),
    ))
    per_client = actions.groupBy("client_id").agg(first.alias("_first"))
    return per_client.select(
        "client_id",
        cookie_or_generated(F.col("_first.u"), "userId").alias("client_user_id"),
        cookie_or_generated(F.col("_first.s"), "sessionId").alias("session_id"),
    )


def cookie_or_generated(value: Column, cookie: str) -> Column:
    """A cookie's value, or the id that the client gets when it has none."""
    generated = web.base36_id(F.concat(F.col("client_id"), F.lit(f":{cookie}")))
    return F.when(value.isNotNull() & (value != ""), value).otherwise(generated)


def assign_client_ids(actions: DataFrame) -> DataFrame:
    return actions.select("client_id", "seq").join(client_ids(actions), "client_id").select(
        "client_id", "seq", F.col("client_user_id").alias("user_id"), "session_id")


def assign_active_user(actions: DataFrame) -> DataFrame:
    """User id in force at each action: set by the latest earlier identify, else the cookie id.

    The carry runs per ``(client_id, seq bucket)`` and crosses buckets through
    a per-bucket summary, so one long browser session is never one task.
    """
    carried = carry_forward(
        actions.select("client_id", "seq", "action", "new_user_id"),
        key="client_id",
        bucket=F.floor(F.col("seq") / SEQ_BUCKET),
        order=F.col("seq"),
        marker=F.col("action") == "identify",
        value=F.col("new_user_id"),
    )
    return carried.join(client_ids(actions), "client_id").select(
        "client_id", "seq",
        F.when(F.col("carried_found"), F.col("carried")).otherwise(F.col("client_user_id")).alias("user_id"),
        "session_id",
    )


def capture_pageviews(actions: DataFrame) -> DataFrame:
    return actions.where(F.col("action").isin(*NAVIGATIONS)).select(
        "client_id", "seq", F.lit("Pageview").alias("event_type"),
        F.coalesce(F.col("referrer"), F.lit("")).alias("referrer"))


def _form_type(action: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in FORM_EVENTS.items() for x in kv])
    return mapping[action]


def capture_form_events(actions: DataFrame) -> DataFrame:
    return actions.where(F.col("action").isin(*FORM_EVENTS)).select(
        "client_id", "seq", _form_type(F.col("action")).alias("event_type"))


def _overlay(base: Column, extra: Column) -> Column:
    """``base`` entries replaced by ``extra`` where keys clash (later wins)."""
    keys = F.map_keys(extra)
    return F.map_concat(F.map_filter(base, lambda k, v: ~F.array_contains(keys, k)), extra)


def capture_client_actions(actions: DataFrame) -> DataFrame:
    """Calls the script posts: route, rejection reason or payload, per action.

    Columns: ``client_id, seq, route, rejected, payload`` plus the context
    columns used to build it (``action``, ``action_time``).
    """
    every = distinct_actions(actions)
    users = assign_active_user(every)  # a session's first cookies may stand on an action that posts nothing
    return build_calls(every.where(F.col("action").isin(*POSTING_ACTIONS)).join(users, ["client_id", "seq"]))


def build_calls(actions: DataFrame) -> DataFrame:
    """The call of each posting action whose ``user_id`` and ``session_id`` are known."""
    strings = stringify_properties_json(F.col("properties"))
    rows = (
        actions.withColumn("_s", F.when(F.col("action") == "track", strings))
        .withColumn("_reserved", F.when(F.col("action") == "track", reserved_key(F.col("properties"))))
        .withColumn("path", page_location("url")["path"])
        .withColumn("host", page_location("url")["host"])
        .withColumn("client_event_time", format_utc_millis("action_time"))
    )
    is_track_call = F.col("action") == "track"
    rejected = (
        F.when(is_track_call & F.col("_reserved").isNotNull(), F.lit("reserved_key"))
        .when(is_track_call & F.coalesce(F.col("_s.rejected"), F.lit(False)), F.lit("null_property"))
    )
    event_type = (
        F.when(F.col("action").isin(*NAVIGATIONS), F.lit("Pageview"))
        .when(F.col("action").isin(*FORM_EVENTS), _form_type(F.col("action")))
        .otherwise(F.col("event_type"))
    )
    base = F.create_map(
        F.lit("event_type"), event_type,
        F.lit("user_id"), F.col("user_id"),
        F.lit("user_agent"), F.col("user_agent"),
        F.lit("session_id"), F.col("session_id"),
        F.lit("client_event_time"), F.col("client_event_time"),
        F.lit("path"), F.col("path"),
        F.lit("host"), F.col("host"),
    )
    extra = (
        F.when(F.col("action").isin(*NAVIGATIONS),
               F.create_map(F.lit("referrer"), F.coalesce(F.col("referrer"), F.lit(""))))
        .when(is_track_call, F.coalesce(F.col("_s.properties"), F.create_map().cast("map<string,string>")))
        .otherwise(F.create_map().cast("map<string,string>"))
    )
    track_payload = _overlay(base, extra)
    identify_payload = F.create_map(
        F.lit("prev_user_id"), F.col("user_id"),
        F.lit("new_user_id"), F.col("new_user_id"),
        F.lit("session_id"), F.col("session_id"),
        F.lit("client_event_time"), F.col("client_event_time"),
        F.lit("path"), F.col("path"),
        F.lit("host"), F.col("host"),
    )
    is_identify = F.col("action") == "identify"
    return rows.select(
        "client_id", "seq", "action", "action_time",
        F.when(is_identify, F.lit("/identify")).otherwise(F.lit("/track")).alias("route"),
        rejected.alias("rejected"),
        F.when(rejected.isNull(), F.when(is_identify, identify_payload).otherwise(track_payload)).alias("payload"),
        "user_id", "session_id", "new_user_id", "path", "host", "client_event_time",
    )


def build_track_payloads(captured: DataFrame) -> DataFrame:
    return captured.where((F.col("route") == "/track") & F.col("rejected").isNull()).select(
        "client_id", "seq", "payload")


def build_identify_payloads(captured: DataFrame) -> DataFrame:
    return captured.where(F.col("action") == "identify").select(
        "client_id", "seq", F.col("user_id").alias("prev_user_id"), "new_user_id", "session_id",
        "client_event_time", "path", "host")


def posted_calls(captured: DataFrame) -> DataFrame:
    """The posted calls as landed requests: POSTs received at the action time, no IP."""
    return captured.where(F.col("rejected").isNull()).select(
        "client_id", "seq",
        F.lit("POST").alias("http_method"),
        "route",
        F.col("action_time").alias("received_at"),
        F.lit(None).cast("string").alias("source_ip"),
        F.to_json("payload", {"ignoreNullFields": "false"}).alias("body"),
        F.lit(True).alias("is_object"),
        "payload",
        F.array().cast("array<string>").alias("non_string_keys"),
    )
