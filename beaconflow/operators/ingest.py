"""Collection-API rules over landed calls: validate, classify, enrich, envelope.

Input is a ``requests`` DataFrame (one landed call per row, batch or
streaming). Every step is a narrow projection except the de-duplication of
redelivered calls, which shuffles once on ``request_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.jsonvalues import with_json_object
from ..functions.timestamps import format_utc_millis, truncate_millis, utc_day, with_iso_timestamp
from ..schemas import OUTCOME_STATUS

TRACK = "/track"
IDENTIFY = "/identify"
MAX_KEY_LENGTH = 256


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``: a redelivered call repeats its whole row."""
    return requests.dropDuplicates(["request_id"])


def parse_body(requests: DataFrame) -> DataFrame:
    """Add ``is_object``, ``payload`` (map<string,string>) and ``non_string_keys``.

    A body is accepted only if it is one JSON object and nothing else; see
    :mod:`beaconflow.functions.jsonvalues` for the value rules.
    """
    return with_json_object(requests, "body")


def payload_value(key: str, payload: str = "payload") -> Column:
    return F.try_element_at(F.col(payload), F.lit(key))


def is_string_value(key: str, payload: str = "payload", non_string: str = "non_string_keys") -> Column:
    return payload_value(key, payload).isNotNull() & ~F.coalesce(
        F.array_contains(F.col(non_string), F.lit(key)), F.lit(False))


def _id_key() -> Column:
    return F.when(F.col("route") == TRACK, F.lit("user_id")).otherwise(F.lit("prev_user_id"))


def _api_outcome(client_time: Column | None) -> Column:
    user_key_value = F.when(F.col("route") == TRACK, payload_value("user_id")).otherwise(payload_value("prev_user_id"))
    user_key_non_string = F.coalesce(F.array_contains(F.col("non_string_keys"), _id_key()), F.lit(False))
    outcome = (
        F.when(F.col("http_method") == "OPTIONS", F.lit("preflight"))
        .when(F.col("http_method") != "POST", F.lit("bad_method"))
        .when(~F.col("route").isin(TRACK, IDENTIFY), F.lit("bad_route"))
        .when(~F.col("is_object"), F.lit("bad_body"))
        .when(user_key_value.isNull(), F.lit("missing_key"))
        .when(user_key_non_string | (user_key_value == "") | (F.length(user_key_value) > MAX_KEY_LENGTH),
              F.lit("bad_key"))
    )
    if client_time is not None:
        outcome = outcome.when(client_time.isNull(), F.lit("bad_timestamp"))
    return outcome.when(F.col("route") == TRACK, F.lit("event")).otherwise(F.lit("identify"))


def status_of(outcome: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in OUTCOME_STATUS.items() for x in kv])
    return mapping[outcome].cast("int")


def classify_requests(parsed: DataFrame) -> DataFrame:
    """Status and message the collection API answers, by its ordered rules.

    Clocks are not checked here (the API accepts any client time); see
    :func:`load_outcomes` for the loader's view.
    """
    outcome = _api_outcome(None)
    return (
        parsed.withColumn("outcome", outcome)
        .withColumn("status", status_of(F.col("outcome")))
        .withColumn(
            "message",
            F.when(F.col("outcome").isin("event", "identify"), F.lit("Ok"))
            .when(F.col("status") == 400, F.lit("Bad Request"))
            .when(F.col("outcome") == "bad_key", F.lit("Kinesis error")),
        )
    )


def load_outcomes(parsed: DataFrame) -> DataFrame:
    """Outcome of each call once the loader's clock check is added.

    Adds ``outcome``, ``status``, ``target``, ``client_time`` (the parsed
    client clock) and, for loaded calls, ``event_time`` (``received_at``
    truncated to milliseconds) and ``day``.
    """
    loaded = F.col("outcome").isin("event", "identify")
    event_time = F.when(loaded, truncate_millis("received_at"))
    clock_text = F.when(is_string_value("client_event_time"), payload_value("client_event_time"))
    timed = with_iso_timestamp(parsed, clock_text, "_client_time")
    return (
        timed.withColumn("outcome", _api_outcome(F.col("_client_time")))
        .withColumn("status", status_of(F.col("outcome")))
        .withColumn(
            "target",
            F.when(F.col("outcome") == "event", F.lit("events"))
            .when(F.col("outcome") == "identify", F.lit("identifies"))
            .when(F.col("outcome") == "preflight", F.lit("none"))
            .otherwise(F.lit("rejects")),
        )
        .withColumn("event_time", event_time)
        .withColumn("day", utc_day(F.col("event_time")))
        .withColumnRenamed("_client_time", "client_time")
    )


def enrich_payload(classified: DataFrame) -> DataFrame:
    """Stamp accepted payloads with the server clock and the caller's IP.

    ``server_event_time`` is ``received_at`` truncated to milliseconds as
    ``yyyy-MM-ddTHH:mm:ss.SSSZ``; both keys replace whatever the client sent.
    Other entries, including a client ``event_time``, are kept.
    """
    server_time = format_utc_millis("received_at")
    stamped = F.map_concat(
        F.map_filter(F.col("payload"), lambda k, v: ~k.isin("server_event_time", "ip_address")),
        F.create_map(F.lit("server_event_time"), server_time, F.lit("ip_address"), F.col("source_ip")),
    )
    non_string = F.array_except(
        F.coalesce(F.col("non_string_keys"), F.array().cast("array<string>")),
        F.array(F.lit("server_event_time"), F.lit("ip_address")),
    )
    return (
        classified.withColumn("server_event_time", server_time)
        .withColumn("ip_address", F.col("source_ip"))
        .withColumn("payload", stamped)
        .withColumn("non_string_keys", non_string)
    )


def build_envelopes(enriched: DataFrame) -> DataFrame:
    """Typed envelope and stream partition key of each accepted call.

    ``/track`` becomes type ``event`` keyed by ``user_id``; ``/identify``
    becomes ``identify`` keyed by ``prev_user_id`` (never the new id).
    """
    is_track = F.col("route") == TRACK
    return enriched.select(
        "*",
        F.when(is_track, F.lit("event")).otherwise(F.lit("identify")).alias("type"),
        F.when(is_track, payload_value("user_id")).otherwise(payload_value("prev_user_id")).alias("partition_key"),
        F.col("payload").alias("envelope_data"),
    )


def envelope_json(envelopes: DataFrame) -> Column:
    """The envelope as JSON text ``{"type": ..., "data": {...}}``."""
    return F.to_json(F.struct(F.col("type"), F.col("envelope_data").alias("data")), {"ignoreNullFields": "false"})


def access_log(classified: DataFrame, as_of: Column | None = None, days: int = 7) -> DataFrame:
    """One audit row per call received in the ``days`` before ``as_of``.

    ``status`` is the API's answer (clocks unchecked), ``error`` the error
    text logged for a 500.
    """
    rows = classified
    if as_of is not None:
        lower = F.timestamp_micros(F.unix_micros(as_of) - F.lit(days * 86_400_000_000))
        rows = rows.where((F.col("received_at") >= lower) & (F.col("received_at") < as_of))
    return rows.select(
        "request_id",
        "source_ip",
        F.col("received_at").alias("request_time"),
        "http_method",
        "route",
        "status",
        F.when(F.col("status") == 500,
               F.when(F.col("outcome") == "bad_key", F.lit("Kinesis error"))
               .otherwise(F.lit("KeyError: missing partition key"))).alias("error"),
    )
