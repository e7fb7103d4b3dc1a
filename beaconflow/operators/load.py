"""Loader rules: decode stream records, route by type, convert clocks, conform rows.

The conform steps are shared by the two load paths (landed calls and stream
records): both end in an envelope-like row holding ``data`` (a string map
of the enriched payload) and ``non_string_keys``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.jsonvalues import with_envelope
from ..functions.timestamps import utc_day, utc_minute, with_iso_timestamp
from ..functions.values import computed_once
from ..schemas import EVENT_BASE_COLUMNS, IDENTIFY_COLUMNS, PARTITION_COLUMNS, TIME_COLUMNS

STRING_BASE_COLUMNS = tuple(c for c in EVENT_BASE_COLUMNS if c not in TIME_COLUMNS)
IDENTIFY_STRING_COLUMNS = tuple(c for c in IDENTIFY_COLUMNS if c not in TIME_COLUMNS)
RECORD_KEY = ("shard_id", "sequence_number")


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``(shard_id, sequence_number)``: redeliveries repeat the row."""
    return records.dropDuplicates(list(RECORD_KEY))


def decode_records(records: DataFrame) -> DataFrame:
    """Decode base64 → UTF-8 → JSON envelope; ``error`` names the first failure.

    Adds ``error`` (``bad_base64``, ``bad_utf8``, ``bad_json``, ``no_type``,
    ``no_data`` or NULL), ``type``, ``data`` and ``non_string_keys``.
    """
    return with_envelope(records.withColumnRenamed("data", "raw"), "raw")


def target_of_type(type_col: Column) -> Column:
    """``events`` / ``identifies`` for the exact types ``event`` / ``identify``."""
    return (
        F.when(type_col == "event", F.lit("events"))
        .when(type_col == "identify", F.lit("identifies"))
        .otherwise(F.lit("none"))
    )


def split_by_type(decoded: DataFrame) -> DataFrame:
    """Route decodable envelopes; other types (``Event``, ``page``) go nowhere."""
    return decoded.where(F.col("error").isNull()).withColumn("target", target_of_type(F.col("type")))


def _clock_text(key: str) -> Column:
    """The clock's text, or NULL when absent or not a JSON string."""
    value = F.try_element_at(F.col("data"), F.lit(key))
    is_text = ~F.coalesce(F.array_contains(F.col("non_string_keys"), F.lit(key)), F.lit(False))
    return F.when(is_text, value)


def derive_event_time(envelopes: DataFrame) -> DataFrame:
    """Parse both clocks; ``event_time`` is the server clock, whatever the client sent."""
    timed = with_iso_timestamp(envelopes, _clock_text("server_event_time"), "server_event_time")
    timed = with_iso_timestamp(timed, _clock_text("client_event_time"), "client_event_time")
    return (
        timed.withColumn("event_time", F.col("server_event_time"))
        .withColumn("valid", F.col("server_event_time").isNotNull() & F.col("client_event_time").isNotNull())
    )


def property_name(key: Column) -> Column:
    """Column name of a custom property key.

    Lower-cased; a name equal to ``day``, ``batch_id`` or (case-insensitively)
    a base column gets the prefix ``prop_``.
    """
    lowered = F.lower(key)
    reserved = list(EVENT_BASE_COLUMNS) + list(PARTITION_COLUMNS)
    return F.when(lowered.isin(*reserved), F.concat(F.lit("prop_"), lowered)).otherwise(lowered)


def custom_properties(data: Column) -> Column:
    """Map of column name → value for every key that is not a base column.

    When two keys map to one name, the key first in binary order wins.
    Values are kept exactly; a NULL value stays a NULL entry.
    """
    entries = F.filter(F.map_entries(data), lambda e: ~e["key"].isin(*EVENT_BASE_COLUMNS))
    named = F.transform(
        entries,
        lambda e: F.struct(property_name(e["key"]).alias("name"), e["key"].alias("key"), e["value"].alias("value")),
    )

    def first_of_each(ordered: Column) -> Column:
        firsts = F.filter(ordered, lambda e, i: (i == 0) | (e["name"] != F.get(ordered, i - 1)["name"]))
        return F.transform(firsts, lambda e: F.struct(e["name"], e["value"]))

    return F.map_from_entries(computed_once(F.sort_array(named), first_of_each))


def conform_events(timed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Spread an event payload over the base columns plus a ``properties`` map."""
    cols = [*keep, "event_time"]
    for c in EVENT_BASE_COLUMNS[1:]:
        if c in TIME_COLUMNS:
            cols.append(c)
        else:
            cols.append(F.try_element_at(F.col("data"), F.lit(c)).alias(c))
    cols.append(custom_properties(F.col("data")).alias("properties"))
    return timed.select(*cols)


def conform_identifies(timed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project an identify payload onto the eleven fixed columns; drop other keys."""
    cols = [*keep]
    for c in IDENTIFY_COLUMNS:
        if c in TIME_COLUMNS:
            cols.append(c)
        else:
            cols.append(F.try_element_at(F.col("data"), F.lit(c)).alias(c))
    return timed.select(*cols)


def record_outcomes(decoded: DataFrame) -> DataFrame:
    """Outcome, target, ``event_time`` and ``day`` of every decoded record."""
    timed = derive_event_time(decoded)
    outcome = (
        F.when(F.col("error").isNotNull(), F.lit("bad_record"))
        .when(~F.col("type").isin("event", "identify") | F.col("type").isNull(), F.lit("unknown_type"))
        .when(~F.col("valid"), F.lit("bad_timestamp"))
        .when(F.col("type") == "event", F.lit("event"))
        .otherwise(F.lit("identify"))
    )
    loaded = F.col("outcome").isin("event", "identify")
    return (
        timed.withColumn("outcome", outcome)
        .withColumn(
            "target",
            F.when(F.col("outcome") == "event", F.lit("events"))
            .when(F.col("outcome") == "identify", F.lit("identifies"))
            .otherwise(F.lit("rejects")),
        )
        .withColumn("event_time", F.when(loaded, F.col("server_event_time")))
        .withColumn("day", utc_day(F.col("event_time")))
    )


def discover_keys(events_with_payload: DataFrame, time_col: str = "received_at") -> DataFrame:
    """Every payload key of loadable track calls, with call and null counts.

    Keys compare exactly. The aggregation is partial per task before the
    shuffle on the key, so a hot key costs one row per task.
    """
    entries = events_with_payload.select(
        time_col, F.explode(F.map_entries(F.col("payload"))).alias("e")
    )
    return entries.groupBy(F.col("e.key").alias("key_name")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("e.value").isNull()).alias("null_values"),
        F.min(time_col).alias("first_seen"),
    )


def key_columns(keys: DataFrame) -> DataFrame:
    """Map discovered keys to the column names they would fill."""
    base = F.col("key_name").isin(*EVENT_BASE_COLUMNS)
    return keys.where(~base).withColumn("column_name", property_name(F.col("key_name")))


def new_columns(keys: DataFrame, existing: list[str]) -> DataFrame:
    """Column names the events table lacks (compared case-insensitively)."""
    known = [c.lower() for c in existing]
    return (
        key_columns(keys)
        .where(~F.lower(F.col("column_name")).isin(*known) if known else F.lit(True))
        .groupBy("column_name")
        .agg(F.min("first_seen").alias("first_seen"))
    )


def batch_counts(records: DataFrame) -> DataFrame:
    """Records, events, identifies and unknown records per arrival minute."""
    decoded = decode_records(distinct_records(records))
    target = F.when(F.col("error").isNull(), target_of_type(F.col("type")))
    return (
        decoded.withColumn("batch_start", utc_minute("approximate_arrival"))
        .withColumn("target", target)
        .groupBy("batch_start")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("target") == "events").alias("events"),
            F.count_if(F.col("target") == "identifies").alias("identifies"),
        )
        .withColumn("unknown", F.col("records") - F.col("events") - F.col("identifies"))
    )
