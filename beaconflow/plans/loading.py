"""Batch load jobs: landed calls or stream records into the warehouse tables.

Each job parses its input once, checkpoints the classified batch to the
cluster's shared checkpoint directory (cutting lineage, and surviving the
loss of any executor), and then writes events, identifies and rejects from
that one copy. Writes replace only the job's own ``batch_id`` partitions, so
re-running a batch never duplicates rows.
"""

from __future__ import annotations

import logging
import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timestamps import utc_day
from ..operators import ingest, load
from ..session import checkpoint_dir
from .warehouse import MAX_COLUMNS, Warehouse, append_events, append_identifies, append_rejects, clear_batch, ensure_tables

log = logging.getLogger(__name__)


def classify_request_batch(requests: DataFrame) -> DataFrame:
    """Distinct calls with their loader outcome and enriched payload (lazy)."""
    parsed = ingest.parse_body(ingest.distinct_requests(requests))
    outcomes = ingest.load_outcomes(parsed)
    return ingest.enrich_payload(outcomes).drop("server_event_time", "ip_address")


def _payload_rows(staged: DataFrame, outcome: str) -> DataFrame:
    """Loaded calls of one outcome as timed envelopes.

    Both clocks were already settled while classifying: the server clock is
    the truncated arrival time and the client clock was parsed for the
    ``bad_timestamp`` rule, so neither is parsed again.
    """
    rows = staged.where(F.col("outcome") == outcome)
    return rows.drop("data", "server_event_time", "client_event_time").select(
        "*",
        F.col("payload").alias("data"),
        F.col("event_time").alias("server_event_time"),
        F.col("client_time").alias("client_event_time"),
    )


def write_request_batch(staged: DataFrame, wh: Warehouse, batch_id: int, max_columns: int = MAX_COLUMNS) -> dict:
    """Write one classified batch of calls; returns the per-target counts."""
    counts = {r["target"]: r["n"] for r in staged.groupBy("target").agg(F.count(F.lit(1)).alias("n")).collect()}
    log.info("request batch %s: %s", batch_id, counts)
    if counts.get("events"):
        append_events(load.conform_events(_payload_rows(staged, "event")), wh, batch_id, max_columns)
    if counts.get("identifies"):
        append_identifies(load.conform_identifies(_payload_rows(staged, "identify")), wh, batch_id)
    if counts.get("rejects"):
        rejects = staged.where(F.col("target") == "rejects").select(
            "request_id", F.col("outcome").alias("reason"), F.col("body").alias("raw"),
            utc_day(F.col("received_at")).alias("day"),
        )
        append_rejects(rejects, wh, batch_id)
    clear_batch(staged.sparkSession, wh, batch_id, [t for t in ("events", "identifies", "rejects") if not counts.get(t)])
    return counts


def load_requests(requests: DataFrame, wh: Warehouse, batch_id: int,
                  catalog_columns: DataFrame | None = None) -> DataFrame:
    """Validate, enrich and load landed calls; returns one outcome row per call.

    Columns: ``request_id, outcome, status, target, event_time, day``.
    """
    spark = requests.sparkSession
    checkpoint_dir(spark)
    ensure_tables(spark, wh, catalog_columns)
    staged = classify_request_batch(requests).checkpoint(eager=True)
    write_request_batch(staged, wh, batch_id)
    return staged.select("request_id", "outcome", "status", "target", "event_time", "day")


def classify_record_batch(records: DataFrame) -> DataFrame:
    """Distinct stream records with their decoded envelope and outcome (lazy); only rejects keep their ``raw`` text."""
    outcomes = load.record_outcomes(load.decode_records(load.distinct_records(records)))
    return outcomes.withColumn("raw", F.when(F.col("target") == "rejects", F.col("raw")))


def write_record_batch(staged: DataFrame, wh: Warehouse, batch_id: int) -> dict:
    counts = {r["target"]: r["n"] for r in staged.groupBy("target").agg(F.count(F.lit(1)).alias("n")).collect()}
    log.info("record batch %s: %s", batch_id, counts)
    if counts.get("events"):
        append_events(load.conform_events(staged.where(F.col("outcome") == "event")), wh, batch_id)
    if counts.get("identifies"):
        append_identifies(load.conform_identifies(staged.where(F.col("outcome") == "identify")), wh, batch_id)
    if counts.get("rejects"):
        rejects = staged.where(F.col("target") == "rejects").select(
            "shard_id", "sequence_number", F.col("outcome").alias("reason"), "raw",
            utc_day(F.col("approximate_arrival")).alias("day"),
        )
        append_rejects(rejects, wh, batch_id)
    clear_batch(staged.sparkSession, wh, batch_id, [t for t in ("events", "identifies", "rejects") if not counts.get(t)])
    return counts


def load_stream_records(records: DataFrame, wh: Warehouse, batch_id: int,
                        catalog_columns: DataFrame | None = None) -> DataFrame:
    """Decode, split, convert and load stream records; one outcome row per record.

    Columns: ``shard_id, sequence_number, outcome, target, event_time, day``.
    """
    spark = records.sparkSession
    checkpoint_dir(spark)
    ensure_tables(spark, wh, catalog_columns)
    staged = classify_record_batch(records).checkpoint(eager=True)
    write_record_batch(staged, wh, batch_id)
    return staged.select("shard_id", "sequence_number", "outcome", "target", "event_time", "day")


def write_envelope_log(envelopes: DataFrame, log_dir: str) -> None:
    """Write envelopes as JSON text lines into one sub-folder per shard (``shard=N``).

    ``envelopes`` carries ``shard`` and ``envelope`` (the JSON text); a
    shard is spread over as many tasks as the data needs, so no task holds a
    whole one.
    """
    envelopes.select("shard", "envelope").repartition("shard", F.xxhash64("envelope")).write.partitionBy("shard").text(log_dir)


def read_envelope_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Lines of a published log with ``shard_id``, ``raw``, ``type``, ``data`` and ``error``."""
    lines = spark.read.schema("value string, shard string").text(log_dir)
    envelope = F.from_json("value", "type string, data map<string,string>")
    return lines.select(
        F.col("shard").alias("shard_id"), F.col("value").alias("raw"), envelope.alias("envelope"),
    ).select(
        "shard_id", "raw", "envelope.type", "envelope.data",
        F.when(F.col("envelope.data").isNull(), F.lit("bad_json")).alias("error"),
        F.array().cast("array<string>").alias("non_string_keys"),
    )


def load_published_log(spark: SparkSession, log_dir: str, wh: Warehouse, batch_id: int,
                       catalog_columns: DataFrame | None = None) -> DataFrame:
    """Load what :func:`write_envelope_log` wrote; one outcome row per envelope.

    Clocks are judged by the text in the log. Rejects are filed under the day
    of their server clock, or 1970-01-01 when that can't be read.
    Columns: ``user_id, outcome, target, event_time, day``.
    """
    checkpoint_dir(spark)
    ensure_tables(spark, wh, catalog_columns)
    filed = F.coalesce(F.col("server_event_time"), F.timestamp_micros(F.lit(0)))
    staged = (
        load.record_outcomes(read_envelope_log(spark, log_dir))
        .withColumn("approximate_arrival", filed)
        .withColumn("sequence_number", F.lit(None).cast("bigint"))
        .checkpoint(eager=True)
    )
    write_record_batch(staged, wh, batch_id)
    user_key = F.when(F.col("type") == "identify", F.lit("prev_user_id")).otherwise(F.lit("user_id"))
    return staged.select(F.try_element_at("data", user_key).alias("user_id"), "outcome", "target", "event_time", "day")


GATEWAY_LINE = """
    request_id bigint, received_at_micros bigint, httpMethod string, path string, body string,
    headers struct<origin: string>, requestContext struct<identity: struct<sourceIp: string>>
"""


def is_one_object(text: Column) -> Column:
    """Whether a text is one JSON object and nothing else.

    Spark's reader passes over what follows the first value. As the first item
    of a list whose second is a digest of the text, which the text can't hold
    itself, an object leaves exactly these two.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    digest = F.md5(text.cast("binary"))
    items = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')), "array<string>", strict)
    return F.coalesce(text.rlike(r"\A[ \t\n\r]*\{") & (F.size(items) == 2) & (F.get(items, F.lit(1)) == digest), F.lit(False))


def read_gateway_log(lines: DataFrame, line: str = "value") -> tuple[DataFrame, DataFrame]:
    """Calls from a request log of one JSON object a line, and the lines that hold none.

    A line without ``request_id`` or ``received_at_micros`` is no call either.
    Fields that aren't named in ``GATEWAY_LINE`` are skipped.
    """
    call = F.when(is_one_object(F.col(line)), F.from_json(line, GATEWAY_LINE))
    read = lines.select(F.col(line).alias("line"), call.alias("call"))
    usable = F.coalesce(F.col("call.request_id").isNotNull() & F.col("call.received_at_micros").isNotNull(), F.lit(False))
    calls = read.where(usable).select(
        "call.request_id",
        F.timestamp_micros("call.received_at_micros").alias("received_at"),
        F.col("call.httpMethod").alias("http_method"),
        F.col("call.path").alias("route"),
        F.col("call.requestContext.identity.sourceIp").alias("source_ip"),
        F.col("call.headers.origin").alias("origin"),
        "call.body",
    )
    return calls, read.where(~usable).select("line")


def load_gateway_log(lines: DataFrame, wh: Warehouse, batch_id: int,
                     catalog_columns: DataFrame | None = None) -> DataFrame:
    """Load calls from the gateway's JSON log as :func:`load_requests` does.

    Unreadable lines are written as text to a fresh folder under
    ``unreadable_lines`` in the warehouse.
    """
    calls, unreadable = read_gateway_log(lines)
    outcomes = load_requests(calls, wh, batch_id, catalog_columns)
    unreadable.write.text(posixpath.join(wh.root, "unreadable_lines", f"batch-{batch_id}-{uuid.uuid4().hex}"))
    return outcomes


def replay_batch(records: DataFrame, wh: Warehouse, batch_id: int, start, end,
                 catalog_columns: DataFrame | None = None) -> DataFrame:
    """Reload the records that arrived in ``[start, end)`` as batch ``batch_id``.

    The batch's partitions are overwritten, so running the job again (or
    after a partial write) leaves exactly one copy; other batches are not
    touched. Returns rows per outcome.
    """
    start_ts = F.lit(start).cast("timestamp")
    end_ts = F.lit(end).cast("timestamp")
    window = records.where((F.col("approximate_arrival") >= start_ts) & (F.col("approximate_arrival") < end_ts))
    outcomes = load_stream_records(window, wh, batch_id, catalog_columns)
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))
