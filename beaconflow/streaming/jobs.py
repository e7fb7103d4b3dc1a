"""Structured Streaming forms of the loaders and live reports.

Every job reads a landed table as a stream, keeps its progress (and any
keyed state) in a checkpoint folder, and writes through ``foreachBatch``
with Spark's micro-batch id as the warehouse ``batch_id`` offset: a batch
re-run after a failure overwrites its own partitions, so a restart neither
loses nor duplicates rows. There is no watermark anywhere: late rows are
never dropped.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import web
from ..functions.timestamps import utc_minute
from ..operators import ingest
from ..plans import loading
from ..plans.warehouse import Warehouse, ensure_tables, files_exist
from ..session import settings, shared_dir


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """Checkpoint folder of a named stream: the same one in every session, so that a stream resumes."""
    return posixpath.join(shared_dir(spark), "streams", name)


#: State that each micro-batch of :func:`stream_active_users` writes.
ACTIVE_USER_UPDATES = (
    "client_id string, first struct<seq:bigint,u:string,s:string>, ident struct<seq:bigint,v:string>, "
    "actions bigint, last struct<seq:bigint,action_time:timestamp>, batch_id bigint"
)


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a stream has written so far; no rows when its input was empty."""
    if not files_exist(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


#: Keeps state in files with a bounded cache in memory, so that it may outgrow an executor; a micro-batch saves only what it changed.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _run(stream: DataFrame, write: Callable[[DataFrame, int], None] | None, checkpoint: str, available_now: bool,
         mode: str = "append", path: str | None = None) -> StreamingQuery:
    """Start a stream that hands its micro-batches to ``write``, or appends them to Parquet files at ``path``.

    A checkpoint goes on with the state store and the number of partitions it
    was started with. Each partition saves its state once for every
    micro-batch, so there are no more than two for each core.
    """
    spark = stream.sparkSession
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(8, 2 * spark.sparkContext.defaultParallelism))
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(write) if write else writer.format("parquet").option("path", path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with settings(spark, STATE_STORE | {"spark.sql.shuffle.partitions": str(partitions)}):  # read when the stream starts
        query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _write_keyed(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its own ``batch_id`` partition (replay-safe)."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))


def stream_requests(stream: DataFrame, wh: Warehouse, checkpoint: str, catalog_columns: DataFrame | None = None,
                    batch_offset: int = 0, available_now: bool = True) -> StreamingQuery:
    """Load landed calls as they arrive: the streaming form of ``load_requests``.

    Redelivered calls are dropped against keyed state (every request id seen),
    so a copy arriving in a later micro-batch loads nothing. Each
    micro-batch's outcomes go to ``<root>/request_outcomes``.
    """
    spark = stream.sparkSession
    ensure_tables(spark, wh, catalog_columns)
    outcomes_path = posixpath.join(wh.root, "request_outcomes")

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        bid = batch_offset + batch_id
        staged = loading.classify_request_batch(batch).persist()
        try:
            loading.write_request_batch(staged, wh, bid)
            _write_keyed(staged.select("request_id", "outcome", "status", "target", "event_time", "day"),
                         outcomes_path, bid)
        finally:
            staged.unpersist()

    deduped = stream.dropDuplicates(["request_id"])
    return _run(deduped, load_batch, checkpoint, available_now)


def stream_load_records(stream: DataFrame, wh: Warehouse, checkpoint: str, catalog_columns: DataFrame | None = None,
                        batch_offset: int = 0, available_now: bool = True) -> StreamingQuery:
    """Load stream records in bounded micro-batches; the streaming ``load_stream_records``."""
    spark = stream.sparkSession
    ensure_tables(spark, wh, catalog_columns)
    outcomes_path = posixpath.join(wh.root, "record_outcomes")

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        bid = batch_offset + batch_id
        staged = loading.classify_record_batch(batch).persist()
        try:
            loading.write_record_batch(staged, wh, bid)
            _write_keyed(staged.select("shard_id", "sequence_number", "outcome", "target", "event_time", "day"),
                         outcomes_path, bid)
        finally:
            staged.unpersist()

    deduped = stream.dropDuplicates(["shard_id", "sequence_number"])
    return _run(deduped, load_batch, checkpoint, available_now)


def stream_live_counts(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Loaded events per UTC minute and event type, kept current as calls stream in.

    The running counts live in the aggregation's keyed state; each
    micro-batch appends only the groups it changed, under its batch id, and
    :func:`latest_live_counts` reads the newest count of every group.
    """
    deduped = stream.dropDuplicates(["request_id"])
    outcomes = ingest.load_outcomes(ingest.parse_body(deduped)).where(F.col("outcome") == "event")
    counts = outcomes.groupBy(
        utc_minute("received_at").alias("minute"),
        ingest.payload_value("event_type").alias("event_type"),
    ).agg(F.count(F.lit(1)).alias("events"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        _write_keyed(batch, output, batch_id)

    return _run(counts, publish, checkpoint, available_now, "update")


def latest_live_counts(spark: SparkSession, output: str) -> DataFrame:
    """Newest count of every (minute, event_type) from the updates of :func:`stream_live_counts`."""
    updates = read_output(spark, output, "minute timestamp, event_type string, events bigint, batch_id bigint")
    newest = updates.groupBy("minute", "event_type").agg(F.max_by("events", "batch_id").alias("events"))
    return newest.select("minute", "event_type", F.col("events").cast("bigint").alias("events"))


def stream_active_users(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per browser session, its current user and session ids as actions stream in.

    State is a streaming aggregation keyed by ``client_id`` (first action's
    cookies, latest identify, action count, latest action); each
    micro-batch appends the updated keys under its batch id, and
    :func:`latest_active_users` reads the newest row per client.
    """
    deduped = stream.dropDuplicates(["client_id", "seq"])
    state = deduped.groupBy("client_id").agg(
        F.min(F.struct(
            "seq",
            web.extract_cookie("cookie", "userId").alias("u"),
            web.extract_cookie("cookie", "sessionId").alias("s"),
        )).alias("first"),
        F.max(F.when(F.col("action") == "identify", F.struct("seq", F.col("new_user_id").alias("v")))).alias("ident"),
        F.count(F.lit(1)).alias("actions"),
        F.max(F.struct("seq", "action_time")).alias("last"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        _write_keyed(batch, output, batch_id)

    return _run(state, publish, checkpoint, available_now, "update")


def latest_active_users(spark: SparkSession, output: str) -> DataFrame:
    """Final per-client view from the updates written by :func:`stream_active_users`."""
    updates = read_output(spark, output, ACTIVE_USER_UPDATES)
    newest = updates.groupBy("client_id").agg(F.max_by(F.struct("first", "ident", "actions", "last"), "batch_id").alias("r"))
    gen_user = web.base36_id(F.concat(F.col("client_id"), F.lit(":userId")))
    gen_session = web.base36_id(F.concat(F.col("client_id"), F.lit(":sessionId")))
    u = F.col("r.first.u")
    s = F.col("r.first.s")
    cookie_user = F.when(u.isNotNull() & (u != ""), u).otherwise(gen_user)
    return newest.select(
        "client_id",
        F.when(F.col("r.ident").isNotNull(), F.col("r.ident.v")).otherwise(cookie_user).alias("user_id"),
        F.when(s.isNotNull() & (s != ""), s).otherwise(gen_session).alias("session_id"),
        F.col("r.actions").cast("bigint").alias("actions"),
        F.col("r.last.seq").alias("last_seq"),
        F.col("r.last.action_time").alias("last_action_time"),
    )


def stream_dedup_records(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass each stream record on exactly once, dropping redeliveries against keyed state."""
    deduped = stream.dropDuplicates(["shard_id", "sequence_number"])
    return _run(deduped, None, checkpoint, available_now, path=output)
