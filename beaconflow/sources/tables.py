"""Readers for the landed inputs and loaded tables, batch and streaming.

Inputs are Parquet: one folder (or file) per table under a data directory.
Batch reads rely on Spark's column pruning and predicate pushdown; streaming
reads use an explicit schema and a bounded number of bytes per micro-batch.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from ..schemas import CLIENT_ACTIONS_SCHEMA, REQUESTS_SCHEMA, STREAM_RECORDS_SCHEMA

STREAM_SCHEMAS = {
    "requests": REQUESTS_SCHEMA,
    "stream_records": STREAM_RECORDS_SCHEMA,
    "client_actions": CLIENT_ACTIONS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one input table."""
    return spark.read.parquet(table_path(data_dir, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, data_dir: str, name: str, max_bytes_per_trigger: int = 64 << 20) -> DataFrame:
    """Streaming read of one landed table, oldest files first, in bounded micro-batches.

    A micro-batch takes files up to ``max_bytes_per_trigger``, one at least.
    Each micro-batch also saves the state of every partition, so many small
    files are better taken together.

    A table landed as a folder of files is read as that folder; a table
    landed as a single file is read through its folder with a file-name
    filter, since streaming sources watch folders.
    """
    path = table_path(data_dir, name)
    reader = (
        spark.readStream.schema(STREAM_SCHEMAS[name])
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .option("latestFirst", "false")
    )
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))
