"""Session-level settings shared by every job.

Jobs never change how the caller's session interprets data (time zone, ANSI
mode): every time computation in the library is written to be independent of
``spark.sql.session.timeZone``. What jobs keep between steps or runs goes to
one shared folder, which a cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse directory with its URI scheme, the shared place tables live in."""
    return spark.conf.get("spark.sql.warehouse.dir")


def shared_dir(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, the same one in every session.

    A cluster names it in ``spark.checkpoint.dir``. Only a local session may
    leave that unset; it then uses a folder under its warehouse directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return posixpath.join(warehouse_dir(spark), "_checkpoints")


def checkpoint_dir(spark: SparkSession) -> str:
    """The Spark context's checkpoint folder, set under :func:`shared_dir` when there is none yet.

    Spark adds a random folder per application, so nothing that has to be
    found again by a later session belongs here.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir()


def materialize(df: DataFrame, label: str, keep: bool = False) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    Iterative jobs use this to cut lineage completely: the returned frame is
    a plain Parquet scan, so neither the plan nor the lineage grows with the
    number of rounds, and a lost executor costs only the current round.
    """
    spark = df.sparkSession
    path = posixpath.join(shared_dir(spark), "tables", f"{label}-{uuid.uuid4().hex}")
    if _temporary and not keep:
        _temporary[-1].append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Paths that :func:`materialize` wrote, for each open block of :func:`temporary_tables`.
_temporary: list[list[str]] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove what :func:`materialize` writes inside this block at its end, but for tables to ``keep``.

    Frames that read those tables have to be used up by then.
    """
    _temporary.append([])
    try:
        yield
    finally:
        for path in _temporary.pop():
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside this block and are put back afterwards."""
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def table_writes(spark: SparkSession) -> Iterator[None]:
    """Settings for the tables this library writes, put back afterwards.

    ``TIMESTAMP_MICROS`` keeps Parquet min/max statistics usable for
    ``event_time`` filters (INT96 has none), and dynamic partition overwrite
    lets a replayed batch replace only its own partitions.
    """
    wanted = {
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    with settings(spark, wanted):
        yield
