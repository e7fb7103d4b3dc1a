"""Published tables, whose readers switch to a new version in one step.

A published table is a view over one version: a catalog table partitioned by
day, with a folder for each day. A new version takes over the folders of the
days that stay as they are and has new ones for those that changed, so that
its cost follows the changed days. Readers see the old version until the view
is replaced, which is one step: no day is ever missing or shown twice, and a
job that stops before it changes nothing for them.

Files are never removed here: queries that started earlier still read them.
:func:`unused_folders` lists those that the published version no longer
needs, for the clean-up rules of the storage.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_writes
from .warehouse import Warehouse, cluster_by_day, quote


def ensure_database(spark: SparkSession, wh: Warehouse) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(wh.database)} LOCATION '{wh.root}'")


def versions(spark: SparkSession, wh: Warehouse, name: str) -> list[str]:
    """Names of the version tables of a published table."""
    found = spark.sql(f"SHOW TABLES IN {quote(wh.database)} LIKE '{name}_version_*'")
    return sorted(r["tableName"] for r in found.collect())


def published_version(spark: SparkSession, wh: Warehouse, name: str) -> str | None:
    """The version table that readers see, or None before the first one."""
    if not spark.catalog.tableExists(f"{wh.database}.{name}"):
        return None
    properties = spark.sql(f"SHOW TBLPROPERTIES {wh.table(name)}").collect()
    return next(r["value"] for r in properties if r["key"] == "version")


def day_folders(spark: SparkSession, wh: Warehouse, version: str) -> dict[date, str]:
    """Where each day of a version lies; asks the catalog once for each day."""
    folders = {}
    for row in spark.sql(f"SHOW PARTITIONS {wh.table(version)}").collect():
        day = date.fromisoformat(row[0].removeprefix("day="))
        about = spark.sql(f"DESCRIBE TABLE EXTENDED {wh.table(version)} PARTITION (day = DATE'{day}')").collect()
        folders[day] = next(r["data_type"] for r in about if r["col_name"] == "Location")
    return folders


def publish(rows: DataFrame, wh: Warehouse, name: str, days: Iterable[date] | None = None, time_col: str | None = "event_time") -> DataFrame:
    """Make ``rows`` the new contents of ``days``, or of the whole table, and return the published table.

    ``rows`` has a column ``day``. Each day is written in order of
    ``time_col``; a day among ``days`` without rows disappears.
    """
    spark = rows.sparkSession
    ensure_database(spark, wh)
    before = published_version(spark, wh, name)
    folders = day_folders(spark, wh, before) if before and days is not None else {}
    for day in days or ():
        folders.pop(day, None)

    version = f"{name}_version_{uuid.uuid4().hex}"
    target = posixpath.join(wh.root, f"{name}_files", version)
    laid_out = cluster_by_day(rows, time_col) if time_col else rows.repartition("day")
    with table_writes(spark):
        laid_out.write.partitionBy("day").parquet(target)
    written = spark.read.schema(rows.schema).parquet(target).select("day").distinct().collect()
    folders |= {r["day"]: posixpath.join(target, f"day={r['day']}") for r in written}

    columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in rows.schema.fields if f.name != "day")
    spark.sql(f"CREATE TABLE {wh.table(version)} ({columns}, day date) USING parquet PARTITIONED BY (day) LOCATION '{target}'")
    if folders:
        parts = " ".join(f"PARTITION (day = DATE'{day}') LOCATION '{folder}'" for day, folder in sorted(folders.items()))
        spark.sql(f"ALTER TABLE {wh.table(version)} ADD {parts}")
    shown = ", ".join(map(quote, rows.columns))
    spark.sql(f"CREATE OR REPLACE VIEW {wh.table(name)} TBLPROPERTIES ('version' = '{version}') AS SELECT {shown} FROM {wh.table(version)}")
    return spark.table(wh.table(name))


def forget_old_versions(spark: SparkSession, wh: Warehouse, name: str) -> None:
    """Take all but the published version out of the catalog; their files stay."""
    current = published_version(spark, wh, name)
    for version in versions(spark, wh, name):
        if version != current:
            spark.sql(f"DROP TABLE {wh.table(version)}")


def unused_folders(spark: SparkSession, wh: Warehouse, name: str) -> list[str]:
    """Day folders of earlier versions that the published one doesn't need."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(posixpath.join(wh.root, f"{name}_files", "*", "day=*"))
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    current = published_version(spark, wh, name)
    used = {fs.makeQualified(jvm.org.apache.hadoop.fs.Path(f)).toString() for f in day_folders(spark, wh, current).values()} if current else set()
    return sorted({s.getPath().toString() for s in fs.globStatus(pattern) or []} - used)
