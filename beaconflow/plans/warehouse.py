"""The analytics warehouse: ``events``, ``identifies`` and ``rejects`` tables.

Tables are external Parquet tables in the session catalog, one storage
location each, partitioned by ``(day, batch_id)``. Every append overwrites
only the partitions of its own batch (dynamic partition overwrite declared on
the table), so replaying a batch replaces its earlier rows and leaves other
batches alone.

``events`` widens as new custom properties appear: each new key becomes a
nullable string column, added in one ``ALTER TABLE ... ADD COLUMNS`` before
the append. Columns are never dropped, renamed or retyped. Clients choose the
names, so the number of columns has a bound; properties beyond it share the
map column ``more_properties``, and :func:`events_view` shows all alike.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timestamps import utc_day
from ..schemas import EVENT_BASE_COLUMNS, IDENTIFY_COLUMNS, PARTITION_COLUMNS, TIME_COLUMNS
from ..session import table_writes, warehouse_dir

TABLES = ("events", "identifies")
#: Compacted copies of closed days, and the view that shows every event once.
CLOSED, ALL_EVENTS = "events_closed", "all_events"
#: Custom columns that ``events`` may have, and the map column for all further properties.
MAX_COLUMNS, MORE = 200, "more_properties"
REJECTS_COLUMNS = (
    ("request_id", "bigint"), ("shard_id", "string"), ("sequence_number", "bigint"),
    ("reason", "string"), ("raw", "string"),
)


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class Warehouse:
    """A database name and the root folder its tables are stored under."""

    database: str
    root: str

    @staticmethod
    def under_session(spark: SparkSession, name: str) -> "Warehouse":
        """A warehouse named ``name`` inside the session's warehouse directory."""
        safe = re.sub(r"[^A-Za-z0-9_]", "_", name).lower()
        return Warehouse(safe, posixpath.join(warehouse_dir(spark), safe))

    def table(self, name: str) -> str:
        return f"{quote(self.database)}.{quote(name)}"

    def location(self, name: str) -> str:
        return posixpath.join(self.root, name)


def _catalog_schema(catalog_columns: DataFrame | None, table: str) -> list[tuple[str, str]]:
    """Columns of ``table`` from the catalog listing, in ``field_id`` order.

    The listing is a small, fixed-size table (one row per column), so it is
    collected to build DDL.
    """
    if catalog_columns is None:
        base = EVENT_BASE_COLUMNS if table == "events" else IDENTIFY_COLUMNS
        return [(c, "timestamp" if c in TIME_COLUMNS else "string") for c in base]
    rows = (
        catalog_columns.where(F.col("table_name") == table)
        .select("column_name", "column_type", "field_id")
        .distinct()
        .orderBy("field_id")
        .collect()
    )
    return [(r["column_name"], r["column_type"]) for r in rows]


def files_exist(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(hpath))


def _create(spark: SparkSession, wh: Warehouse, name: str, columns: list[tuple[str, str]]) -> None:
    ddl = ", ".join(f"{quote(c)} {t}" for c, t in columns)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {wh.table(name)} ({ddl}, day date, batch_id bigint) "
        f"USING parquet PARTITIONED BY (day, batch_id) "
        f"OPTIONS (partitionOverwriteMode 'dynamic') "
        f"LOCATION '{wh.location(name)}'"
    )


def _register_existing(spark: SparkSession, wh: Warehouse, name: str, fallback: list[tuple[str, str]]) -> None:
    """Register a table whose files outlived an earlier session."""
    found = spark.read.option("mergeSchema", "true").parquet(wh.location(name)).schema
    data_cols = [(f.name, f.dataType.simpleString()) for f in found.fields if f.name not in PARTITION_COLUMNS]
    known = {c for c, _ in data_cols}
    data_cols += [(c, t) for c, t in fallback if c not in known]
    _create(spark, wh, name, data_cols)
    spark.sql(f"ALTER TABLE {wh.table(name)} RECOVER PARTITIONS")


def ensure_tables(spark: SparkSession, wh: Warehouse, catalog_columns: DataFrame | None = None) -> None:
    """Create the database and the three tables if absent; leave existing ones alone."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(wh.database)} LOCATION '{wh.root}'")
    for name in (*TABLES, "rejects"):
        if spark.catalog.tableExists(f"{wh.database}.{name}"):
            continue
        columns = list(REJECTS_COLUMNS) if name == "rejects" else _catalog_schema(catalog_columns, name)
        if files_exist(spark, wh.location(name)):
            _register_existing(spark, wh, name, columns)
        else:
            _create(spark, wh, name, columns)


def describe_tables(spark: SparkSession, wh: Warehouse, tables=TABLES) -> DataFrame:
    """One row per column of each table: position, type and partition flag."""
    rows = []
    for name in tables:
        for pos, f in enumerate(spark.table(wh.table(name)).schema.fields, start=1):
            rows.append((name, f.name, pos, f.dataType.simpleString(), f.name in PARTITION_COLUMNS))
    schema = "table_name string, column_name string, position int, data_type string, is_partition boolean"
    return spark.createDataFrame(rows, schema)


def table_columns(spark: SparkSession, wh: Warehouse, name: str) -> list[str]:
    return [f.name for f in spark.table(wh.table(name)).schema.fields]


def evolve_schema(spark: SparkSession, wh: Warehouse, names: list[str]) -> list[str]:
    """Add one nullable string column per new name, in a single schema change.

    Names already present (compared case-insensitively) are skipped; new
    ones are added in binary order. Returns the names actually added.
    """
    present = {c.lower() for c in table_columns(spark, wh, "events")}
    added = []
    for n in sorted(set(names)):
        if n.lower() not in present:
            present.add(n.lower())
            added.append(n)
    if added:
        cols = ", ".join(f"{quote(n)} string" for n in added)
        spark.sql(f"ALTER TABLE {wh.table('events')} ADD COLUMNS ({cols})")
        refresh_events(spark, wh)
    return added


def refresh_events(spark: SparkSession, wh: Warehouse) -> None:
    """Let readers of ``events`` and its view see new columns."""
    spark.catalog.refreshTable(f"{wh.database}.events")
    if spark.catalog.tableExists(f"{wh.database}.{ALL_EVENTS}"):
        show_events(spark, wh, closed_days(spark, wh))


def cluster_by_day(rows: DataFrame, time_col: str = "event_time", shuffle_partitions: int | None = None) -> DataFrame:
    """Lay rows out by UTC day of ``time_col``, in time order within each file.

    Range partitioning on ``(day, time)`` spreads a busy day over several
    tasks instead of hashing all of it into one.
    """
    cols = [F.col("day"), F.col(time_col)]
    spread = rows.repartitionByRange(shuffle_partitions, *cols) if shuffle_partitions else rows.repartitionByRange(*cols)
    return spread.sortWithinPartitions(*cols)


def batch_days(spark: SparkSession, wh: Warehouse, name: str, batch_id: int) -> set[str]:
    """Days in which a table has a partition of the batch, from the catalog alone."""
    shown = spark.sql(f"SHOW PARTITIONS {wh.table(name)} PARTITION (batch_id = {int(batch_id)})").collect()
    return {row[0].split("/")[0].removeprefix("day=") for row in shown}


def empty_days(spark: SparkSession, wh: Warehouse, name: str, batch_id: int, days: set[str]) -> None:
    """Replace what a batch has in ``days`` by nothing, then forget those partitions.

    Overwriting first keeps the rows away when a later session registers the
    table's folders again.
    """
    fields = [f for f in spark.table(wh.table(name)).schema.fields if f.name not in PARTITION_COLUMNS]
    nothing = "SELECT " + ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in fields) + " FROM range(0)"
    if name == "events" and days:
        reopen_days(spark, wh, days)
    for day in sorted(days):
        part = f"PARTITION (day = DATE'{day}', batch_id = {int(batch_id)})"
        spark.sql(f"INSERT OVERWRITE TABLE {wh.table(name)} {part} {nothing}")
        spark.sql(f"ALTER TABLE {wh.table(name)} DROP IF EXISTS {part}")
    spark.catalog.refreshTable(f"{wh.database}.{name}")


def _insert(df: DataFrame, wh: Warehouse, name: str, batch_id: int) -> None:
    """Write a batch's rows in place of all it had before, also in days that it no longer reaches."""
    spark = df.sparkSession
    before, closed = batch_days(spark, wh, name, batch_id), closed_days(spark, wh) if name == "events" else set()
    if before or closed:
        reached = {r[0].isoformat() for r in df.select("day").distinct().collect() if r[0]}
        if closed:  # before writing, so that a load that stops halfway leaves no outdated copy behind
            reopen_days(spark, wh, before | reached)
        before -= reached
    target = spark.table(wh.table(name))
    rows = df.select(*[F.col(quote(c)).cast(f.dataType) for c, f in zip(target.columns, target.schema.fields)])
    with table_writes(spark):
        rows.write.insertInto(wh.table(name), overwrite=True)
    empty_days(spark, wh, name, batch_id, before)


def property_columns(events: DataFrame) -> list[str]:
    """Custom properties that have a column of their own."""
    fixed = (*EVENT_BASE_COLUMNS, *PARTITION_COLUMNS)
    return [f.name for f in events.schema.fields if f.name not in fixed and f.dataType == T.StringType()]


def fit_columns(conformed: DataFrame, wh: Warehouse, max_columns: int) -> list[str]:
    """Make room in ``events`` for the properties of a batch; returns the new columns.

    Free places go to the properties that most rows have, ties by name. Only
    as many names as there are places come to the driver. If more are left,
    the table gets its map column.
    """
    spark = conformed.sparkSession
    table = spark.table(wh.table("events"))
    have = property_columns(table)
    found = conformed.select(F.explode("properties").alias("name", "value")).where(~F.col("name").isin(have) if have else F.lit(True))
    ranked = found.groupBy("name").agg(F.count("value").alias("rows")).orderBy(F.col("rows").desc(), "name")
    free = max(0, max_columns - len(have))
    names = [r["name"] for r in ranked.limit(free + 2).collect()]  # at most one of them is named like the map column
    added = evolve_schema(spark, wh, [n for n in names if n != MORE][:free])
    if len(names) > len(added) and MORE not in table.columns:
        spark.sql(f"ALTER TABLE {wh.table('events')} ADD COLUMNS ({MORE} map<string, string>)")
        refresh_events(spark, wh)
    return added


def append_events(conformed: DataFrame, wh: Warehouse, batch_id: int, max_columns: int = MAX_COLUMNS) -> list[str]:
    """Widen ``events`` for new properties, then write the batch; returns the new columns.

    ``conformed`` carries the base columns and a ``properties`` map.
    """
    spark = conformed.sparkSession
    added = fit_columns(conformed, wh, max_columns)
    columns = table_columns(spark, wh, "events")
    own = property_columns(spark.table(wh.table("events")))
    out = []
    for c in columns:
        if c in EVENT_BASE_COLUMNS:
            out.append(F.col(c))
        elif c == "day":
            out.append(utc_day(F.col("event_time")).alias("day"))
        elif c == "batch_id":
            out.append(F.lit(batch_id).cast("bigint").alias("batch_id"))
        elif c == MORE:
            out.append(F.map_filter("properties", lambda k, v: ~k.isin(own)).alias(MORE))
        else:
            out.append(F.try_element_at(F.col("properties"), F.lit(c)).alias(c))
    _insert(cluster_by_day(conformed.select(*out)), wh, "events", batch_id)
    return added


def append_identifies(conformed: DataFrame, wh: Warehouse, batch_id: int) -> None:
    rows = conformed.select(
        *IDENTIFY_COLUMNS,
        utc_day(F.col("event_time")).alias("day"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
    )
    _insert(cluster_by_day(rows), wh, "identifies", batch_id)


def append_rejects(rejects: DataFrame, wh: Warehouse, batch_id: int) -> None:
    """Append set-aside rows (``reason``, ``raw``, key columns, ``day``)."""
    cols = []
    for c, t in REJECTS_COLUMNS:
        cols.append(F.col(c).cast(t) if c in rejects.columns else F.lit(None).cast(t).alias(c))
    rows = rejects.select(*cols, F.col("day"), F.lit(batch_id).cast("bigint").alias("batch_id"))
    # range partitioning spreads one busy day over several tasks
    _insert(rows.repartitionByRange("day", "request_id", "shard_id", "sequence_number"), wh, "rejects", batch_id)


def clear_batch(spark: SparkSession, wh: Warehouse, batch_id: int, names=(*TABLES, "rejects")) -> None:
    """Remove all rows of one batch from the named tables."""
    for name in names:
        empty_days(spark, wh, name, batch_id, batch_days(spark, wh, name, batch_id))


def events_view(events: DataFrame) -> DataFrame:
    """User-facing events: base columns plus a map of non-null custom values, wherever they are kept.

    The storage-only ``day`` and ``batch_id`` columns are hidden.
    """
    custom = property_columns(events)
    if custom:
        pairs = F.map_from_entries(F.filter(
            F.array(*[F.struct(F.lit(c).alias("key"), F.col(quote(c)).alias("value")) for c in custom]),
            lambda e: e["value"].isNotNull(),
        ))
    else:
        pairs = F.create_map().cast(T.MapType(T.StringType(), T.StringType()))
    if dict(events.dtypes).get(MORE, "").startswith("map"):
        more = F.map_filter(MORE, lambda k, v: v.isNotNull())
        pairs = F.when(F.size(MORE) > 0, F.map_concat(pairs, more)).otherwise(pairs)
    return events.select(*EVENT_BASE_COLUMNS, pairs.alias("properties"))


def property_counts(events: DataFrame) -> DataFrame:
    """``property``, the number of rows with a value for it, and whether it is ``in_map`` instead of a column."""
    rows = events_view(events).select(F.explode("properties").alias("property", "value")).groupBy("property").agg(F.count(F.lit(1)).alias("rows"))
    names = events.sparkSession.createDataFrame([(c, False) for c in property_columns(events)], "property string, in_map boolean")
    if MORE in events.columns and MORE not in property_columns(events):
        shared = events.select(F.explode(F.map_keys(MORE)).alias("property")).distinct()
        names = names.unionByName(shared.withColumn("in_map", F.lit(True)))
    return names.join(rows, "property", "left").select("property", F.coalesce("rows", F.lit(0)).alias("rows"), "in_map")


def scan_time_range(events: DataFrame, start, end) -> DataFrame:
    """Rows with ``start <= event_time < end``, reading only overlapping days.

    The ``day`` predicate is derived from the bounds so partition pruning
    applies; the ``event_time`` predicate is pushed to the Parquet reader.
    """
    start_ts = F.lit(start).cast("timestamp") if isinstance(start, str) else F.lit(start)
    end_ts = F.lit(end).cast("timestamp") if isinstance(end, str) else F.lit(end)
    first_day = utc_day(start_ts)
    last_day = utc_day(F.timestamp_micros(F.unix_micros(end_ts) - 1))
    rows = events.where(
        (F.col("day") >= first_day) & (F.col("day") <= last_day)
        & (F.col("event_time") >= start_ts) & (F.col("event_time") < end_ts)
    )
    return events_view(rows)


def closed_days(spark: SparkSession, wh: Warehouse) -> set[str]:
    """Days that have a compacted copy."""
    if not spark.catalog.tableExists(f"{wh.database}.{CLOSED}"):
        return set()
    return {row[0].removeprefix("day=") for row in spark.sql(f"SHOW PARTITIONS {wh.table(CLOSED)}").collect()}


def show_events(spark: SparkSession, wh: Warehouse, closed: set[str]) -> None:
    """Point the readers' view at the compacted copies of ``closed`` days and the loader's rows of all others.

    Replacing the view is one step, so no reader misses a day or sees it twice.
    """
    columns = table_columns(spark, wh, "events")
    names = ", ".join(map(quote, columns))
    query = f"SELECT {names} FROM {wh.table('events')}"
    if closed:
        have = {c.lower() for c in table_columns(spark, wh, CLOSED)}
        kinds = dict(spark.table(wh.table("events")).dtypes)
        copied = ", ".join(quote(c) if c.lower() in have else f"CAST(NULL AS {kinds[c]}) AS {quote(c)}" for c in columns)
        days = ", ".join(f"DATE'{day}'" for day in sorted(closed))
        query = f"SELECT {copied} FROM {wh.table(CLOSED)} WHERE day IN ({days}) UNION ALL {query} WHERE day NOT IN ({days})"
    spark.sql(f"CREATE OR REPLACE VIEW {wh.table(ALL_EVENTS)} AS {query}")


def reopen_days(spark: SparkSession, wh: Warehouse, days: set[str]) -> None:
    """Let readers see the loader's rows again for days that changed after their compaction."""
    closed = closed_days(spark, wh)
    if changed := closed & days:
        show_events(spark, wh, closed - changed)
        parts = ", ".join(f"PARTITION (day = DATE'{day}')" for day in sorted(changed))
        spark.sql(f"ALTER TABLE {wh.table(CLOSED)} DROP IF EXISTS {parts}")


def compact_days(spark: SparkSession, wh: Warehouse, cutoff=None, target_rows_per_file: int = 5_000_000) -> DataFrame:
    """Copy the closed days (``day < cutoff``) of ``events`` into few files in order of time.

    The loader's table keeps a folder for each day and batch, which makes
    replays exact but leaves many small files. The copy is partitioned by day
    alone, and readers of the view ``all_events`` get it instead. A day that
    has a copy is not copied again until a load changes it. Rows stay as they
    are, duplicates included, and nothing is deleted.

    Returns one row per day of the view: ``day, rows, rewritten``.
    """
    table = spark.table(wh.table("events"))
    if cutoff is None:
        cutoff = table.agg(F.max("day")).first()[0]
    done = closed_days(spark, wh)
    rows = table.where(F.col("day") < F.lit(cutoff).cast("date"))
    if done:
        rows = rows.where(~F.col("day").isin([date.fromisoformat(day) for day in done]))
    counts = {r["day"].isoformat(): r["count"] for r in rows.groupBy("day").count().collect()}
    if counts:
        target = posixpath.join(wh.root, f"{CLOSED}_files", f"run-{uuid.uuid4().hex}")
        files = -(-sum(counts.values()) // target_rows_per_file)
        with table_writes(spark):
            cluster_by_day(rows, shuffle_partitions=files).write.partitionBy("day").parquet(target)
        fields = [f for f in table.schema.fields if f.name != "day"]
        if spark.catalog.tableExists(f"{wh.database}.{CLOSED}"):
            have = {c.lower() for c in table_columns(spark, wh, CLOSED)}
            if new := ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in fields if f.name.lower() not in have):
                spark.sql(f"ALTER TABLE {wh.table(CLOSED)} ADD COLUMNS ({new})")
        else:
            ddl = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in fields)
            spark.sql(f"CREATE TABLE {wh.table(CLOSED)} ({ddl}, day date) USING parquet PARTITIONED BY (day) "
                      f"LOCATION '{wh.location(CLOSED)}'")
        parts = " ".join(f"PARTITION (day = DATE'{day}') LOCATION '{posixpath.join(target, f'day={day}')}'" for day in sorted(counts))
        spark.sql(f"ALTER TABLE {wh.table(CLOSED)} ADD {parts}")
        spark.catalog.refreshTable(f"{wh.database}.{CLOSED}")
    show_events(spark, wh, done | set(counts))
    return spark.table(wh.table(ALL_EVENTS)).groupBy("day").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "rewritten", F.coalesce(F.col("day") < F.lit(cutoff).cast("date"), F.lit(False)))


def take_over_events(rows: DataFrame, wh: Warehouse) -> None:
    """Make the ``events`` table of a new warehouse from rows that were loaded elsewhere, in order of their batches.

    There is one folder for each day. Folders for each day and batch serve
    replays by the loader; for a long history of small batches they would take
    a file for every few rows.
    """
    rows.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {quote(wh.database)} LOCATION '{wh.root}'")
    with table_writes(rows.sparkSession):
        rows.repartitionByRange("day", "batch_id", "event_time").write.partitionBy("day").format("parquet").option(
            "path", wh.location("events")).saveAsTable(wh.table("events"))


def load_table_rows(rows: DataFrame, wh: Warehouse, name: str = "events") -> None:
    """Append rows that already carry ``day`` and ``batch_id`` to a warehouse table."""
    spark = rows.sparkSession
    target = spark.table(wh.table(name))
    cols = []
    for f in target.schema.fields:
        cols.append(F.col(quote(f.name)).cast(f.dataType) if f.name in rows.columns
                    else F.lit(None).cast(f.dataType).alias(f.name))
    spread = rows.select(*cols).repartitionByRange("day", "batch_id", "event_time")
    if name == "events":
        reopen_days(spark, wh, closed_days(spark, wh))
    with table_writes(spark):
        spread.write.insertInto(wh.table(name), overwrite=True)
    spark.catalog.refreshTable(f"{wh.database}.{name}")
