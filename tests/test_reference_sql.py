"""Each report with reference SQL returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

import duckdb
import pytest

from beaconflow.plans import queries as jobs
from beaconflow.plans.oracle import ORACLE_SQL
from compare import assert_same_rows

TABLES = ("requests", "stream_records", "client_actions", "tracked_events", "identifies", "catalog_columns", "site_events",
          "member_events")


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()], names


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, name, folder):
    from conftest import data_root

    data_dir = str(data_root() / folder)
    expected, names = duck_rows(data_dir, ORACLE_SQL[name])
    result = getattr(jobs, name)(spark, data_dir)
    assert result.columns == names
    actual = [r.asDict() for r in result.collect()]
    assert_same_rows(actual, expected, names, f"{name} on {folder}")
