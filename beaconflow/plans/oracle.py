"""Reference SQL for reports whose result plain SQL can state.

Each ``.sql`` file beside the report code (``beaconflow/operators/sql``) is
one statement, named after the job it checks, written for DuckDB over the
input tables registered as views under their own names. Tests compare each
statement's result with the Spark job of the same name.
"""

from __future__ import annotations

from importlib import resources


def load_reference_sql() -> dict[str, str]:
    folder = resources.files("beaconflow.operators").joinpath("sql")
    return {
        entry.name[:-4]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }


ORACLE_SQL: dict[str, str] = load_reference_sql()
