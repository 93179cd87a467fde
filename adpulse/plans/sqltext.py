"""Reference SQL (DuckDB dialect) that states what a job returns, used by the tests."""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    return resources.files("adpulse.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


CLEAN_RECORDS_SQL = load_sql("clean_records")


def over_clean_records(body: str) -> str:
    """A query over the shared CTEs rec, lab, decoded, clean (see clean_records.sql)."""
    return CLEAN_RECORDS_SQL + "\n" + body
