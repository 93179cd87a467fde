"""Comparing Spark results with reference SQL run by DuckDB, and building envelope rows."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import re
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, SparkSession

from adpulse.sources.envelopes import ENVELOPE_SCHEMA

TABLES = ["envelopes", "offset_ledger", "archive_lines", "exposure_daily", "click_daily", "id_links"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(df: DataFrame) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def sql_rows(tables_dir: str, sql: str) -> tuple[list[str], Counter]:
    rel = duck(tables_dir).sql(sql)
    return list(rel.columns), Counter(tuple(norm(x) for x in r) for r in rel.fetchall())


def assert_same(df: DataFrame, tables_dir: str, sql: str) -> None:
    cols, expected = sql_rows(tables_dir, sql)
    assert df.columns == cols
    got = rows(df)
    missing, extra = expected - got, got - expected
    assert not missing and not extra, f"missing={list(missing)[:3]} extra={list(extra)[:3]}"


def envelopes_df(spark: SparkSession, records: list[tuple]) -> DataFrame:
    """Envelope rows (topic, partition, offset, timestamp, timestamp_type, key, value)."""
    return spark.createDataFrame(records, ENVELOPE_SCHEMA)


def ts(text: str) -> dt.datetime:
    """A UTC instant from 'yyyy-MM-dd HH:mm:ss[.ffffff]'."""
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=dt.timezone.utc)


def shuffles(df: DataFrame) -> list[str]:
    """The keys of all shuffles in the plan of ``df`` before it runs."""
    found = io.StringIO()
    with contextlib.redirect_stdout(found):
        df.explain()
    return re.findall(r"hashpartitioning\(([^)]*)\)", found.getvalue())
