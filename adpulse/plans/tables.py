"""Loading the input tables of a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adpulse.sources.archive import read_archive_lines
from adpulse.sources.envelopes import read_envelopes
from adpulse.sources.ledger import read_ledger


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_envelopes(spark, table_path(tables_dir, "envelopes"))


def ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_ledger(spark, table_path(tables_dir, "offset_ledger"))


def archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_archive_lines(spark, table_path(tables_dir, "archive_lines"))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
