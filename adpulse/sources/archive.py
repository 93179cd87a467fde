"""The day-partitioned text archive, as stored lines or as a folder of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARCHIVE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def read_archive_lines(spark: SparkSession, path: str) -> DataFrame:
    """A parquet table of archive lines (dt, file_name, value)."""
    return spark.read.schema(ARCHIVE_LINE_SCHEMA).parquet(path)


def read_archive_folder(spark: SparkSession, root: str) -> DataFrame:
    """Text files under ``root/dt=yyyy-MM-dd/`` as (dt, file_name, value).

    The day folder is read as a string column (no type inference), and
    compressed files are decoded by their extension.
    """
    df = (
        spark.read.option("recursiveFileLookup", "false")
        .option("basePath", root)
        .schema(T.StructType([T.StructField("value", T.StringType()), T.StructField("dt", T.StringType())]))
        .text(root)
    )
    return df.select("dt", F.input_file_name().alias("file_name"), "value")
