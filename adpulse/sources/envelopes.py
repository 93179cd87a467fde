"""Topic records ("envelopes") as batch tables or streams, with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.fields import POSITION

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Read a parquet table of topic records with the declared envelope schema."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def stream_envelopes(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream topic records as envelopes.

    For files landed under ``path`` (a folder or glob) the schema is declared,
    never inferred.  With ``fmt="kafka"`` the broker source is used
    (``path`` is ignored; pass ``subscribe`` or ``assign``, the bootstrap
    servers and ``startingOffsets`` as options) and its columns are mapped to
    the envelope: key and value cast to strings, ``timestampType`` renamed.
    """
    reader = spark.readStream.format(fmt)
    if fmt != "kafka":
        reader = reader.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    if fmt == "kafka":
        raw = reader.load()
        return raw.select(
            F.col("topic").cast("string").alias("topic"),
            F.col("partition").cast("int").alias("partition"),
            F.col("offset").cast("long").alias("offset"),
            F.col("timestamp").cast("timestamp").alias("timestamp"),
            F.col("timestampType").cast("int").alias("timestamp_type"),
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
        )
    return reader.load(path)


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): redelivered copies are identical rows.

    Hash-partitions on the full position, which spreads hot topic partitions
    evenly; partial aggregation drops copies that share an input split before
    the shuffle.
    """
    return df.dropDuplicates(POSITION)
