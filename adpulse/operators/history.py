"""One table of typed events from archive lines and topic records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.fields import EVENT_FIELDS, POSITION, blank_to_null, normalize_code
from adpulse.functions.lines import FIELDS_PER_LINE, strip_trailer
from adpulse.functions.timefmt import day_text, parse_report_time
from adpulse.operators import devices, records
from adpulse.operators.archive import decode_lines

HISTORY_SCHEMA = T.StructType(
    [T.StructField("origin", T.StringType()), T.StructField("dt", T.StringType()), T.StructField("event_time", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in ("campaign", "channel", "rt", "ns", "ni", "device_key")]
)


def _typed(fields: DataFrame, origin: str, time: Column, day: Column, order: Column, own_key: Column) -> DataFrame:
    """(key, order, event): ``key`` is the event id, or for events without one the row's own."""
    event = F.struct(
        F.lit(origin).alias("origin"), day.alias("dt"), time.alias("event_time"),
        normalize_code(F.col("k")).alias("campaign"), normalize_code(F.col("p")).alias("channel"), "rt", "ns", "ni", "device_key",
    )
    key = F.struct("ni", F.when(F.col("ni").isNull(), own_key).alias("own"))
    return devices.with_device_ids(fields).select(key.alias("key"), order.alias("order"), event.alias("event"))


def event_history(envelopes: DataFrame, lines: DataFrame) -> DataFrame:
    """Each event once: the first copy in the topic, else the first archive line that holds it.

    Events are the same when they share an event id; those without one stay
    all, but for redelivered records and lines repeated within a day.
    """
    none = {"time": F.lit(None).cast("timestamp"), "text": F.lit(None).cast("string"), "int": F.lit(None).cast("int"), "long": F.lit(None).cast("long")}
    recs = records.clean(envelopes)
    position = F.concat_ws("\u0000", *POSITION)
    place = F.struct(F.lit(0).alias("late"), F.col("timestamp").alias("t"), "topic", "partition", "offset",
                     none["text"].alias("dt"), none["text"].alias("line"))
    topic = _typed(recs, "topic", F.col("timestamp"), day_text(F.col("timestamp")), place, position)

    plain = lines.select("dt", strip_trailer(F.col("value")).alias("value")).withColumn("line", F.col("value"))
    good = decode_lines(plain).where(F.col("field_count") == FIELDS_PER_LINE)
    fields = good.withColumns({f: blank_to_null(F.col(f)) for f in EVENT_FIELDS})
    told = parse_report_time(F.col("reportTime"))
    place = F.struct(F.lit(1).alias("late"), none["time"].alias("t"), none["text"].alias("topic"), none["int"].alias("partition"),
                     none["long"].alias("offset"), "dt", "line")
    archived = _typed(fields, "archive", told, F.coalesce(day_text(told), "dt"), place, F.concat_ws("\u0000", "dt", "line"))
    return topic.unionByName(archived).groupBy("key").agg(F.min_by("event", "order").alias("event")).select("event.*")


def write_history(events: DataFrame, root: str) -> None:
    """Write the events filed by ``dt``; a repeated run replaces the table by the same rows."""
    events.write.mode("overwrite").partitionBy("dt").parquet(root)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(root).select(HISTORY_SCHEMA.names)
