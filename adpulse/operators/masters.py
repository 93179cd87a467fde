"""One master record per campaign, whatever its records call it.

A record's message key holds the campaign's code, its payload a code or a
name.  Records without a key get their code from what the payload says: a
known code, or a name that goes with one code only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.fields import CLICK, EXPOSURE


def spellings(rows: DataFrame) -> DataFrame:
    """Counts and times of (timestamp, rt, own, campaign, channel) rows per combination of the last three.

    There are few combinations, however many records a campaign has.
    """
    return rows.groupBy("own", "campaign", "channel").agg(
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
        F.count_if(F.col("rt") == EXPOSURE).alias("exposures"), F.count_if(F.col("rt") == CLICK).alias("clicks"),
    )


def with_codes(found: DataFrame) -> DataFrame:
    """``spellings`` with ``code``: the own code, else the campaign if it is a code, else the only code that goes with it."""
    keyed = found.where("own IS NOT NULL")
    codes = keyed.select(F.col("own").alias("campaign"), F.col("own").alias("_same")).distinct()
    named = keyed.groupBy("campaign").agg(F.min("own").alias("_named"), F.max("own").alias("_last")).where("_named = _last")
    joined = found.join(codes, "campaign", "left").join(named.drop("_last"), "campaign", "left")
    return joined.withColumn("code", F.coalesce("own", "_same", "_named")).drop("_same", "_named")


def master_records(coded: DataFrame) -> DataFrame:
    """(code, names, channels, first_time, last_time, exposures, clicks): one row per code, and one for records without any."""
    name = F.when(~F.col("campaign").eqNullSafe(F.col("code")), F.col("campaign"))
    return coded.groupBy("code").agg(
        F.array_sort(F.collect_set(name)).alias("names"), F.array_sort(F.collect_set("channel")).alias("channels"),
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
        F.sum("exposures").alias("exposures"), F.sum("clicks").alias("clicks"),
    )
