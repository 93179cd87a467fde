"""Persons: activity profiles across linked devices, and removal of their identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.fields import CLICK, EXPOSURE, POSITION, canonical_id
from adpulse.functions.lines import split_line
from adpulse.functions.timefmt import day_text
from adpulse.operators.identity import canonical_links, record_identifiers
from adpulse.workspace import run_dir


def profiles(recs: DataFrame, links: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per group of persons, also of those without records.

    ``recs`` are clean records with canonical identifiers and ``channel``;
    ``groups`` has (unified_id, component_id).  Records are summed up per
    person, day and channel before anything else.
    """
    owners = canonical_links(links).join(groups, "unified_id").select(
        "id_type", "id_value", F.col("component_id").alias("person_id")
    ).distinct()
    ids = record_identifiers(recs, [*POSITION, "timestamp", "rt", "channel"])
    owned = ids.join(owners, ["id_type", "id_value"]).drop("id_type", "id_value").distinct()
    daily = owned.groupBy("person_id", "channel", day_text(F.col("timestamp")).alias("dt")).agg(
        F.count_if(F.col("rt") == EXPOSURE).alias("exposures"), F.count_if(F.col("rt") == CLICK).alias("clicks"),
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
    ).checkpoint()
    activity = daily.groupBy("person_id").agg(
        F.sum("exposures").alias("exposures"), F.sum("clicks").alias("clicks"), F.count_distinct("dt").alias("active_days"),
        F.min("first").alias("first_time"), F.max("last").alias("last_time"),
    )
    by_channel = daily.where(F.col("channel").isNotNull()).groupBy("person_id", "channel").agg(
        F.sum(F.col("exposures") + F.col("clicks")).alias("n")
    )
    favourite = by_channel.where("n > 0").groupBy("person_id").agg(F.min(F.struct(-F.col("n"), "channel"))["channel"].alias("top_channel"))
    people = groups.groupBy(F.col("component_id").alias("person_id")).agg(F.count(F.lit(1)).alias("unified_ids"))
    identifiers = owners.groupBy("person_id").agg(F.count(F.lit(1)).alias("identifiers"))
    all_of = people.join(identifiers, "person_id", "left").join(activity, "person_id", "left").join(favourite, "person_id", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("identifiers", "exposures", "clicks", "active_days")]
    return all_of.select("person_id", "unified_ids", *counts, "first_time", "last_time", "top_channel")


def erased_identifiers(links: DataFrame) -> DataFrame:
    """(piece): the identifiers of ``links`` as archive lines are searched for them.

    Repeats stay: without a step between shuffle and join, Spark can split the task of a piece that most lines have.
    """
    return links.select(canonical_id(F.col("id_value")).alias("piece")).where(F.col("piece").isNotNull())


def lines_without(lines: DataFrame, identifiers: DataFrame) -> DataFrame:
    """The archive lines of which no piece is one of ``identifiers``, whatever its case and padding.

    Nearly all lines share some pieces, such as the mark of an empty field, so
    a piece comes with two hashes of its line instead of the line.  The lines to remove are written first: with their size known, Spark sends
    a small table to the lines instead of shuffling the archive.
    """
    line = {"_line": F.xxhash64("value"), "_check": F.xxhash64(F.reverse("value"))}
    pieces = F.transform(split_line(F.col("value")), canonical_id)
    found = lines.withColumns(line).select(*line, F.explode(F.array_distinct(pieces)).alias("piece")).join(identifiers, "piece", "left_semi")
    path = run_dir(lines.sparkSession, "erased_lines")
    found.select(*line).distinct().write.parquet(path)
    return lines.withColumns(line).join(lines.sparkSession.read.parquet(path), list(line), "left_anti").select(lines.columns)
