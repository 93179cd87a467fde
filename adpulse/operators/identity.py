"""Identity resolution: device identifiers to unified person ids, and merging persons.

The identity links are a table (id_type, id_value, unified_id) exported by
an identity service.  Each distinct set of identifiers is resolved once,
with an equi-join on the canonical identifier; Spark broadcasts the links when its size estimate
allows, and otherwise shuffles both sides, with adaptive execution splitting
any identifier that many records share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.fields import DEVICE_ID_TYPES, POSITION, canonical_id


def canonical_links(links: DataFrame) -> DataFrame:
    """(id_type, id_value, unified_id) with canonical values; non-identifiers dropped."""
    return links.select("id_type", canonical_id(F.col("id_value")).alias("id_value"), "unified_id", "link_id").where(
        F.col("id_value").isNotNull()
    )


def record_identifiers(recs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(keep..., id_type, id_value) for each canonical identifier a record carries.

    ``recs`` already holds canonical m0..m6 (see devices.with_device_ids).
    """
    items = [F.struct(F.lit(t).alias("id_type"), F.col(f).alias("id_value")) for f, t in DEVICE_ID_TYPES.items()]
    return recs.select(*(keep or POSITION), F.inline(F.array(*items))).where(F.col("id_value").isNotNull())


def _links(links: DataFrame) -> DataFrame:
    return canonical_links(links).select("id_type", "id_value", "unified_id").distinct()


def record_persons(recs: DataFrame, links: DataFrame) -> DataFrame:
    """(position, unified_id): every distinct person a record's identifiers link to."""
    ids = record_identifiers(recs)
    return ids.join(_links(links), ["id_type", "id_value"]).select(*POSITION, "unified_id").distinct()


def enrich(recs: DataFrame, links: DataFrame) -> DataFrame:
    """One row per record position with ``candidates`` (distinct persons matched) and
    ``unified_id`` (set only when exactly one).

    ``recs`` may hold redelivered copies, which are collapsed.  A device sends
    the same identifiers with all its records, so each set of identifiers is
    looked up once, and a record is shuffled once, with a short key for its set.
    """
    carry = [c for c in recs.columns if c not in DEVICE_ID_TYPES]
    known = F.coalesce(*DEVICE_ID_TYPES).isNotNull()
    fields = [F.coalesce(f, F.lit("")) for f in DEVICE_ID_TYPES]
    # Records without identifiers match nothing; keys made of their positions spread them over all tasks.
    key = {
        "_set": F.when(known, F.xxhash64(*fields)).otherwise(F.xxhash64(*POSITION)),
        "_check": F.when(known, F.xxhash64(*reversed(fields))).otherwise(F.xxhash64(*reversed(POSITION))),
    }
    keyed = recs.withColumns(key)
    sets = keyed.where(known).select(*key, *DEVICE_ID_TYPES).distinct()
    found = record_identifiers(sets, list(key)).join(_links(links), ["id_type", "id_value"])
    persons = found.groupBy(*key).agg(F.min("unified_id").alias("_low"), F.count_distinct("unified_id").cast("int").alias("_n"))
    joined = keyed.select(*carry, *key).join(persons, list(key), "left").distinct()
    return joined.select(
        *carry, F.when(F.col("_n") == 1, F.col("_low")).alias("unified_id"), F.coalesce("_n", F.lit(0)).alias("candidates")
    )


def link_conflicts(links: DataFrame) -> DataFrame:
    """Identifiers that the links attach to two or more unified ids."""
    c = canonical_links(links)
    g = c.groupBy("id_type", "id_value").agg(
        F.array_sort(F.collect_set("unified_id")).alias("unified_ids"),
        F.count(F.lit(1)).alias("links"),
    )
    return g.withColumn("n", F.size("unified_ids")).where(F.col("n") >= 2).select(
        "id_type", "id_value", "unified_ids", "n", "links"
    )


def star_edges(groups: DataFrame, group_cols: list[str]) -> DataFrame:
    """Edges joining every member of a group to the group's smallest member.

    Linear in the group size (no pairs), which connects the group just as a
    clique would.
    """
    low = groups.groupBy(*group_cols).agg(F.min("unified_id").alias("dst"))
    return (
        groups.join(low, group_cols)
        .where(F.col("unified_id") != F.col("dst"))
        .select(F.col("unified_id").alias("src"), "dst")
        .distinct()
    )
