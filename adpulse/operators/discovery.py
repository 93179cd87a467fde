"""Device identifiers that the identity links lack, and the persons they belong to.

Identifiers that records carry together belong to one device, and devices
that share an identifier to one group.  A group with links to one person lends
that person to its other identifiers; a group without links is a new person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.fields import DEVICE_ID_TYPES
from adpulse.operators.components import component_stars
from adpulse.operators.identity import canonical_links


def _name(id_type: Column, id_value: Column) -> Column:
    return F.concat(id_type, F.lit(":"), id_value)


def identifier_sets(recs: DataFrame) -> DataFrame:
    """(ids, first_seen, last_seen): each set of identifiers that records carry, named 'type:value'.

    ``recs`` holds ``timestamp`` and canonical m0..m6, and may hold redelivered copies.
    """
    names = F.array_compact(F.array(*[_name(F.lit(t), F.col(f)) for f, t in DEVICE_ID_TYPES.items()]))
    known = recs.select(F.array_sort(names).alias("ids"), "timestamp").where(F.size("ids") > 0)
    return known.groupBy("ids").agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))


def unlinked_identifiers(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Each identifier of ``sets`` that no link holds, with its group and the persons linked to that group.

    The columns are id_type, id_value, group_key (the group's smallest
    identifier), group_size, persons, unified_id (of the only person, else
    null), first_seen and last_seen.
    """
    seen = sets.select(F.explode("ids").alias("id"), "first_seen", "last_seen").groupBy("id").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
    smallest = F.get("ids", F.lit(0))
    edges = sets.where(F.size("ids") > 1).select(smallest.alias("dst"), F.explode("ids").alias("src"))
    stars = component_stars(edges).select(F.col("src").alias("id"), F.col("dst").alias("group_key"))
    grouped = seen.join(stars, "id", "left").withColumn("group_key", F.coalesce("group_key", "id"))

    linked = canonical_links(links).select(_name(F.col("id_type"), F.col("id_value")).alias("id"), "unified_id").distinct()
    sizes = grouped.groupBy("group_key").agg(F.count(F.lit(1)).alias("group_size"))
    owners = grouped.select("id", "group_key").join(linked, "id").select("group_key", "unified_id").distinct()
    persons = owners.groupBy("group_key").agg(F.count("unified_id").alias("persons"), F.min("unified_id").alias("_one"))
    left = grouped.join(linked.select("id"), "id", "left_anti").join(sizes, "group_key").join(persons, "group_key", "left")
    return left.select(
        F.substring_index("id", ":", 1).alias("id_type"), F.expr("substr(id, instr(id, ':') + 1)").alias("id_value"),
        "group_key", "group_size", F.coalesce("persons", F.lit(0)).alias("persons"),
        F.when(F.col("persons") == 1, F.col("_one")).alias("unified_id"), "first_seen", "last_seen",
    )


def new_ids(keys: DataFrame, used: DataFrame) -> DataFrame:
    """(key, id): a number for each distinct ``key``, unlike all others and those in ``used`` (id).

    Numbers are drawn by hashing, so a repeated run gives the same ones; keys
    whose number is taken draw again.
    """
    left, found, draw = keys.select("key").distinct(), None, 0
    while found is None or not left.isEmpty():
        drawn = left.select("key", F.xxhash64("key", F.lit(draw)).alias("id")).join(used, "id", "left_anti")
        won = drawn.groupBy("id").agg(F.min("key").alias("key")).select("key", "id").checkpoint()
        left = left.join(won, "key", "left_anti").checkpoint()
        used = used.select("id").unionByName(won.select("id"))
        found, draw = won if found is None else found.unionByName(won), draw + 1
    return found


def extended_links(links: DataFrame, found: DataFrame) -> DataFrame:
    """``links`` and a new one for each of ``found`` (see unlinked_identifiers) whose group has at most one person."""
    sure = found.where("persons < 2")
    persons = new_ids(sure.where("persons = 0").select(F.col("group_key").alias("key")), links.select(F.col("unified_id").alias("id")))
    named = sure.withColumn("_name", _name(F.col("id_type"), F.col("id_value")))
    rows = new_ids(named.select(F.col("_name").alias("key")), links.select(F.col("link_id").alias("id")))
    added = (
        named.join(persons.select(F.col("key").alias("group_key"), F.col("id").alias("_new")), "group_key", "left")
        .join(rows.select(F.col("key").alias("_name"), F.col("id").alias("link_id")), "_name")
        .withColumn("unified_id", F.coalesce("unified_id", "_new"))
    )
    return links.unionByName(added.select("link_id", "unified_id", "id_type", "id_value", "first_seen", "last_seen"), allowMissingColumns=True)
