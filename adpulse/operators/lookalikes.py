"""Persons like those who clicked a campaign, found through the campaigns that they clicked instead.

Two campaigns are alike when the same persons click both.  A person is like a
campaign's clickers when the campaigns that they clicked are like it.

Persons who clicked the same campaigns are equally alike, so such a set of
campaigns is rated once, and only for the campaigns nearest to its members.
No person is paired with a campaign before the ranking is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.workspace import stored


def clicked_sets(clicks: DataFrame) -> DataFrame:
    """(person, clicked, clicks) from (person, campaign) rows: the campaigns each person clicked, and how often."""
    return clicks.groupBy("person").agg(
        F.array_sort(F.collect_set("campaign")).alias("clicked"), F.count(F.lit(1)).alias("clicks")
    )


def nearest_campaigns(sets: DataFrame, neighbours: int, most_campaigns: int) -> DataFrame:
    """(campaign, near, likeness): the ``neighbours`` campaigns most like each, from (clicked, persons) rows.

    Likeness is the cosine between the two groups of clickers.  Persons who
    clicked more than ``most_campaigns`` campaigns, automated devices mostly,
    say nothing about which campaigns go together and aren't asked.
    """
    asked = sets.where(F.size("clicked") <= most_campaigns)
    each = asked.select("clicked", "persons", F.explode("clicked").alias("campaign"))
    sizes = each.groupBy("campaign").agg(F.sum("persons").alias("size"))
    pairs = each.select("campaign", F.explode("clicked").alias("near"), "persons").where("campaign != near")
    shared = pairs.groupBy("campaign", "near").agg(F.sum("persons").alias("shared"))
    sized = shared.join(sizes, "campaign").join(sizes.toDF("near", "near_size"), "near")
    likeness = F.round(F.col("shared") / F.sqrt(F.col("size") * F.col("near_size")), 9)
    nearest = Window.partitionBy("campaign").orderBy(F.desc("likeness"), "near")
    rated = sized.select("campaign", "near", likeness.alias("likeness"))
    return rated.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= neighbours).drop("n")


def lookalikes(clicks: DataFrame, audience: int = 500, neighbours: int = 50, most_campaigns: int = 100) -> DataFrame:
    """(campaign, rank, person, likeness, clicks): for each campaign the ``audience`` persons most like its clickers.

    ``clicks`` has a row (person, campaign) per click.  A person's likeness is the sum over the campaigns they
    clicked; of equally alike persons those with more clicks come first, then the smaller id.  Nobody is listed
    for a campaign that they clicked.
    """
    persons = clicked_sets(clicks).checkpoint()
    sets = persons.groupBy("clicked").agg(F.count(F.lit(1)).alias("persons"))
    # With its size known, Spark sends the short list to the sets, which then stay in place while they are rated.
    near = stored(nearest_campaigns(sets, neighbours, most_campaigns), "near_campaigns")

    found = sets.select("clicked", "persons", F.explode("clicked").alias("campaign")).join(near, "campaign")
    rated = found.where(~F.array_contains("clicked", F.col("near"))).groupBy("near", "clicked", "persons").agg(
        F.round(F.sum(F.col("likeness").cast("decimal(20,9)")), 9).cast("double").alias("likeness")
    )
    # A set has a person at least, so no campaign needs more than ``audience`` sets, and no set more persons.
    best = Window.partitionBy("near").orderBy(F.desc("likeness"), "clicked")
    chosen = rated.withColumn("n", F.row_number().over(best)).where(F.col("n") <= audience)
    before = F.sum("persons").over(best.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("persons")
    chosen = chosen.withColumn("before", before).where(F.col("before") < audience)
    first = Window.partitionBy("clicked").orderBy(F.desc("clicks"), "person")
    leading = persons.withColumn("place", F.row_number().over(first)).where(F.col("place") <= audience)
    rank = (F.col("before") + F.col("place")).alias("rank")
    listed = chosen.join(leading, "clicked").select(F.col("near").alias("campaign"), rank, "person", "likeness", "clicks")
    return listed.where(F.col("rank") <= audience)
