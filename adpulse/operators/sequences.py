"""Orders in which devices commonly see campaigns within a visit.

Common lists grow by one campaign at a time.  For each visit that contains a
list, only the earliest place where the list is complete is kept: whatever
follows there, the visit contains too.  Lists that too few visits contain are
dropped before they grow, as no longer list can have more visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.fields import CLICK, EXPOSURE, POSITION

VISIT = ["device_key", "visit"]


def _common(found: DataFrame, least: int) -> DataFrame:
    """(campaigns, visits, clicked_visits) of the lists that at least ``least`` visits contain."""
    counts = found.groupBy("campaigns").agg(F.count(F.lit(1)).alias("visits"), F.count_if("clicked").alias("clicked_visits"))
    return counts.where(F.col("visits") >= least).checkpoint()


def only_common(found: DataFrame, common: DataFrame) -> DataFrame:
    """The rows of ``found`` whose ``campaigns`` are common.

    A common list takes its share of all visits, so their number doesn't grow with the visits and every task
    gets them.  Shuffled by list instead, all visits of a leading campaign would be sorted by one task.
    """
    return found.join(F.broadcast(common.select("campaigns")), "campaigns", "left_semi")


def of_longer_visits(shown: DataFrame, visits: DataFrame) -> DataFrame:
    """(visit, clicked, campaign, at): the exposures of visits with two or more; others contain no list of two."""
    longer = visits.where(F.col("exposures") > 1).drop("exposures")
    return shown.join(longer, VISIT).select(*VISIT, "clicked", "campaign", "at")


def next_shown(found: DataFrame, shown: DataFrame) -> DataFrame:
    """``found`` lists with one more campaign, each at the first place after the list's end that shows it.

    ``before`` is where the visit showed the campaign last.  At the first place it isn't after the end, so
    later places make no rows that would have to be sorted and summed up.
    """
    is_next = (F.col("at") > F.col("end")) & (F.col("before").isNull() | (F.col("before") <= F.col("end")))
    return found.join(shown, VISIT).where(is_next).select(
        *VISIT, "clicked", F.concat("campaigns", F.array("campaign")).alias("campaigns"), F.col("at").alias("end")
    )


def common_sequences(touches: DataFrame, one_in: int = 2000, fewest: int = 2) -> DataFrame:
    """(campaigns, visits, clicked_visits): the lists of two or more campaigns that enough visits contain.

    ``touches`` has (position, timestamp, rt, campaign, device_key, visit).  Enough is one in ``one_in`` of the
    visits with a campaign, and ``fewest`` at least.  Other campaigns may stand between those of a list.
    """
    touches = touches.select(*VISIT, "rt", "campaign", F.struct("timestamp", *POSITION).alias("at")).checkpoint()
    is_shown = (F.col("rt") == EXPOSURE) & F.col("campaign").isNotNull()
    visits = touches.groupBy(*VISIT).agg(
        F.count_if(is_shown).alias("exposures"), F.bool_or(F.col("rt") == CLICK).alias("clicked")
    ).where(F.col("exposures") > 0).checkpoint()
    least = max(fewest, -(-visits.count() // one_in))

    in_order = Window.partitionBy(*VISIT, "campaign").orderBy("at")
    shown = of_longer_visits(touches.where(is_shown), visits).withColumn("before", F.lag("at").over(in_order)).checkpoint()
    found = shown.where(F.col("before").isNull()).select(*VISIT, "clicked", F.array("campaign").alias("campaigns"), F.col("at").alias("end"))
    common = _common(found, least)
    known = common.select(F.col("campaigns")[0].alias("campaign"))
    shown = shown.join(F.broadcast(known), "campaign", "left_semi").drop("clicked").checkpoint()
    levels = common.limit(0)
    while not common.isEmpty():
        found = next_shown(only_common(found, common), shown).checkpoint()
        common = _common(found, least)
        levels = levels.unionByName(common)
    return levels
