"""Person jobs: one profile per person, and erasure of persons on request."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.fields import normalize_code
from adpulse.operators import devices, persons, records
from adpulse.operators.archive import read_lines, write_lines
from adpulse.plans import tables
from adpulse.plans.counts import CHANNEL_SQL
from adpulse.plans.events import CANON_SQL
from adpulse.plans.identity import IDENTITY_COMPONENTS_SQL, RECORD_IDS_SQL, identity_components
from adpulse.plans.sqltext import over_clean_records
from adpulse.workspace import run_dir

#: Persons not seen since this moment are the ones erased by default.
UNSEEN_SINCE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

_LINK_ID = CANON_SQL["m0"].replace("m0", "id_value")


def person_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers, activity, exposures, clicks and favourite channel of each group of linked persons."""
    groups = identity_components(spark, tables_dir).checkpoint()
    known = devices.with_device_ids(records.clean(tables.envelopes(spark, tables_dir)))
    return persons.profiles(
        known.withColumn("channel", normalize_code(F.col("p"))), tables.table(spark, tables_dir, "id_links"), groups
    )


PERSON_PROFILES_SQL = over_clean_records(
    f""", groups AS ({IDENTITY_COMPONENTS_SQL}),
       lk AS (SELECT DISTINCT id_type, {_LINK_ID} AS id_value, component_id AS person_id
              FROM id_links JOIN groups USING (unified_id) WHERE {_LINK_ID} IS NOT NULL),
       ids AS ({RECORD_IDS_SQL}),
       own AS (SELECT DISTINCT topic, "partition", "offset", person_id FROM ids JOIN lk USING (id_type, id_value)),
       r AS (SELECT person_id, dt, "timestamp" AS ts, rt, {CHANNEL_SQL} AS channel
             FROM own JOIN clean USING (topic, "partition", "offset")),
       a AS (SELECT person_id, count(*) FILTER (WHERE rt = '1') AS exposures, count(*) FILTER (WHERE rt = '2') AS clicks,
                    count(DISTINCT dt) AS active_days, min(ts) AS first_time, max(ts) AS last_time FROM r GROUP BY 1),
       t AS (SELECT person_id, channel FROM r WHERE rt IN ('1', '2') AND channel IS NOT NULL GROUP BY person_id, channel
             QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY count(*) DESC, channel) = 1),
       i AS (SELECT person_id, count(*) AS identifiers FROM lk GROUP BY 1),
       p AS (SELECT component_id AS person_id, count(*) AS unified_ids FROM groups GROUP BY 1)
       SELECT person_id, unified_ids, coalesce(identifiers, 0) AS identifiers, coalesce(exposures, 0) AS exposures,
              coalesce(clicks, 0) AS clicks, coalesce(active_days, 0) AS active_days, first_time, last_time,
              channel AS top_channel
       FROM p LEFT JOIN i USING (person_id) LEFT JOIN a USING (person_id) LEFT JOIN t USING (person_id)"""
)


def erase(spark: SparkSession, lines: DataFrame, links: DataFrame, chosen: DataFrame, root: str) -> None:
    """Write ``lines`` and ``links`` without the persons in ``chosen`` (unified_id) to ``archive`` and ``id_links`` under ``root``."""
    erased = links.join(chosen, "unified_id", "left_semi")
    write_lines(persons.lines_without(lines, persons.erased_identifiers(erased)), f"{root}/archive", mode="overwrite")
    links.join(chosen, "unified_id", "left_anti").write.mode("overwrite").parquet(f"{root}/id_links")


def person_erasure(spark: SparkSession, tables_dir: str, unseen_since: dt.datetime = UNSEEN_SINCE) -> DataFrame:
    """Lines removed and kept per day, after erasing all persons last seen before ``unseen_since``."""
    lines, links = tables.archive_lines(spark, tables_dir), tables.table(spark, tables_dir, "id_links")
    old = F.coalesce(F.col("last_seen") < F.lit(unseen_since), F.lit(False))
    chosen = links.groupBy("unified_id").agg(F.bool_and(old).alias("old")).where("old").select("unified_id")
    root = run_dir(spark, "erasure")
    erase(spark, lines, links, chosen, root)
    before = lines.groupBy("dt").agg(F.count(F.lit(1)).alias("lines"))
    kept = read_lines(spark, f"{root}/archive").groupBy("dt").agg(F.count(F.lit(1)).alias("n"))
    left = F.coalesce("n", F.lit(0))
    return before.join(kept, "dt", "left").select("dt", (F.col("lines") - left).alias("removed"), left.alias("kept"))


PERSON_ERASURE_SQL = f"""
WITH gone AS (SELECT unified_id FROM id_links GROUP BY 1
              HAVING bool_and(coalesce(last_seen AT TIME ZONE 'UTC' < TIMESTAMP '2026-03-01', false))),
     ids AS (SELECT DISTINCT {_LINK_ID} AS piece FROM id_links JOIN gone USING (unified_id) WHERE {_LINK_ID} IS NOT NULL),
     hit AS (SELECT DISTINCT value FROM (SELECT value, unnest(string_split(value, ';')) AS id_value FROM archive_lines)
             WHERE {_LINK_ID} IN (SELECT piece FROM ids))
SELECT dt, count(*) FILTER (WHERE hit.value IS NOT NULL) AS removed, count(*) FILTER (WHERE hit.value IS NULL) AS kept
FROM archive_lines a LEFT JOIN hit ON a.value = hit.value GROUP BY dt
"""
