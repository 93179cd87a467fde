"""Identity jobs: enrichment, coverage, reach, link conflicts and person merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.fields import EXPOSURE, POSITION, normalize_code
from adpulse.functions.timefmt import day_text
from adpulse.operators import devices, identity, records
from adpulse.operators.components import connected_components
from adpulse.operators.discovery import extended_links, identifier_sets, unlinked_identifiers
from adpulse.operators.records import once
from adpulse.plans import tables
from adpulse.plans.counts import CAMPAIGN_SQL
from adpulse.plans.events import CANON_SQL
from adpulse.plans.sqltext import over_clean_records
from adpulse.workspace import run_dir


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = devices.with_device_ids(records.clean(tables.envelopes(spark, tables_dir)))
    recs = c.select(*POSITION, "timestamp", "ni", "rt", "k", *devices.ID_FIELDS)
    return identity.enrich(recs, tables.table(spark, tables_dir, "id_links"))


def identity_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean record with the unified person id its device identifiers resolve to."""
    return _enriched(spark, tables_dir).select(*POSITION, "ni", "unified_id", "candidates")


_CANON_LINK = CANON_SQL["m0"].replace("m0", "id_value")
RECORD_IDS_SQL = " UNION ALL ".join(
    f"SELECT topic, \"partition\", \"offset\", '{t}' AS id_type, {CANON_SQL[f]} AS id_value FROM clean"
    for f, t in [("m0", "openudid"), ("m1", "android_id"), ("m2", "imei_md5"), ("m4", "aaid"), ("m5", "idfa"),
                 ("m6", "mac_md5")]
)
_ENRICH_CTE = f""", ids AS (SELECT * FROM ({RECORD_IDS_SQL}) WHERE id_value IS NOT NULL),
   lk AS (SELECT DISTINCT id_type, {_CANON_LINK} AS id_value, unified_id FROM id_links WHERE {_CANON_LINK} IS NOT NULL),
   per AS (SELECT topic, "partition", "offset", count(DISTINCT unified_id) AS c, min(unified_id) AS u
           FROM ids JOIN lk USING (id_type, id_value) GROUP BY ALL),
   enr AS (SELECT clean.*, CASE WHEN per.c = 1 THEN per.u END AS unified_id,
                  CAST(coalesce(per.c, 0) AS INTEGER) AS candidates
           FROM clean LEFT JOIN per USING (topic, "partition", "offset"))"""

IDENTITY_ENRICH_SQL = over_clean_records(_ENRICH_CTE + '\nSELECT topic, "partition", "offset", ni, unified_id, candidates FROM enr')


def identity_coverage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, clean records resolved to one person, to several, or to none."""
    e = _enriched(spark, tables_dir)
    return e.groupBy(day_text(F.col("timestamp")).alias("dt")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("candidates") == 1).alias("resolved"),
        F.count_if(F.col("candidates") > 1).alias("ambiguous"),
        F.count_if(F.col("candidates") == 0).alias("unresolved"),
    )


IDENTITY_COVERAGE_DAILY_SQL = over_clean_records(
    _ENRICH_CTE
    + """
SELECT dt, count(*) AS records, count(*) FILTER (WHERE candidates = 1) AS resolved,
       count(*) FILTER (WHERE candidates > 1) AS ambiguous, count(*) FILTER (WHERE candidates = 0) AS unresolved
FROM enr GROUP BY dt"""
)


def person_daily_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct resolved persons and exposures per (day, campaign)."""
    e = _enriched(spark, tables_dir).where(
        F.col("unified_id").isNotNull() & (F.col("rt") == EXPOSURE)
    ).withColumn("campaign", normalize_code(F.col("k"))).where(F.col("campaign").isNotNull())
    return e.groupBy(day_text(F.col("timestamp")).alias("dt"), "campaign").agg(
        F.count_distinct("unified_id").alias("persons"), F.count(F.lit(1)).alias("exposures")
    )


PERSON_DAILY_REACH_SQL = over_clean_records(
    _ENRICH_CTE
    + f"""
SELECT dt, {CAMPAIGN_SQL} AS campaign, count(DISTINCT unified_id) AS persons, count(*) AS exposures
FROM enr WHERE unified_id IS NOT NULL AND rt = '1' AND {CAMPAIGN_SQL} IS NOT NULL GROUP BY ALL"""
)


def identity_link_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers linked to more than one unified person id."""
    return identity.link_conflicts(tables.table(spark, tables_dir, "id_links"))


IDENTITY_LINK_CONFLICTS_SQL = f"""
SELECT id_type, v AS id_value, list_sort(list(DISTINCT unified_id)) AS unified_ids,
       CAST(count(DISTINCT unified_id) AS INTEGER) AS n, count(*) AS links
FROM (SELECT id_type, {_CANON_LINK} AS v, unified_id FROM id_links) WHERE v IS NOT NULL
GROUP BY id_type, v HAVING count(DISTINCT unified_id) >= 2
"""


def identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unified ids merged into connected groups through shared identifiers and shared records."""
    links = tables.table(spark, tables_dir, "id_links")
    c = devices.with_device_ids(records.clean(tables.envelopes(spark, tables_dir)))
    recs = once(c.select(*POSITION, *devices.ID_FIELDS))
    by_identifier = identity.canonical_links(links).select("id_type", "id_value", "unified_id").distinct()
    by_record = identity.record_persons(recs, links)
    edges = identity.star_edges(by_identifier, ["id_type", "id_value"]).unionByName(
        identity.star_edges(by_record, POSITION)
    )
    nodes = links.select(F.col("unified_id").alias("id"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component_id").select(F.col("id").alias("unified_id"), "component_id", "size")


IDENTITY_COMPONENTS_SQL = over_clean_records(
    _ENRICH_CTE
    + """,
   recp AS (SELECT DISTINCT topic, "partition", "offset", unified_id FROM ids JOIN lk USING (id_type, id_value)),
   e1 AS (SELECT l.unified_id AS a, m.mn AS b FROM lk l
          JOIN (SELECT id_type, id_value, min(unified_id) AS mn FROM lk GROUP BY ALL) m USING (id_type, id_value)),
   e2 AS (SELECT r.unified_id AS a, m.mn AS b FROM recp r
          JOIN (SELECT topic, "partition", "offset", min(unified_id) AS mn FROM recp GROUP BY ALL) m
          USING (topic, "partition", "offset")),
   e AS (SELECT a, b FROM e1 UNION SELECT b, a FROM e1 UNION SELECT a, b FROM e2 UNION SELECT b, a FROM e2),
   nodes AS (SELECT DISTINCT unified_id AS id FROM id_links),
   walk(id, label) AS (SELECT id, id FROM nodes UNION SELECT e.b, w.label FROM walk w JOIN e ON w.id = e.a),
   comp AS (SELECT id, min(label) AS component_id FROM walk GROUP BY id)
SELECT id AS unified_id, component_id, count(*) OVER (PARTITION BY component_id) AS size FROM comp"""
).replace("WITH rec AS", "WITH RECURSIVE rec AS", 1)


def identity_link_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers of clean records that the links lack, and whose they are; the extended links are written beside them."""
    root, links = run_dir(spark, "link-discovery"), tables.table(spark, tables_dir, "id_links")
    known = devices.with_device_ids(records.clean(tables.envelopes(spark, tables_dir)))
    identifier_sets(known).write.parquet(f"{root}/_stage/sets")
    unlinked_identifiers(spark.read.parquet(f"{root}/_stage/sets"), links).write.parquet(f"{root}/found")
    found = spark.read.parquet(f"{root}/found")
    extended_links(links, found).write.parquet(f"{root}/id_links")
    return found


IDENTITY_LINK_DISCOVERY_SQL = over_clean_records(
    _ENRICH_CTE
    + """,
   i AS (SELECT ids.*, id_type || ':' || id_value AS id FROM ids),
   m AS (SELECT topic, "partition", "offset", min(id) AS low FROM i GROUP BY ALL),
   e AS (SELECT id AS a, low AS b FROM i JOIN m USING (topic, "partition", "offset")
         UNION SELECT low, id FROM i JOIN m USING (topic, "partition", "offset")),
   walk(id, label) AS (SELECT DISTINCT id, id FROM i UNION SELECT e.b, w.label FROM walk w JOIN e ON w.id = e.a),
   grp AS (SELECT id, min(label) AS group_key FROM walk GROUP BY id),
   seen AS (SELECT id_type, id_value, id, min("timestamp") AS first_seen, max("timestamp") AS last_seen
            FROM i JOIN clean USING (topic, "partition", "offset") GROUP BY ALL),
   own AS (SELECT group_key, count(DISTINCT unified_id) AS persons, min(unified_id) AS one
           FROM grp JOIN lk ON id = lk.id_type || ':' || lk.id_value GROUP BY 1),
   size AS (SELECT group_key, count(*) AS group_size FROM grp GROUP BY 1)
SELECT id_type, id_value, group_key, group_size, coalesce(persons, 0) AS persons, CASE WHEN persons = 1 THEN one END AS unified_id,
       first_seen, last_seen
FROM seen JOIN grp USING (id) JOIN size USING (group_key) LEFT JOIN own USING (group_key)
WHERE (id_type, id_value) NOT IN (SELECT (id_type, id_value) FROM lk)"""
).replace("WITH rec AS", "WITH RECURSIVE rec AS", 1)
