-- Clean tracking records in DuckDB: one row per distinct record position,
-- payload strictly decoded (last occurrence of a repeated name wins), blank
-- fields as NULL.  Used as the shared prefix of the reference queries.
WITH rec AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", timestamp_type, key, value
  FROM envelopes
),
lab AS (
  SELECT *,
    CASE
      WHEN value IS NULL OR NOT regexp_matches(value, '[^\x00-\x20]') THEN 'empty'
      WHEN NOT regexp_matches(value, '^[ \t\n\r]*\{.*\}[ \t\n\r]*$', 's')
        OR NOT coalesce(try(json_valid(value)), false) THEN 'malformed'
    END AS reject_reason
  FROM rec
),
kv AS (
  SELECT l.topic, l."partition", l."offset", j.key AS name, j.id AS ord,
         json_extract_string(j.value, '$') AS val, j.type AS jtype
  FROM lab l, json_each(l.value) j
  WHERE l.reject_reason IS NULL
),
fld AS (
  SELECT topic, "partition", "offset",
    (list(val ORDER BY ord) FILTER (WHERE name = 'reportTime'))[-1] AS reportTime,
    (list(val ORDER BY ord) FILTER (WHERE name = 'k'))[-1] AS k,
    (list(val ORDER BY ord) FILTER (WHERE name = 'p'))[-1] AS p,
    (list(val ORDER BY ord) FILTER (WHERE name = 'rt'))[-1] AS rt,
    (list(val ORDER BY ord) FILTER (WHERE name = 'ns'))[-1] AS ns,
    (list(val ORDER BY ord) FILTER (WHERE name = 'ni'))[-1] AS ni,
    (list(val ORDER BY ord) FILTER (WHERE name = 'm0'))[-1] AS m0,
    (list(val ORDER BY ord) FILTER (WHERE name = 'm1'))[-1] AS m1,
    (list(val ORDER BY ord) FILTER (WHERE name = 'm2'))[-1] AS m2,
    (list(val ORDER BY ord) FILTER (WHERE name = 'm4'))[-1] AS m4,
    (list(val ORDER BY ord) FILTER (WHERE name = 'm5'))[-1] AS m5,
    (list(val ORDER BY ord) FILTER (WHERE name = 'm6'))[-1] AS m6
  FROM kv GROUP BY topic, "partition", "offset"
),
decoded AS (
  SELECT l.topic, l."partition", l."offset", l."timestamp", l.key, l.value,
         f.reportTime, f.k, f.p, f.rt, f.ns, f.ni, f.m0, f.m1, f.m2, f.m4, f.m5, f.m6,
         l.reject_reason
  FROM lab l LEFT JOIN fld f USING (topic, "partition", "offset")
),
clean AS (
  SELECT topic, "partition", "offset", "timestamp", key, value,
    CASE WHEN regexp_matches(reportTime, '[^\x00-\x20]') THEN reportTime END AS reportTime,
    CASE WHEN regexp_matches(k, '[^\x00-\x20]') THEN k END AS k,
    CASE WHEN regexp_matches(p, '[^\x00-\x20]') THEN p END AS p,
    CASE WHEN regexp_matches(rt, '[^\x00-\x20]') THEN rt END AS rt,
    CASE WHEN regexp_matches(ns, '[^\x00-\x20]') THEN ns END AS ns,
    CASE WHEN regexp_matches(ni, '[^\x00-\x20]') THEN ni END AS ni,
    CASE WHEN regexp_matches(m0, '[^\x00-\x20]') THEN m0 END AS m0,
    CASE WHEN regexp_matches(m1, '[^\x00-\x20]') THEN m1 END AS m1,
    CASE WHEN regexp_matches(m2, '[^\x00-\x20]') THEN m2 END AS m2,
    CASE WHEN regexp_matches(m4, '[^\x00-\x20]') THEN m4 END AS m4,
    CASE WHEN regexp_matches(m5, '[^\x00-\x20]') THEN m5 END AS m5,
    CASE WHEN regexp_matches(m6, '[^\x00-\x20]') THEN m6 END AS m6,
    strftime("timestamp", '%Y-%m-%d') AS dt
  FROM decoded WHERE reject_reason IS NULL
)
