-- Both exports with parsed time and the count of filled readings.
WITH
mw AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM monitoring_wide),
ew AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM errorcodes_wide),
mc AS (
    SELECT rid, count(v) AS n FROM (SELECT rid, COLUMNS(* EXCLUDE (rid, plant, timestamp)) FROM mw)
    UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (rid)))) GROUP BY rid
),
ec2 AS (
    SELECT rid, count(v) AS n FROM (SELECT rid, COLUMNS(* EXCLUDE (rid, plant, timestamp)) FROM ew)
    UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (rid)))) GROUP BY rid
)
SELECT 'monitoring' AS source, plant, timestamp, strptime(timestamp, '%Y.%m.%d %H:%M') AS ts, CAST(coalesce(n, 0) AS INTEGER) AS n_values
FROM mw LEFT JOIN mc USING (rid)
UNION ALL
SELECT 'errors', plant, timestamp, strptime(timestamp, '%Y.%m.%d %H:%M'), CAST(coalesce(n, 0) AS INTEGER) FROM ew LEFT JOIN ec2 USING (rid)
