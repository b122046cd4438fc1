-- Per-plant validation of the telemetry export.
WITH
pw AS (
    SELECT plant, timestamp, COLUMNS('^inv_.*_p_ac_kw$') FROM monitoring_wide
),
fact_power AS (
    SELECT plant, strptime(timestamp, '%Y.%m.%d %H:%M') AS ts, CASE WHEN len(regexp_extract_all(col, '\d+')) >= 3 THEN 'INV ' || lpad(regexp_extract_all(col, '\d+')[1], CAST(greatest(length(regexp_extract_all(col, '\d+')[1]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(col, '\d+')[2], CAST(greatest(length(regexp_extract_all(col, '\d+')[2]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(col, '\d+')[3], CAST(greatest(length(regexp_extract_all(col, '\d+')[3]), 3) AS INTEGER), '0') END AS inverter_id, p_ac_kw
    FROM pw UNPIVOT INCLUDE NULLS (p_ac_kw FOR col IN (COLUMNS('^inv_.*_p_ac_kw$')))
),
rows AS (SELECT *, strptime(timestamp, '%Y.%m.%d %H:%M') AS ts FROM monitoring_wide),
base AS (
    SELECT plant, count(*) AS n_rows,
           count(*) FILTER (WHERE minute(ts) % 5 <> 0) AS off_grid_rows,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM rows GROUP BY plant
),
dist AS (SELECT DISTINCT * FROM rows),
dups AS (SELECT plant, count(*) AS n_distinct FROM dist GROUP BY plant),
conf AS (
    SELECT plant, count(*) AS conflicting_slots FROM (
        SELECT plant, ts FROM dist GROUP BY plant, ts HAVING count(*) >= 2) GROUP BY plant
),
nulls AS (SELECT plant, count(*) FILTER (WHERE p_ac_kw IS NULL) AS null_power FROM fact_power GROUP BY plant)
SELECT b.plant, b.n_rows, b.n_rows - d.n_distinct AS duplicate_rows, coalesce(c.conflicting_slots, 0) AS conflicting_slots,
       b.off_grid_rows, n.null_power, b.first_ts, b.last_ts
FROM base b JOIN dups d USING (plant) LEFT JOIN conf c USING (plant) JOIN nulls n USING (plant)
