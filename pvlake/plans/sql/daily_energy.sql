-- Energy per inverter and calendar day: sum of 5-minute AC kW / 12.
WITH
pw AS (
    SELECT plant, timestamp, COLUMNS('^inv_.*_p_ac_kw$') FROM monitoring_wide
),
fact_power AS (
    SELECT plant, strptime(timestamp, '%Y.%m.%d %H:%M') AS ts, CASE WHEN len(regexp_extract_all(col, '\d+')) >= 3 THEN 'INV ' || lpad(regexp_extract_all(col, '\d+')[1], CAST(greatest(length(regexp_extract_all(col, '\d+')[1]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(col, '\d+')[2], CAST(greatest(length(regexp_extract_all(col, '\d+')[2]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(col, '\d+')[3], CAST(greatest(length(regexp_extract_all(col, '\d+')[3]), 3) AS INTEGER), '0') END AS inverter_id, p_ac_kw
    FROM pw UNPIVOT INCLUDE NULLS (p_ac_kw FOR col IN (COLUMNS('^inv_.*_p_ac_kw$')))
)
SELECT plant, inverter_id, CAST(ts AS DATE) AS day, sum(p_ac_kw) / 12 AS kwh, count(*) AS n_slots
FROM fact_power GROUP BY ALL
