-- Monthly energy next to the previous calendar month's.
WITH
pw AS (
    SELECT plant, timestamp, COLUMNS('^inv_.*_p_ac_kw$') FROM monitoring_wide
),
fact_power AS (
    SELECT plant, strptime(timestamp, '%Y.%m.%d %H:%M') AS ts, CASE WHEN len(regexp_extract_all(col, '\d+')) >= 3 THEN 'INV ' || lpad(regexp_extract_all(col, '\d+')[1], CAST(greatest(length(regexp_extract_all(col, '\d+')[1]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(col, '\d+')[2], CAST(greatest(length(regexp_extract_all(col, '\d+')[2]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(col, '\d+')[3], CAST(greatest(length(regexp_extract_all(col, '\d+')[3]), 3) AS INTEGER), '0') END AS inverter_id, p_ac_kw
    FROM pw UNPIVOT INCLUDE NULLS (p_ac_kw FOR col IN (COLUMNS('^inv_.*_p_ac_kw$')))
),
m AS (SELECT plant, inverter_id, date_trunc('month', ts) AS month, sum(p_ac_kw) / 12 AS kwh FROM fact_power GROUP BY ALL)
SELECT a.plant, a.inverter_id, a.month, a.kwh, b.kwh AS prev_kwh,
       CASE WHEN b.kwh <> 0 THEN (a.kwh - b.kwh) / b.kwh * 100 END AS change_pct
FROM m a LEFT JOIN m b ON a.plant = b.plant AND a.inverter_id = b.inverter_id AND b.month = a.month - INTERVAL 1 MONTH
