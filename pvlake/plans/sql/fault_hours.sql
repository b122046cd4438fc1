-- Faulted rows and hours per inverter.
WITH
ec AS (
    SELECT plant, timestamp, COLUMNS('^inv_.*_error$') FROM errorcodes_wide
),
power_ids AS (
    SELECT DISTINCT CASE WHEN len(regexp_extract_all(col, '\d+')) >= 3 THEN 'INV ' || lpad(regexp_extract_all(col, '\d+')[1], CAST(greatest(length(regexp_extract_all(col, '\d+')[1]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(col, '\d+')[2], CAST(greatest(length(regexp_extract_all(col, '\d+')[2]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(col, '\d+')[3], CAST(greatest(length(regexp_extract_all(col, '\d+')[3]), 3) AS INTEGER), '0') END AS inverter_id
    FROM (SELECT * FROM (SELECT COLUMNS('^inv_.*_p_ac_kw$') FROM monitoring_wide LIMIT 1)
          UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS('^inv_.*_p_ac_kw$'))))
),
fault_events AS (
    SELECT plant, strptime(timestamp, '%Y.%m.%d %H:%M') AS ts, CASE WHEN len(regexp_extract_all(col, '\d+')) >= 3 THEN 'INV ' || lpad(regexp_extract_all(col, '\d+')[1], CAST(greatest(length(regexp_extract_all(col, '\d+')[1]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(col, '\d+')[2], CAST(greatest(length(regexp_extract_all(col, '\d+')[2]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(col, '\d+')[3], CAST(greatest(length(regexp_extract_all(col, '\d+')[3]), 3) AS INTEGER), '0') END AS inverter_id, CAST(round_even(code, 0) AS BIGINT) AS error_code
    FROM ec UNPIVOT (code FOR col IN (COLUMNS('^inv_.*_error$')))
    WHERE code <> 0 AND CASE WHEN len(regexp_extract_all(col, '\d+')) >= 3 THEN 'INV ' || lpad(regexp_extract_all(col, '\d+')[1], CAST(greatest(length(regexp_extract_all(col, '\d+')[1]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(col, '\d+')[2], CAST(greatest(length(regexp_extract_all(col, '\d+')[2]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(col, '\d+')[3], CAST(greatest(length(regexp_extract_all(col, '\d+')[3]), 3) AS INTEGER), '0') END IN (SELECT inverter_id FROM power_ids)
)
SELECT plant, inverter_id, count(*) AS n_rows, count(*) * 5 / 60.0 AS fault_hours
FROM fault_events GROUP BY ALL
