-- Fault rows with code and state.
WITH
ecw AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM errorcodes_wide),
power_ids2 AS (
    SELECT DISTINCT CASE WHEN len(regexp_extract_all(col, '\d+')) >= 3 THEN 'INV ' || lpad(regexp_extract_all(col, '\d+')[1], CAST(greatest(length(regexp_extract_all(col, '\d+')[1]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(col, '\d+')[2], CAST(greatest(length(regexp_extract_all(col, '\d+')[2]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(col, '\d+')[3], CAST(greatest(length(regexp_extract_all(col, '\d+')[3]), 3) AS INTEGER), '0') END AS inverter_id
    FROM (SELECT * FROM (SELECT COLUMNS('^inv_.*_p_ac_kw$') FROM monitoring_wide LIMIT 1)
          UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS('^inv_.*_p_ac_kw$'))))
),
codes AS (
    SELECT rid, plant, strptime(timestamp, '%Y.%m.%d %H:%M') AS ts, CASE WHEN len(regexp_extract_all(col, '\d+')) >= 3 THEN 'INV ' || lpad(regexp_extract_all(col, '\d+')[1], CAST(greatest(length(regexp_extract_all(col, '\d+')[1]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(col, '\d+')[2], CAST(greatest(length(regexp_extract_all(col, '\d+')[2]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(col, '\d+')[3], CAST(greatest(length(regexp_extract_all(col, '\d+')[3]), 3) AS INTEGER), '0') END AS inverter_id, code
    FROM (SELECT rid, plant, timestamp, COLUMNS('^inv_.*_error$') FROM ecw)
    UNPIVOT (code FOR col IN (COLUMNS('^inv_.*_error$')))
),
states AS (
    SELECT rid, CASE WHEN len(regexp_extract_all(col, '\d+')) >= 3 THEN 'INV ' || lpad(regexp_extract_all(col, '\d+')[1], CAST(greatest(length(regexp_extract_all(col, '\d+')[1]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(col, '\d+')[2], CAST(greatest(length(regexp_extract_all(col, '\d+')[2]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(col, '\d+')[3], CAST(greatest(length(regexp_extract_all(col, '\d+')[3]), 3) AS INTEGER), '0') END AS inverter_id, state
    FROM (SELECT rid, COLUMNS('^inv_.*_operational_state$') FROM ecw)
    UNPIVOT INCLUDE NULLS (state FOR col IN (COLUMNS('^inv_.*_operational_state$')))
),
fault_events_full AS (
    SELECT c.plant, c.ts, c.inverter_id, CAST(round_even(c.code, 0) AS BIGINT) AS error_code,
           CAST(round_even(s.state, 0) AS BIGINT) AS op_state
    FROM codes c LEFT JOIN states s ON s.rid = c.rid AND s.inverter_id = c.inverter_id
    WHERE c.code <> 0 AND c.inverter_id IN (SELECT inverter_id FROM power_ids2)
)
SELECT * FROM fault_events_full
