-- Each inverter ticket with the fault incidents overlapping it.
WITH
tk AS (
    SELECT * FROM workbook_cells WHERE regexp_extract(workbook, '([^/]*)$', 1) = 'Tickets.xlsx'
),
tk_head AS (SELECT workbook, sheet, col_idx, CASE WHEN lower(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(replace(value, 'ä', 'ae'), 'ö', 'oe'), 'ü', 'ue'), 'ß', 'ss'), 'Ä', 'Ae'), 'Ö', 'Oe'), 'Ü', 'Ue'), '[^\pL\pN_]+', '_', 'g'), '^_+|_+$', '', 'g')) = 'uhrzeit_beginn' THEN 'start_time' WHEN lower(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(replace(value, 'ä', 'ae'), 'ö', 'oe'), 'ü', 'ue'), 'ß', 'ss'), 'Ä', 'Ae'), 'Ö', 'Oe'), 'Ü', 'Ue'), '[^\pL\pN_]+', '_', 'g'), '^_+|_+$', '', 'g')) = 'datum_ende' THEN 'end_date' WHEN lower(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(replace(value, 'ä', 'ae'), 'ö', 'oe'), 'ü', 'ue'), 'ß', 'ss'), 'Ä', 'Ae'), 'Ö', 'Oe'), 'Ü', 'Ue'), '[^\pL\pN_]+', '_', 'g'), '^_+|_+$', '', 'g')) = 'uhrzeit_ende' THEN 'end_time' WHEN lower(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(replace(value, 'ä', 'ae'), 'ö', 'oe'), 'ü', 'ue'), 'ß', 'ss'), 'Ä', 'Ae'), 'Ö', 'Oe'), 'Ü', 'Ue'), '[^\pL\pN_]+', '_', 'g'), '^_+|_+$', '', 'g')) = 'komponente' THEN 'component' WHEN lower(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(replace(value, 'ä', 'ae'), 'ö', 'oe'), 'ü', 'ue'), 'ß', 'ss'), 'Ä', 'Ae'), 'Ö', 'Oe'), 'Ü', 'Ue'), '[^\pL\pN_]+', '_', 'g'), '^_+|_+$', '', 'g')) = 'anzahl_ausmass_betroffener_komponente' THEN 'affected_components_count' WHEN lower(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(replace(value, 'ä', 'ae'), 'ö', 'oe'), 'ü', 'ue'), 'ß', 'ss'), 'Ä', 'Ae'), 'Ö', 'Oe'), 'Ü', 'Ue'), '[^\pL\pN_]+', '_', 'g'), '^_+|_+$', '', 'g')) = 'stoerungsart_beanstandung' THEN 'fault_type' WHEN lower(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(replace(value, 'ä', 'ae'), 'ö', 'oe'), 'ü', 'ue'), 'ß', 'ss'), 'Ä', 'Ae'), 'Ö', 'Oe'), 'Ü', 'Ue'), '[^\pL\pN_]+', '_', 'g'), '^_+|_+$', '', 'g')) = 'dauer_in_stunden' THEN 'duration_hours' WHEN lower(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(replace(value, 'ä', 'ae'), 'ö', 'oe'), 'ü', 'ue'), 'ß', 'ss'), 'Ä', 'Ae'), 'Ö', 'Oe'), 'Ü', 'Ue'), '[^\pL\pN_]+', '_', 'g'), '^_+|_+$', '', 'g')) = 'dauer_in_tagen' THEN 'duration_days' ELSE lower(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(replace(value, 'ä', 'ae'), 'ö', 'oe'), 'ü', 'ue'), 'ß', 'ss'), 'Ä', 'Ae'), 'Ö', 'Oe'), 'Ü', 'Ue'), '[^\pL\pN_]+', '_', 'g'), '^_+|_+$', '', 'g')) END AS name FROM tk WHERE row_idx = 0),
tk_body AS (
    SELECT b.workbook, b.sheet, b.row_idx, h.name, b.kind, b.value
    FROM tk b LEFT JOIN tk_head h USING (workbook, sheet, col_idx) WHERE b.row_idx > 0
),
tickets_recent AS (
    SELECT regexp_extract(workbook, 'plants/([^/]+)/', 1) AS plant,
           max(CASE WHEN name = 'component' THEN value END) AS component,
           max(CASE WHEN name = 'startdate' AND kind = 'd' THEN strptime(value, '%Y-%m-%d %H:%M:%S') END) AS startdate,
           max(CASE WHEN name = 'enddate' AND kind = 'd' THEN strptime(value, '%Y-%m-%d %H:%M:%S') END) AS enddate,
           max(CASE WHEN name = 'category' THEN value END) AS category,
           max(CASE WHEN name = 'bemerkung' THEN value END) AS bemerkung
    FROM tk_body WHERE sheet = '2020-2026' GROUP BY workbook, row_idx
),
tickets_legacy AS (
    SELECT regexp_extract(workbook, 'plants/([^/]+)/', 1) AS plant,
           CAST(max(CASE WHEN name = 'start_date' AND kind = 'd' THEN strptime(value, '%Y-%m-%d %H:%M:%S') END) AS DATE) AS start_date,
           max(CASE WHEN name = 'start_time' THEN value END) AS start_time,
           CAST(max(CASE WHEN name = 'end_date' AND kind = 'd' THEN strptime(value, '%Y-%m-%d %H:%M:%S') END) AS DATE) AS end_date,
           max(CASE WHEN name = 'end_time' THEN value END) AS end_time,
           max(CASE WHEN name = 'component' THEN value END) AS component,
           max(CASE WHEN name = 'affected_components_count' THEN value END) AS affected_components_count,
           max(CASE WHEN name = 'fault_type' THEN value END) AS fault_type,
           max(CASE WHEN name = 'duration_hours' THEN CASE WHEN regexp_full_match(value, '\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*') THEN TRY_CAST(trim(value) AS DOUBLE) END END) AS duration_hours,
           max(CASE WHEN name = 'duration_days' THEN CASE WHEN regexp_full_match(value, '\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*') THEN TRY_CAST(trim(value) AS DOUBLE) END END) AS duration_days,
           max(CASE WHEN name = 'kwp_of_affected_components' THEN CASE WHEN regexp_full_match(value, '\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*') THEN TRY_CAST(trim(value) AS DOUBLE) END END) AS kwp_of_affected_components,
           max(CASE WHEN name = 'incident_duration_days' THEN CASE WHEN regexp_full_match(value, '\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*') THEN TRY_CAST(trim(value) AS DOUBLE) END END) AS incident_duration_days
    FROM tk_body WHERE sheet = '2019-2020' GROUP BY workbook, row_idx
),
unified AS (
    SELECT plant, 'recent' AS source, CASE WHEN len(regexp_extract_all(component, '\d+')) >= 3 THEN 'INV ' || lpad(regexp_extract_all(component, '\d+')[1], CAST(greatest(length(regexp_extract_all(component, '\d+')[1]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(component, '\d+')[2], CAST(greatest(length(regexp_extract_all(component, '\d+')[2]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(component, '\d+')[3], CAST(greatest(length(regexp_extract_all(component, '\d+')[3]), 3) AS INTEGER), '0') END AS inverter_id, component, startdate AS start_ts,
           enddate AS end_ts, lower(trim(category)) AS category,
           date_diff('second', startdate, enddate) / 3600.0 AS duration_hours
    FROM tickets_recent
    UNION ALL
    SELECT plant, 'legacy', CASE WHEN len(regexp_extract_all(component, '\d+')) >= 3 THEN 'INV ' || lpad(regexp_extract_all(component, '\d+')[1], CAST(greatest(length(regexp_extract_all(component, '\d+')[1]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(component, '\d+')[2], CAST(greatest(length(regexp_extract_all(component, '\d+')[2]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(component, '\d+')[3], CAST(greatest(length(regexp_extract_all(component, '\d+')[3]), 3) AS INTEGER), '0') END, component, CASE WHEN start_date IS NOT NULL AND regexp_full_match(start_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]') THEN CAST(start_date AS TIMESTAMP) + to_minutes(CAST(split_part(start_time, ':', 1) AS INTEGER) * 60 + CAST(split_part(start_time, ':', 2) AS INTEGER)) END,
           CASE WHEN end_date IS NOT NULL AND regexp_full_match(end_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]') THEN CAST(end_date AS TIMESTAMP) + to_minutes(CAST(split_part(end_time, ':', 1) AS INTEGER) * 60 + CAST(split_part(end_time, ':', 2) AS INTEGER)) END, lower(trim(fault_type)), duration_hours
    FROM tickets_legacy
),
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
),
fd AS (SELECT DISTINCT plant, inverter_id, error_code, ts FROM fault_events),
marked AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w <> INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS new_run
    FROM fd WINDOW w AS (PARTITION BY plant, inverter_id, error_code ORDER BY ts)
),
numbered AS (SELECT *, sum(new_run) OVER (PARTITION BY plant, inverter_id, error_code ORDER BY ts) AS rid FROM marked),
inc AS (
    SELECT plant, inverter_id, min(ts) AS i_start, max(ts) AS i_end, count(*) * 5 / 60.0 AS hours
    FROM numbered GROUP BY plant, inverter_id, error_code, rid
),
t AS (SELECT row_number() OVER () AS tid, * FROM unified WHERE inverter_id IS NOT NULL AND start_ts IS NOT NULL),
m AS (
    SELECT t.tid, count(i.i_start) AS n_incidents, coalesce(sum(i.hours), 0.0) AS fault_hours
    FROM t LEFT JOIN inc i ON i.plant = t.plant AND i.inverter_id = t.inverter_id
        AND t.start_ts <= i.i_end AND (t.end_ts IS NULL OR i.i_start <= t.end_ts)
    GROUP BY t.tid
)
SELECT t.plant, t.inverter_id, t.source, t.start_ts, t.end_ts, m.n_incidents, m.fault_hours
FROM t JOIN m USING (tid)
