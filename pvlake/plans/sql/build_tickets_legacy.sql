-- Legacy service tickets with renamed English columns.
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
)
SELECT * FROM tickets_legacy
