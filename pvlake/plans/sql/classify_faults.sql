-- Fault rows with description and severity.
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
),
dc AS (
    SELECT * FROM dictionary_cells WHERE sheet_pos = 0
),
dc_head AS (SELECT workbook, sheet, col_idx, value AS name FROM dc WHERE row_idx = 0),
dim_error_desc AS (
    SELECT max(CASE WHEN d.col_idx = 0 THEN d.value END) AS component,
           max(CASE WHEN h.name = 'Hex' THEN d.value END) AS hex,
           CAST(round_even(max(CASE WHEN h.name = 'Dezimal' THEN CASE WHEN regexp_full_match(d.value, '\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*') THEN TRY_CAST(trim(d.value) AS DOUBLE) END END), 0) AS BIGINT) AS error_code,
           max(CASE WHEN h.name = 'Code' THEN d.value END) AS description
    FROM dc d LEFT JOIN dc_head h USING (workbook, sheet, col_idx)
    WHERE d.row_idx > 0
    GROUP BY d.workbook, d.sheet, d.row_idx
),
listing AS (
    SELECT error_code, arg_min(hex, (hex, description)) AS hex, arg_min(description, (hex, description)) AS description
    FROM dim_error_desc WHERE error_code IS NOT NULL GROUP BY error_code
),
classified AS (
    SELECT f.plant, f.ts, f.inverter_id, f.error_code, l.hex, l.description,
           CASE
        WHEN l.hex IN ('0A0013', '0A010C', '0A0114', '0A0115', '0A0117', '0A0106') THEN 'critical'
        WHEN l.hex IN ('0A0102', '0A0105', '0A0103', '0A0104', '0A200D', '0A0011', '0A0018', '0A0019', '0A011B') THEN 'warning'
        WHEN l.hex IN ('0A000D', '0A000E', '0A0012') THEN 'info'
        WHEN contains(lower(l.description), 'hochsetzsteller') THEN 'warning'
        WHEN contains(lower(l.description), 'asymmetrie im zwischenkreis') THEN 'warning'
        WHEN contains(lower(l.description), lower('Fehler quittiert, obwohl nicht zulässig')) THEN 'warning'
        WHEN contains(lower(l.description), 'starting/standby') THEN 'info'
        WHEN contains(lower(l.description), 'reservierte fehler meldung') THEN 'info'
    END AS severity
    FROM fault_events f LEFT JOIN listing l USING (error_code)
)
SELECT * FROM classified
