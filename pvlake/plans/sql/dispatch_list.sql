-- Inverters needing a technician in each plant's last seven days.
WITH
pw AS (
    SELECT plant, timestamp, COLUMNS('^inv_.*_p_ac_kw$') FROM monitoring_wide
),
fact_power AS (
    SELECT plant, strptime(timestamp, '%Y.%m.%d %H:%M') AS ts, CASE WHEN len(regexp_extract_all(col, '\d+')) >= 3 THEN 'INV ' || lpad(regexp_extract_all(col, '\d+')[1], CAST(greatest(length(regexp_extract_all(col, '\d+')[1]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(col, '\d+')[2], CAST(greatest(length(regexp_extract_all(col, '\d+')[2]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(col, '\d+')[3], CAST(greatest(length(regexp_extract_all(col, '\d+')[3]), 3) AS INTEGER), '0') END AS inverter_id, p_ac_kw
    FROM pw UNPIVOT INCLUDE NULLS (p_ac_kw FOR col IN (COLUMNS('^inv_.*_p_ac_kw$')))
),
fact_plant AS (
    SELECT plant, strptime(timestamp, '%Y.%m.%d %H:%M') AS ts,
           weather_irradiation_ghi_w_m2 AS irradiation_wm2, sun_altitude_deg AS altitude_deg,
           weather_ambient_temperature_c AS temp_ambient_c, weather_temperature_module_c AS temp_module_c,
           plant_dv_pct AS dv_pct, plant_evu_pct AS evu_pct, janitza_p_ac_kw AS plant_pac_kw,
           janitza_cosphi AS cosphi, janitza_i_ac_a AS grid_i_ac_a, janitza_s_ac_kva AS grid_s_kva
    FROM monitoring_wide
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
),
ov AS (
    SELECT DISTINCT workbook, sheet, row_idx, col_idx, value FROM workbook_cells
    WHERE regexp_extract(workbook, '([^/]*)$', 1) = 'System_Overview.xlsx' AND sheet_pos = 0
),
ov_head AS (SELECT workbook, sheet, col_idx, value AS name FROM ov WHERE row_idx = 2),
ov_rec AS (
    SELECT o.workbook, o.row_idx,
           max(CASE WHEN h.name = 'WR-Type' THEN o.value END) AS wr_type,
           max(CASE WHEN h.name = 'Description' THEN o.value END) AS descr,
           max(CASE WHEN h.name = 'Location' THEN o.value END) AS location,
           max(CASE WHEN h.name = 'Manufacturer' THEN o.value END) AS manufacturer,
           max(CASE WHEN h.name = 'Module Type' THEN o.value END) AS module_type,
           max(CASE WHEN h.name = 'kWp Module' THEN o.value END) AS kwp_module,
           max(CASE WHEN h.name = 'Modules' THEN o.value END) AS modules,
           max(CASE WHEN h.name = 'PDC (kWp)' THEN o.value END) AS pdc,
           max(CASE WHEN h.name = 'Strings' THEN o.value END) AS strings
    FROM ov o LEFT JOIN ov_head h USING (workbook, sheet, col_idx)
    WHERE o.row_idx > 2
    GROUP BY o.workbook, o.sheet, o.row_idx
),
plates AS (
    SELECT regexp_extract(workbook, 'plants/([^/]+)/', 1) AS plant, CASE WHEN len(regexp_extract_all(descr, '\d+')) >= 3 THEN 'INV ' || lpad(regexp_extract_all(descr, '\d+')[1], CAST(greatest(length(regexp_extract_all(descr, '\d+')[1]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(descr, '\d+')[2], CAST(greatest(length(regexp_extract_all(descr, '\d+')[2]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(descr, '\d+')[3], CAST(greatest(length(regexp_extract_all(descr, '\d+')[3]), 3) AS INTEGER), '0') END AS inverter_id, row_idx,
           location, manufacturer, module_type,
           CASE WHEN regexp_full_match(kwp_module, '\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*') THEN TRY_CAST(trim(kwp_module) AS DOUBLE) END AS wp_per_module, CASE WHEN regexp_full_match(modules, '\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*') THEN TRY_CAST(trim(modules) AS DOUBLE) END AS n_modules,
           CASE WHEN regexp_full_match(pdc, '\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*') THEN TRY_CAST(trim(pdc) AS DOUBLE) END AS kwp, CASE WHEN regexp_full_match(strings, '\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*') THEN TRY_CAST(trim(strings) AS DOUBLE) END AS n_strings
    FROM ov_rec
    WHERE wr_type = 'Inverter' AND len(regexp_extract_all(descr, '\d+')) >= 3
),
dim_inverters AS (
    SELECT plant, inverter_id,
           arg_min(location, row_idx) FILTER (WHERE location IS NOT NULL) AS location,
           arg_min(manufacturer, row_idx) FILTER (WHERE manufacturer IS NOT NULL) AS manufacturer,
           coalesce(array_to_string(list_sort(list_distinct(list(module_type) FILTER (WHERE module_type IS NOT NULL))), ' + '), '') AS module_type,
           max(wp_per_module) AS wp_per_module,
           coalesce(CAST(round(sum(n_modules)) AS BIGINT), 0) AS n_modules,
           coalesce(sum(kwp), 0.0) AS kwp,
           coalesce(CAST(round(sum(n_strings)) AS BIGINT), 0) AS n_strings
    FROM plates GROUP BY plant, inverter_id
),
dpr_e AS (
    SELECT plant, inverter_id, CAST(CAST(ts AS DATE) AS TIMESTAMP) AS day, sum(p_ac_kw) / 12 AS kwh
    FROM fact_power GROUP BY ALL
),
dpr_s AS (
    SELECT plant, CAST(CAST(ts AS DATE) AS TIMESTAMP) AS day, sum(irradiation_wm2) / 12 / 1000 AS sun
    FROM fact_plant GROUP BY ALL
),
daily_pr AS (
    SELECT e.plant, e.inverter_id, e.day, round(e.kwh * 10) / 10 AS kwh, d.kwp,
           round(s.sun * 100) / 100 AS sun_kwh_m2,
           round(CASE WHEN d.kwp = 0 OR s.sun = 0 THEN NULL ELSE e.kwh / d.kwp / s.sun END * 1000) / 1000 AS pr
    FROM dpr_e e JOIN dpr_s s USING (plant, day) JOIN dim_inverters d USING (plant, inverter_id)
    WHERE s.sun > 0.5
),
asofd AS (SELECT plant, CAST(max(ts) AS DATE) AS d FROM fact_plant GROUP BY plant),
fw AS (
    SELECT c.plant, c.inverter_id,
           count(*) FILTER (WHERE severity = 'critical') * 5 / 60.0 AS critical_hours,
           count(*) FILTER (WHERE severity = 'warning') * 5 / 60.0 AS warning_hours
    FROM classified c JOIN asofd a USING (plant)
    WHERE CAST(c.ts AS DATE) <= a.d AND CAST(c.ts AS DATE) > a.d - 7 GROUP BY ALL
),
pw7 AS (
    SELECT p.plant, p.inverter_id, avg(pr) AS mean_pr
    FROM daily_pr p JOIN asofd a USING (plant)
    WHERE CAST(p.day AS DATE) <= a.d AND CAST(p.day AS DATE) > a.d - 7 GROUP BY ALL
),
j AS (
    SELECT coalesce(f.plant, q.plant) AS plant, coalesce(f.inverter_id, q.inverter_id) AS inverter_id,
           coalesce(f.critical_hours, 0.0) AS critical_hours, coalesce(f.warning_hours, 0.0) AS warning_hours, q.mean_pr
    FROM fw f FULL JOIN pw7 q ON f.plant = q.plant AND f.inverter_id = q.inverter_id
)
SELECT * FROM j WHERE critical_hours > 0 OR warning_hours > 0 OR mean_pr < 0.65
ORDER BY critical_hours DESC, warning_hours DESC, mean_pr ASC NULLS LAST, plant, inverter_id
