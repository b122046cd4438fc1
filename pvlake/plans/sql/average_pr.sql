-- Unweighted mean of plausible rounded monthly PR, exact in thousandths.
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
mpr_e AS (
    SELECT plant, inverter_id, date_trunc('month', ts) AS month, sum(p_ac_kw) / 12 AS kwh
    FROM fact_power GROUP BY ALL
),
mpr_s AS (
    SELECT plant, date_trunc('month', ts) AS month, sum(irradiation_wm2) / 12 / 1000 AS sun
    FROM fact_plant GROUP BY ALL
),
monthly_pr AS (
    SELECT e.plant, e.inverter_id, e.month, round(e.kwh * 10) / 10 AS kwh, d.kwp,
           round(s.sun * 10) / 10 AS sun_kwh_m2,
           round(CASE WHEN d.kwp = 0 OR s.sun = 0 THEN NULL ELSE e.kwh / d.kwp / s.sun END * 1000) / 1000 AS pr
    FROM mpr_e e JOIN mpr_s s USING (plant, month) JOIN dim_inverters d USING (plant, inverter_id)
),
average_pr AS (
    SELECT plant, inverter_id,
           ((2 * sum(CAST(round(pr * 1000) AS BIGINT)) + count(*)) // (2 * count(*))) / 1000.0 AS avg_pr,
           count(*) AS n_months
    FROM monthly_pr WHERE pr IS NOT NULL AND pr BETWEEN 0 AND 1.5
    GROUP BY plant, inverter_id
)
SELECT * FROM average_pr
