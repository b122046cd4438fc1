-- Row counts, duplicate grain keys, total kWp and tariff range of the stored tables.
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
tc AS (
    SELECT * FROM workbook_cells
    WHERE starts_with(regexp_extract(workbook, '([^/]*)$', 1), 'feed-in-tariffs') AND sheet_pos = 0
),
tw AS (SELECT workbook, max(col_idx) AS width FROM tc GROUP BY workbook),
tcount AS (
    SELECT workbook, row_idx, count(*) FILTER (WHERE kind = 'd') AS n_dates
    FROM tc WHERE row_idx < 3 AND col_idx >= 1 GROUP BY workbook, row_idx
),
theader AS (
    SELECT w.workbook, w.width, min(c.row_idx) FILTER (WHERE c.n_dates > w.width / 2) AS header_row
    FROM tw w LEFT JOIN tcount c USING (workbook) GROUP BY w.workbook, w.width
),
tdates AS (
    SELECT t.workbook, t.col_idx, CAST(strptime(t.value, '%Y-%m-%d %H:%M:%S') AS DATE) AS week_start
    FROM tc t JOIN theader h USING (workbook)
    WHERE t.row_idx = h.header_row AND t.kind = 'd' AND t.col_idx >= 1
),
tlabels AS (
    SELECT t.workbook, t.row_idx, CASE WHEN len(regexp_extract_all(t.value, '\d+')) >= 3 THEN 'INV ' || lpad(regexp_extract_all(t.value, '\d+')[1], CAST(greatest(length(regexp_extract_all(t.value, '\d+')[1]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(t.value, '\d+')[2], CAST(greatest(length(regexp_extract_all(t.value, '\d+')[2]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(t.value, '\d+')[3], CAST(greatest(length(regexp_extract_all(t.value, '\d+')[3]), 3) AS INTEGER), '0') END AS inverter_id
    FROM tc t JOIN theader h USING (workbook)
    WHERE t.row_idx > h.header_row AND t.col_idx = 0 AND len(regexp_extract_all(t.value, '\d+')) >= 3
),
dim_tariff AS (
    SELECT regexp_extract(t.workbook, 'plants/([^/]+)/', 1) AS plant, l.inverter_id, d.week_start,
           CASE WHEN regexp_full_match(t.value, '\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*') THEN TRY_CAST(trim(t.value) AS DOUBLE) END AS tariff_ct_kwh
    FROM tc t JOIN tlabels l USING (workbook, row_idx) JOIN tdates d USING (workbook, col_idx)
    WHERE t.col_idx >= 1 AND CASE WHEN regexp_full_match(t.value, '\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*') THEN TRY_CAST(trim(t.value) AS DOUBLE) END IS NOT NULL
),
tickets AS (
    SELECT sheet, count(DISTINCT (workbook, row_idx)) AS n FROM workbook_cells
    WHERE regexp_extract(workbook, '([^/]*)$', 1) = 'Tickets.xlsx' AND row_idx > 0 GROUP BY sheet
)
SELECT 'fact_power' AS table_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT plant, ts, inverter_id FROM fact_power)) AS duplicate_keys,
       NULL::DOUBLE AS total_kwp, NULL::DATE AS first_date, NULL::DATE AS last_date FROM fact_power
UNION ALL SELECT 'fact_plant', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT plant, ts FROM fact_plant)),
       NULL, NULL, NULL FROM fact_plant
UNION ALL SELECT 'fault_events', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT plant, ts, inverter_id FROM fault_events)),
       NULL, NULL, NULL FROM fault_events
UNION ALL SELECT 'dim_error_desc', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT error_code FROM dim_error_desc)),
       NULL, NULL, NULL FROM dim_error_desc
UNION ALL SELECT 'dim_inverters', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT plant, inverter_id FROM dim_inverters)),
       sum(kwp), NULL, NULL FROM dim_inverters
UNION ALL SELECT 'dim_tariff', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT plant, inverter_id, week_start FROM dim_tariff)),
       NULL, min(week_start), max(week_start) FROM dim_tariff
UNION ALL SELECT 'tickets_recent', coalesce((SELECT n FROM tickets WHERE sheet = '2020-2026'), 0), NULL, NULL, NULL, NULL
UNION ALL SELECT 'tickets_legacy', coalesce((SELECT n FROM tickets WHERE sheet = '2019-2020'), 0), NULL, NULL, NULL, NULL
