-- Each reading paired with every plant row of its slot.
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
)
SELECT p.plant, p.ts, p.inverter_id, p.p_ac_kw, q.irradiation_wm2, q.altitude_deg, q.temp_module_c, q.dv_pct, q.evu_pct
FROM fact_power p JOIN fact_plant q ON p.plant = q.plant AND p.ts = q.ts
