-- Inverter energy against the plant meter per day.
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
inv AS (
    SELECT plant, day, sum(kwh) AS inverter_kwh FROM (
        SELECT plant, inverter_id, CAST(ts AS DATE) AS day, sum(p_ac_kw) / 12 AS kwh FROM fact_power GROUP BY ALL)
    GROUP BY plant, day
),
meter AS (SELECT plant, CAST(ts AS DATE) AS day, sum(abs(plant_pac_kw)) / 12 AS meter_kwh FROM fact_plant GROUP BY ALL)
SELECT coalesce(i.plant, m.plant) AS plant, coalesce(i.day, m.day) AS day, i.inverter_kwh, m.meter_kwh,
       CASE WHEN i.inverter_kwh <> 0 THEN (i.inverter_kwh - m.meter_kwh) / i.inverter_kwh * 100 END AS loss_pct
FROM inv i FULL JOIN meter m ON i.plant = m.plant AND i.day = m.day
