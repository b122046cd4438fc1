-- Present and missing grid slots per plant and day.
WITH
fact_plant AS (
    SELECT plant, strptime(timestamp, '%Y.%m.%d %H:%M') AS ts,
           weather_irradiation_ghi_w_m2 AS irradiation_wm2, sun_altitude_deg AS altitude_deg,
           weather_ambient_temperature_c AS temp_ambient_c, weather_temperature_module_c AS temp_module_c,
           plant_dv_pct AS dv_pct, plant_evu_pct AS evu_pct, janitza_p_ac_kw AS plant_pac_kw,
           janitza_cosphi AS cosphi, janitza_i_ac_a AS grid_i_ac_a, janitza_s_ac_kva AS grid_s_kva
    FROM monitoring_wide
),
ong AS (SELECT DISTINCT plant, ts FROM fact_plant WHERE minute(ts) % 5 = 0 AND second(ts) = 0),
span AS (SELECT plant, min(ts) AS lo, max(ts) AS hi FROM ong GROUP BY plant),
slots AS (
    SELECT plant, unnest(generate_series(lo, hi, INTERVAL 5 MINUTE)) AS ts FROM span
),
present AS (SELECT plant, CAST(ts AS DATE) AS day, count(*) AS n FROM ong GROUP BY ALL)
SELECT s.plant, CAST(s.ts AS DATE) AS day, CAST(coalesce(max(p.n), 0) AS INTEGER) AS present_slots,
       CAST(count(*) - coalesce(max(p.n), 0) AS INTEGER) AS missing_slots
FROM slots s LEFT JOIN present p ON p.plant = s.plant AND p.day = CAST(s.ts AS DATE)
GROUP BY s.plant, CAST(s.ts AS DATE)
