-- Frozen irradiance readings of an hour or more.
WITH
fact_plant AS (
    SELECT plant, strptime(timestamp, '%Y.%m.%d %H:%M') AS ts,
           weather_irradiation_ghi_w_m2 AS irradiation_wm2, sun_altitude_deg AS altitude_deg,
           weather_ambient_temperature_c AS temp_ambient_c, weather_temperature_module_c AS temp_module_c,
           plant_dv_pct AS dv_pct, plant_evu_pct AS evu_pct, janitza_p_ac_kw AS plant_pac_kw,
           janitza_cosphi AS cosphi, janitza_i_ac_a AS grid_i_ac_a, janitza_s_ac_kva AS grid_s_kva
    FROM monitoring_wide
),
v AS (
    SELECT DISTINCT plant, ts, irradiation_wm2 AS value FROM fact_plant
    WHERE altitude_deg > 0 AND irradiation_wm2 IS NOT NULL AND irradiation_wm2 <> 0
),
single AS (SELECT plant, ts, min(value) AS value FROM v GROUP BY plant, ts HAVING count(*) = 1),
marked AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w <> INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS new_run
    FROM single WINDOW w AS (PARTITION BY plant, value ORDER BY ts)
),
numbered AS (SELECT *, sum(new_run) OVER (PARTITION BY plant, value ORDER BY ts) AS rid FROM marked)
SELECT plant, min(ts) AS start_ts, max(ts) AS end_ts, CAST(count(*) AS INTEGER) AS n_slots, value
FROM numbered GROUP BY plant, value, rid HAVING count(*) >= 12
