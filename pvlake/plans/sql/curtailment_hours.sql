-- Hours throttled by the direct marketer, the grid operator, or either, per plant and day.
WITH
fact_plant AS (
    SELECT plant, strptime(timestamp, '%Y.%m.%d %H:%M') AS ts,
           weather_irradiation_ghi_w_m2 AS irradiation_wm2, sun_altitude_deg AS altitude_deg,
           weather_ambient_temperature_c AS temp_ambient_c, weather_temperature_module_c AS temp_module_c,
           plant_dv_pct AS dv_pct, plant_evu_pct AS evu_pct, janitza_p_ac_kw AS plant_pac_kw,
           janitza_cosphi AS cosphi, janitza_i_ac_a AS grid_i_ac_a, janitza_s_ac_kva AS grid_s_kva
    FROM monitoring_wide
)
SELECT plant, CAST(ts AS DATE) AS day,
       count(*) FILTER (WHERE dv_pct < 100) / 12 AS dv_hours,
       count(*) FILTER (WHERE evu_pct < 100) / 12 AS evu_hours,
       count(*) FILTER (WHERE dv_pct < 100 OR evu_pct < 100) / 12 AS any_hours
FROM fact_plant GROUP BY ALL
