-- Curtailment episodes: runs of throttled plant slots.
WITH
fact_plant AS (
    SELECT plant, strptime(timestamp, '%Y.%m.%d %H:%M') AS ts,
           weather_irradiation_ghi_w_m2 AS irradiation_wm2, sun_altitude_deg AS altitude_deg,
           weather_ambient_temperature_c AS temp_ambient_c, weather_temperature_module_c AS temp_module_c,
           plant_dv_pct AS dv_pct, plant_evu_pct AS evu_pct, janitza_p_ac_kw AS plant_pac_kw,
           janitza_cosphi AS cosphi, janitza_i_ac_a AS grid_i_ac_a, janitza_s_ac_kva AS grid_s_kva
    FROM monitoring_wide
),
cs AS (
    SELECT plant, ts, bool_or(coalesce(dv_pct < 100 OR evu_pct < 100, false)) AS cur,
           min(least(dv_pct, evu_pct)) AS allowed
    FROM fact_plant GROUP BY plant, ts
),
marked AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w <> INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS new_run
    FROM cs WHERE cur WINDOW w AS (PARTITION BY plant ORDER BY ts)
),
numbered AS (SELECT *, sum(new_run) OVER (PARTITION BY plant ORDER BY ts) AS rid FROM marked)
SELECT plant, min(ts) AS start_ts, max(ts) AS end_ts, CAST(count(*) AS INTEGER) AS n_slots, count(*) / 12.0 AS hours,
       min(allowed) AS min_allowed_pct
FROM numbered GROUP BY plant, rid
