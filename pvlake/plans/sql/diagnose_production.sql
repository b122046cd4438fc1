-- Energy, insolation, curtailed and faulted daylight hours per inverter-day.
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
de AS (SELECT plant, inverter_id, CAST(ts AS DATE) AS day, sum(p_ac_kw) / 12 AS kwh FROM fact_power GROUP BY ALL),
sun AS (SELECT plant, CAST(ts AS DATE) AS day, sum(irradiation_wm2) / 12 / 1000 AS sun_kwh_m2 FROM fact_plant GROUP BY ALL),
cur AS (
    SELECT plant, CAST(ts AS DATE) AS day,
           count(*) FILTER (WHERE coalesce(dv_pct < 100 OR evu_pct < 100, false)) / 12.0 AS curtailed_hours
    FROM fact_plant WHERE altitude_deg > 0 GROUP BY ALL
),
lit AS (SELECT DISTINCT plant, ts FROM fact_plant WHERE altitude_deg > 0),
flt AS (
    SELECT f.plant, f.inverter_id, CAST(f.ts AS DATE) AS day, count(*) / 12.0 AS faulted_hours
    FROM fault_events f WHERE (f.plant, f.ts) IN (SELECT (plant, ts) FROM lit) GROUP BY ALL
)
SELECT de.plant, de.inverter_id, de.day, de.kwh, s.sun_kwh_m2,
       coalesce(c.curtailed_hours, 0.0) AS curtailed_hours, coalesce(f.faulted_hours, 0.0) AS faulted_hours,
       CASE WHEN coalesce(c.curtailed_hours, 0) > 0 AND coalesce(f.faulted_hours, 0) > 0 THEN 'both'
            WHEN coalesce(c.curtailed_hours, 0) > 0 THEN 'curtailment'
            WHEN coalesce(f.faulted_hours, 0) > 0 THEN 'fault' ELSE 'neither' END AS verdict
FROM de LEFT JOIN sun s USING (plant, day) LEFT JOIN cur c USING (plant, day)
LEFT JOIN flt f USING (plant, inverter_id, day)
