-- Share of daylight slots each inverter produced without a fault, per month.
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
lit AS (SELECT DISTINCT plant, ts FROM fact_plant WHERE altitude_deg > 0),
per_month AS (SELECT plant, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS daylight_slots FROM lit GROUP BY ALL),
invs AS (SELECT DISTINCT plant, inverter_id FROM fact_power),
avail AS (
    SELECT p.plant, p.inverter_id, CAST(date_trunc('month', p.ts) AS DATE) AS month, count(DISTINCT p.ts) AS available_slots
    FROM fact_power p JOIN lit l ON l.plant = p.plant AND l.ts = p.ts
    WHERE p.p_ac_kw > 0
      AND NOT EXISTS (SELECT 1 FROM fault_events f WHERE f.plant = p.plant AND f.inverter_id = p.inverter_id AND f.ts = p.ts)
    GROUP BY ALL
)
SELECT i.plant, i.inverter_id, m.month, m.daylight_slots, coalesce(a.available_slots, 0) AS available_slots,
       coalesce(a.available_slots, 0) / m.daylight_slots AS availability
FROM invs i JOIN per_month m USING (plant) LEFT JOIN avail a USING (plant, inverter_id, month)
