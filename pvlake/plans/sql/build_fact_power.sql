-- Telemetry melted per inverter with AC power and DC channels.
WITH
mw AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM monitoring_wide),
pac AS (
    SELECT rid, plant, strptime(timestamp, '%Y.%m.%d %H:%M') AS ts, CASE WHEN len(regexp_extract_all(col, '\d+')) >= 3 THEN 'INV ' || lpad(regexp_extract_all(col, '\d+')[1], CAST(greatest(length(regexp_extract_all(col, '\d+')[1]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(col, '\d+')[2], CAST(greatest(length(regexp_extract_all(col, '\d+')[2]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(col, '\d+')[3], CAST(greatest(length(regexp_extract_all(col, '\d+')[3]), 3) AS INTEGER), '0') END AS inverter_id, p_ac_kw
    FROM (SELECT rid, plant, timestamp, COLUMNS('^inv_.*_p_ac_kw$') FROM mw)
    UNPIVOT INCLUDE NULLS (p_ac_kw FOR col IN (COLUMNS('^inv_.*_p_ac_kw$')))
),
idc AS (
    SELECT rid, CASE WHEN len(regexp_extract_all(col, '\d+')) >= 3 THEN 'INV ' || lpad(regexp_extract_all(col, '\d+')[1], CAST(greatest(length(regexp_extract_all(col, '\d+')[1]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(col, '\d+')[2], CAST(greatest(length(regexp_extract_all(col, '\d+')[2]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(col, '\d+')[3], CAST(greatest(length(regexp_extract_all(col, '\d+')[3]), 3) AS INTEGER), '0') END AS inverter_id, i_dc_a
    FROM (SELECT rid, COLUMNS('^inv_.*_i_dc_a$') FROM mw)
    UNPIVOT INCLUDE NULLS (i_dc_a FOR col IN (COLUMNS('^inv_.*_i_dc_a$')))
),
udc AS (
    SELECT rid, CASE WHEN len(regexp_extract_all(col, '\d+')) >= 3 THEN 'INV ' || lpad(regexp_extract_all(col, '\d+')[1], CAST(greatest(length(regexp_extract_all(col, '\d+')[1]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(col, '\d+')[2], CAST(greatest(length(regexp_extract_all(col, '\d+')[2]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(col, '\d+')[3], CAST(greatest(length(regexp_extract_all(col, '\d+')[3]), 3) AS INTEGER), '0') END AS inverter_id, u_dc_v
    FROM (SELECT rid, COLUMNS('^inv_.*_u_dc_v$') FROM mw)
    UNPIVOT INCLUDE NULLS (u_dc_v FOR col IN (COLUMNS('^inv_.*_u_dc_v$')))
),
fact_power_full AS (
    SELECT p.plant, p.ts, p.inverter_id, p.p_ac_kw, i.i_dc_a, u.u_dc_v
    FROM pac p LEFT JOIN idc i ON i.rid = p.rid AND i.inverter_id = p.inverter_id
               LEFT JOIN udc u ON u.rid = p.rid AND u.inverter_id = p.inverter_id
)
SELECT * FROM fact_power_full
