-- Inverters of the telemetry headers with their source columns.
WITH
mcols AS (SELECT column_name, ordinal_position AS pos FROM information_schema.columns WHERE table_name = 'monitoring_wide'),
ecols AS (SELECT column_name, ordinal_position AS pos FROM information_schema.columns WHERE table_name = 'errorcodes_wide'),
ids AS (
    SELECT DISTINCT CASE WHEN len(regexp_extract_all(column_name, '\d+')) >= 3 THEN 'INV ' || lpad(regexp_extract_all(column_name, '\d+')[1], CAST(greatest(length(regexp_extract_all(column_name, '\d+')[1]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(column_name, '\d+')[2], CAST(greatest(length(regexp_extract_all(column_name, '\d+')[2]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(column_name, '\d+')[3], CAST(greatest(length(regexp_extract_all(column_name, '\d+')[3]), 3) AS INTEGER), '0') END AS inverter_id FROM mcols
    WHERE starts_with(column_name, 'inv_') AND ends_with(column_name, '_p_ac_kw') AND len(regexp_extract_all(column_name, '\d+')) >= 3
),
keyed AS (SELECT inverter_id, replace(substr(inverter_id, 5), '.', '_') AS k FROM ids)
SELECT inverter_id,
       (SELECT arg_min(column_name, pos) FROM mcols WHERE contains(lower(column_name), k) AND contains(lower(column_name), 'p_ac')) AS p_ac_column,
       (SELECT arg_min(column_name, pos) FROM mcols WHERE contains(lower(column_name), k) AND contains(lower(column_name), 'i_dc')) AS i_dc_column,
       (SELECT arg_min(column_name, pos) FROM mcols WHERE contains(lower(column_name), k) AND contains(lower(column_name), 'u_dc')) AS u_dc_column,
       (SELECT arg_min(column_name, pos) FROM ecols WHERE contains(lower(column_name), k) AND contains(lower(column_name), 'error')) AS error_column,
       (SELECT arg_min(column_name, pos) FROM ecols WHERE contains(lower(column_name), k) AND contains(lower(column_name), 'operational_state')) AS state_column
FROM keyed
