-- Inverter labels and their normalised ids.
WITH
labels AS (
    SELECT value FROM workbook_cells WHERE kind IN ('s', 'n') AND (
        (regexp_extract(workbook, '([^/]*)$', 1) = 'System_Overview.xlsx' AND sheet_pos = 0 AND col_idx = 1 AND row_idx > 2)
     OR (starts_with(regexp_extract(workbook, '([^/]*)$', 1), 'feed-in-tariffs') AND sheet_pos = 0 AND col_idx = 0 AND row_idx >= 2)
     OR (regexp_extract(workbook, '([^/]*)$', 1) = 'Tickets.xlsx' AND sheet = '2020-2026' AND col_idx = 0 AND row_idx > 0)
     OR (regexp_extract(workbook, '([^/]*)$', 1) = 'Tickets.xlsx' AND sheet = '2019-2020' AND col_idx = 4 AND row_idx > 0))
)
SELECT DISTINCT value AS label, CASE WHEN len(regexp_extract_all(value, '\d+')) >= 3 THEN 'INV ' || lpad(regexp_extract_all(value, '\d+')[1], CAST(greatest(length(regexp_extract_all(value, '\d+')[1]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(value, '\d+')[2], CAST(greatest(length(regexp_extract_all(value, '\d+')[2]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(value, '\d+')[3], CAST(greatest(length(regexp_extract_all(value, '\d+')[3]), 3) AS INTEGER), '0') END AS inverter_id FROM labels
