-- Weekly tariffs per inverter.
WITH
tc AS (
    SELECT * FROM workbook_cells
    WHERE starts_with(regexp_extract(workbook, '([^/]*)$', 1), 'feed-in-tariffs') AND sheet_pos = 0
),
tw AS (SELECT workbook, max(col_idx) AS width FROM tc GROUP BY workbook),
tcount AS (
    SELECT workbook, row_idx, count(*) FILTER (WHERE kind = 'd') AS n_dates
    FROM tc WHERE row_idx < 3 AND col_idx >= 1 GROUP BY workbook, row_idx
),
theader AS (
    SELECT w.workbook, w.width, min(c.row_idx) FILTER (WHERE c.n_dates > w.width / 2) AS header_row
    FROM tw w LEFT JOIN tcount c USING (workbook) GROUP BY w.workbook, w.width
),
tdates AS (
    SELECT t.workbook, t.col_idx, CAST(strptime(t.value, '%Y-%m-%d %H:%M:%S') AS DATE) AS week_start
    FROM tc t JOIN theader h USING (workbook)
    WHERE t.row_idx = h.header_row AND t.kind = 'd' AND t.col_idx >= 1
),
tlabels AS (
    SELECT t.workbook, t.row_idx, CASE WHEN len(regexp_extract_all(t.value, '\d+')) >= 3 THEN 'INV ' || lpad(regexp_extract_all(t.value, '\d+')[1], CAST(greatest(length(regexp_extract_all(t.value, '\d+')[1]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(t.value, '\d+')[2], CAST(greatest(length(regexp_extract_all(t.value, '\d+')[2]), 2) AS INTEGER), '0') || '.' || lpad(regexp_extract_all(t.value, '\d+')[3], CAST(greatest(length(regexp_extract_all(t.value, '\d+')[3]), 3) AS INTEGER), '0') END AS inverter_id
    FROM tc t JOIN theader h USING (workbook)
    WHERE t.row_idx > h.header_row AND t.col_idx = 0 AND len(regexp_extract_all(t.value, '\d+')) >= 3
),
dim_tariff AS (
    SELECT regexp_extract(t.workbook, 'plants/([^/]+)/', 1) AS plant, l.inverter_id, d.week_start,
           CASE WHEN regexp_full_match(t.value, '\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*') THEN TRY_CAST(trim(t.value) AS DOUBLE) END AS tariff_ct_kwh
    FROM tc t JOIN tlabels l USING (workbook, row_idx) JOIN tdates d USING (workbook, col_idx)
    WHERE t.col_idx >= 1 AND CASE WHEN regexp_full_match(t.value, '\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*') THEN TRY_CAST(trim(t.value) AS DOUBLE) END IS NOT NULL
)
SELECT * FROM dim_tariff
