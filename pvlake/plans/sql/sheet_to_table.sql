-- Body cells of the known sheets under their header text.
WITH
specs AS (
    SELECT * FROM (VALUES ('overview', 2), ('recent', 0), ('legacy', 0)) t(spec, header_row)
),
picked AS (
    SELECT c.*, s.header_row FROM workbook_cells c JOIN specs s ON
        (s.spec = 'overview' AND regexp_extract(c.workbook, '([^/]*)$', 1) = 'System_Overview.xlsx' AND c.sheet_pos = 0)
     OR (s.spec = 'recent' AND regexp_extract(c.workbook, '([^/]*)$', 1) = 'Tickets.xlsx' AND c.sheet = '2020-2026')
     OR (s.spec = 'legacy' AND regexp_extract(c.workbook, '([^/]*)$', 1) = 'Tickets.xlsx' AND c.sheet = '2019-2020')
    UNION ALL
    SELECT c.*, 0 AS header_row FROM dictionary_cells c WHERE c.sheet_pos = 0
)
SELECT b.workbook, b.sheet, b.row_idx, b.col_idx, h.value AS column_name, b.kind, b.value
FROM picked b LEFT JOIN picked h ON h.workbook = b.workbook AND h.sheet = b.sheet AND h.col_idx = b.col_idx
                                 AND h.row_idx = h.header_row
WHERE b.row_idx > b.header_row
