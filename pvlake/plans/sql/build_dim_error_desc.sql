-- The error-code dictionary, text verbatim.
WITH
dc AS (
    SELECT * FROM dictionary_cells WHERE sheet_pos = 0
),
dc_head AS (SELECT workbook, sheet, col_idx, value AS name FROM dc WHERE row_idx = 0),
dim_error_desc AS (
    SELECT max(CASE WHEN d.col_idx = 0 THEN d.value END) AS component,
           max(CASE WHEN h.name = 'Hex' THEN d.value END) AS hex,
           CAST(round_even(max(CASE WHEN h.name = 'Dezimal' THEN CASE WHEN regexp_full_match(d.value, '\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*') THEN TRY_CAST(trim(d.value) AS DOUBLE) END END), 0) AS BIGINT) AS error_code,
           max(CASE WHEN h.name = 'Code' THEN d.value END) AS description
    FROM dc d LEFT JOIN dc_head h USING (workbook, sheet, col_idx)
    WHERE d.row_idx > 0
    GROUP BY d.workbook, d.sheet, d.row_idx
)
SELECT * FROM dim_error_desc
