-- Problems of the error dictionary rows.
WITH
dc AS (SELECT * FROM dictionary_cells WHERE sheet_pos = 0),
head AS (SELECT workbook, sheet, col_idx, value AS name FROM dc WHERE row_idx = 0),
rec AS (
    SELECT d.row_idx,
           max(CASE WHEN h.name = 'Hex' THEN d.value END) AS hex,
           max(CASE WHEN h.name = 'Dezimal' THEN d.value END) AS dez_text,
           max(CASE WHEN h.name = 'Code' THEN d.value END) AS description
    FROM dc d LEFT JOIN head h USING (workbook, sheet, col_idx) WHERE d.row_idx > 0
    GROUP BY d.workbook, d.sheet, d.row_idx
),
r AS (
    SELECT row_idx, hex, description, CASE WHEN regexp_full_match(dez_text, '\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*') THEN TRY_CAST(trim(dez_text) AS DOUBLE) END AS dez,
           CASE WHEN regexp_full_match(hex, '[0-9A-Fa-f]+') THEN TRY_CAST('0x' || hex AS BIGINT) END AS hexval
    FROM rec
),
counted AS (SELECT *, count(*) OVER (PARTITION BY dez) AS n_code FROM r),
problems AS (
    SELECT row_idx, 'hex_mismatch' AS problem, hex, dez, description FROM counted
    WHERE dez IS NULL OR hexval IS NULL OR dez <> hexval
    UNION ALL SELECT row_idx, 'duplicate_code', hex, dez, description FROM counted WHERE dez IS NOT NULL AND n_code > 1
    UNION ALL SELECT row_idx, 'hex_case', hex, dez, description FROM counted WHERE regexp_matches(hex, '[a-z]')
    UNION ALL SELECT row_idx, 'untrimmed', hex, dez, description FROM counted WHERE regexp_matches(description, '^\s|\s$')
)
SELECT CAST(row_idx AS INTEGER) AS row_idx, problem, hex,
       CASE WHEN dez = floor(dez) THEN CAST(dez AS BIGINT) END AS error_code, description
FROM problems
