-- The data dictionary as code → label rows: uncoded fields dropped, code and
-- label stripped of all white space at both ends, ordinal in sheet order
-- per variable (null variable as one group).  DuckDB.
WITH kept AS (
    SELECT sheet_row, FIELD_NAME AS variable, CODE_VALUES
    FROM data_dictionary
    WHERE NOT contains(CODE_VALUES, 'Actual Value')
)
SELECT
    CAST(sheet_row AS BIGINT) AS sheet_row,
    variable,
    regexp_replace(split_part(CODE_VALUES, '=', 1), '^[\s\x{A0}\x{2000}-\x{200A}\x{3000}]+|[\s\x{A0}\x{2000}-\x{200A}\x{3000}]+$', '', 'g') AS value,
    regexp_replace(split_part(CODE_VALUES, '=', 2), '^[\s\x{A0}\x{2000}-\x{200A}\x{3000}]+|[\s\x{A0}\x{2000}-\x{200A}\x{3000}]+$', '', 'g') AS label,
    CAST(row_number() OVER (PARTITION BY variable ORDER BY sheet_row) AS INTEGER) AS ordinal
FROM kept
