-- Values or labels that one dictionary variable lists twice.  DuckDB.
WITH book AS (
    SELECT sheet_row, FIELD_NAME AS variable,
        regexp_replace(split_part(CODE_VALUES, '=', 1), '^[\s\x{A0}\x{2000}-\x{200A}\x{3000}]+|[\s\x{A0}\x{2000}-\x{200A}\x{3000}]+$', '', 'g') AS value,
        regexp_replace(split_part(CODE_VALUES, '=', 2), '^[\s\x{A0}\x{2000}-\x{200A}\x{3000}]+|[\s\x{A0}\x{2000}-\x{200A}\x{3000}]+$', '', 'g') AS label
    FROM data_dictionary
    WHERE NOT contains(CODE_VALUES, 'Actual Value') AND FIELD_NAME IS NOT NULL
),
entries AS (
    SELECT variable, 'value' AS kind, value AS text, sheet_row FROM book
    UNION ALL
    SELECT variable, 'label' AS kind, label AS text, sheet_row FROM book
)
SELECT variable, kind, text, count(*) AS rows, CAST(min(sheet_row) AS BIGINT) AS first_sheet_row
FROM entries GROUP BY variable, kind, text HAVING count(*) >= 2
