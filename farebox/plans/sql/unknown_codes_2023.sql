-- Coded 2023 answers that no dictionary code of their variable matches exactly.  DuckDB.
WITH book AS (
    SELECT FIELD_NAME AS variable,
        regexp_replace(split_part(CODE_VALUES, '=', 1), '^[\s\x{A0}\x{2000}-\x{200A}\x{3000}]+|[\s\x{A0}\x{2000}-\x{200A}\x{3000}]+$', '', 'g') AS value
    FROM data_dictionary
    WHERE NOT contains(CODE_VALUES, 'Actual Value')
),
codes AS (
    SELECT 'INCOME' AS variable, CASE WHEN INCOME_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE INCOME_CODE END AS code FROM responses_2023
    UNION ALL SELECT 'EMPLOYMENT_STATUS', CASE WHEN EMPLOYMENT_STATUS_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE EMPLOYMENT_STATUS_CODE END FROM responses_2023
    UNION ALL SELECT 'EMPLOYED_IN_HH', CASE WHEN EMPLOYED_IN_HH_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE EMPLOYED_IN_HH_CODE END FROM responses_2023
    UNION ALL SELECT 'STUDENT_STATUS', CASE WHEN STUDENT_STATUS_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE STUDENT_STATUS_CODE END FROM responses_2023
)
SELECT c.variable, c.code, count(*) AS responses
FROM codes c
WHERE c.code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM book b WHERE b.variable = c.variable AND b.value = c.code)
GROUP BY c.variable, c.code
