-- The script's age topic: right-closed household-survey bins.  DuckDB.
WITH t AS (
    SELECT
        CASE WHEN ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ID END AS ID,
        CAST(year(coalesce(
            try_strptime(CASE WHEN DATE_COMPLETED IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DATE_COMPLETED END, '%Y-%m-%d %H:%M:%S'),
            try_strptime(CASE WHEN DATE_COMPLETED IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DATE_COMPLETED END, '%Y-%m-%d'))) AS BIGINT)
          - CAST(CAST(CASE WHEN YEAR_BORN IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE YEAR_BORN END AS DOUBLE) AS BIGINT) AS age
    FROM responses_2023
)
SELECT ID, age,
    CASE WHEN age > 0 AND age <= 4 THEN 'Under 5' WHEN age > 4 AND age <= 15 THEN '5-15'
         WHEN age > 15 AND age <= 17 THEN '16-17' WHEN age > 17 AND age <= 18 THEN '17-18'
         WHEN age > 18 AND age <= 34 THEN '25-34' WHEN age > 34 AND age <= 44 THEN '35-44'
         WHEN age > 44 AND age <= 54 THEN '45-54' WHEN age > 54 AND age <= 64 THEN '55-64'
         WHEN age > 64 AND age <= 74 THEN '65-74' WHEN age > 74 AND age <= 84 THEN '75-84'
         WHEN age > 84 THEN '85 or Older' END AS hhts_age,
    CASE WHEN age > 0 AND age <= 18 THEN 'Youth' WHEN age > 18 AND age <= 64 THEN 'Adult'
         WHEN age > 64 THEN 'Senior' END AS yas
FROM t
