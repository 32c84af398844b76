-- Age at interview for 2015, reading DATE as YYYY-MM-DD HH:MM:SS,
-- YYYY-MM-DD or M/D/YYYY (anything else gives null), with the bands.  DuckDB.
WITH d AS (
    SELECT
        CASE WHEN ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ID END AS ID,
        CASE WHEN DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DATE END AS date_text,
        CAST(CASE WHEN YEAR_OF_BIRTH IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE YEAR_OF_BIRTH END AS INTEGER) AS born
    FROM responses_2015
),
t AS (
    SELECT ID,
        CAST(year(coalesce(
            try_strptime(date_text, '%Y-%m-%d %H:%M:%S'),
            try_strptime(date_text, '%Y-%m-%d'),
            CASE WHEN regexp_matches(date_text, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                 THEN try_strptime(date_text, '%m/%d/%Y') END)) - born AS INTEGER) AS age
    FROM d
)
SELECT ID, age,
    CASE WHEN age IS NULL OR age = 0 THEN NULL
         WHEN age < 5 THEN 'Under 5' WHEN age < 16 THEN '5-15' WHEN age < 18 THEN '16-17'
         WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
         WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' WHEN age < 75 THEN '65-74'
         WHEN age < 85 THEN '75-84' ELSE '85 or Older' END AS age_category,
    CASE WHEN age IS NULL OR age = 0 THEN NULL
         WHEN age < 18 THEN 'Youth' WHEN age < 65 THEN 'Adult' ELSE 'Senior' END AS age_yas
FROM t
