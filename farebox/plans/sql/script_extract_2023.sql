-- The script's wide table: six topic groups per 2023 response row; a used
-- route with several routes rows fails.  DuckDB.
WITH dim AS (
    SELECT DISTINCT
        CAST(left(Route_Name, length(Route_Name) - 3) AS BIGINT) AS route,
        CASE Mode WHEN 4 THEN 'Commuter Rail' WHEN 5 THEN 'LRT' WHEN 6 THEN 'Rapid' WHEN 7 THEN 'Rapid'
                  WHEN 8 THEN 'Express' WHEN 9 THEN 'Express' WHEN 10 THEN 'Local' END AS mode
    FROM route_network
    UNION ALL
    SELECT * FROM (VALUES (651, 'Local'), (652, 'Local'), (280, 'Express'), (888, 'Local'),
                          (891, 'Local'), (892, 'Local'), (950, 'Express')) AS s(route, mode)
),
dim_counted AS (SELECT route, mode, count(*) OVER (PARTITION BY route) AS dimension_rows FROM dim),
book AS (
    SELECT FIELD_NAME AS variable,
        regexp_replace(split_part(CODE_VALUES, '=', 1), '^[\s\x{A0}\x{2000}-\x{200A}\x{3000}]+|[\s\x{A0}\x{2000}-\x{200A}\x{3000}]+$', '', 'g') AS value,
        regexp_replace(split_part(CODE_VALUES, '=', 2), '^[\s\x{A0}\x{2000}-\x{200A}\x{3000}]+|[\s\x{A0}\x{2000}-\x{200A}\x{3000}]+$', '', 'g') AS label,
        row_number() OVER (PARTITION BY FIELD_NAME ORDER BY sheet_row) AS ordinal
    FROM data_dictionary
    WHERE NOT contains(CODE_VALUES, 'Actual Value')
),
r AS (
    SELECT CASE WHEN ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ID END AS ID,
           CAST(split_part(replace(replace(replace(CASE WHEN ROUTE_DIRECTION_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ROUTE_DIRECTION_CODE END, 'Blue', '510'), 'Orange', '520'), 'Green', '530'), '_', 3) AS BIGINT) AS route,
           CAST(year(coalesce(try_strptime(CASE WHEN DATE_COMPLETED IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DATE_COMPLETED END, '%Y-%m-%d %H:%M:%S'), try_strptime(CASE WHEN DATE_COMPLETED IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DATE_COMPLETED END, '%Y-%m-%d'))) AS BIGINT)
             - CAST(CAST(CASE WHEN YEAR_BORN IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE YEAR_BORN END AS DOUBLE) AS BIGINT) AS age,
           CASE WHEN INCOME_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE INCOME_CODE END AS income_code, CASE WHEN EMPLOYMENT_STATUS_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE EMPLOYMENT_STATUS_CODE END AS status_code,
           CASE WHEN EMPLOYED_IN_HH_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE EMPLOYED_IN_HH_CODE END AS workers_code, CASE WHEN STUDENT_STATUS_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE STUDENT_STATUS_CODE END AS student_code,
           CASE WHEN isnan(CAST(CASE WHEN UNLINKED_WGHT_FCTR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNLINKED_WGHT_FCTR END AS DOUBLE)) THEN NULL ELSE CAST(CASE WHEN UNLINKED_WGHT_FCTR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNLINKED_WGHT_FCTR END AS DOUBLE) END AS u, CASE WHEN isnan(CAST(CASE WHEN LINKED_WGHT_FCTR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE LINKED_WGHT_FCTR END AS DOUBLE)) THEN NULL ELSE CAST(CASE WHEN LINKED_WGHT_FCTR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE LINKED_WGHT_FCTR END AS DOUBLE) END AS l
    FROM responses_2023
)
SELECT r.ID,
    struct_pack(route := r.route,
                mode := CASE WHEN d.dimension_rows > 1 THEN error('a used route has several routes rows') ELSE d.mode END) AS route,
    struct_pack(age := r.age,
        hhts_age := CASE WHEN r.age > 0 AND r.age <= 4 THEN 'Under 5' WHEN r.age > 4 AND r.age <= 15 THEN '5-15'
             WHEN r.age > 15 AND r.age <= 17 THEN '16-17' WHEN r.age > 17 AND r.age <= 18 THEN '17-18'
             WHEN r.age > 18 AND r.age <= 34 THEN '25-34' WHEN r.age > 34 AND r.age <= 44 THEN '35-44'
             WHEN r.age > 44 AND r.age <= 54 THEN '45-54' WHEN r.age > 54 AND r.age <= 64 THEN '55-64'
             WHEN r.age > 64 AND r.age <= 74 THEN '65-74' WHEN r.age > 74 AND r.age <= 84 THEN '75-84'
             WHEN r.age > 84 THEN '85 or Older' END,
        yas := CASE WHEN r.age > 0 AND r.age <= 18 THEN 'Youth' WHEN r.age > 18 AND r.age <= 64 THEN 'Adult'
             WHEN r.age > 64 THEN 'Senior' END) AS age,
    struct_pack(hh_income := bi.label) AS income,
    struct_pack(employment_status := bs.label, hh_employed := bw.label) AS employment,
    struct_pack(student_status := bt.label) AS student,
    struct_pack(unlinked_weight := r.u, linked_weight := r.l) AS weight
FROM r
LEFT JOIN dim_counted d ON r.route = d.route
LEFT JOIN book bi ON bi.variable = 'INCOME' AND r.income_code = bi.value
LEFT JOIN book bs ON bs.variable = 'EMPLOYMENT_STATUS' AND r.status_code = bs.value
LEFT JOIN book bw ON bw.variable = 'EMPLOYED_IN_HH' AND r.workers_code = bw.value
LEFT JOIN book bt ON bt.variable = 'STUDENT_STATUS' AND r.student_code = bt.value
