-- Surveyed routes without a mode from the routes dimension, per wave.  DuckDB.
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
per_route AS (
    SELECT route, count(*) AS dimension_rows, count(mode) AS with_mode FROM dim GROUP BY route
),
used AS (
    SELECT 2015 AS wave, CAST(substr(CASE WHEN ROUTE_SURVEYED_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ROUTE_SURVEYED_CODE END, 2, 3) AS BIGINT) AS route,
           CAST(CASE WHEN UNLINKED_WEIGHT_FACTOR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNLINKED_WEIGHT_FACTOR END AS DOUBLE) AS w
    FROM responses_2015
    UNION ALL
    SELECT 2023, CAST(split_part(replace(replace(replace(CASE WHEN ROUTE_DIRECTION_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ROUTE_DIRECTION_CODE END,
                 'Blue', '510'), 'Orange', '520'), 'Green', '530'), '_', 3) AS BIGINT),
           CAST(CASE WHEN UNLINKED_WGHT_FCTR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNLINKED_WGHT_FCTR END AS DOUBLE)
    FROM responses_2023
)
SELECT CAST(u.wave AS INTEGER) AS wave, u.route,
       CASE WHEN p.route IS NULL THEN 'absent' ELSE 'no mode' END AS reason,
       count(*) AS responses,
       coalesce(sum(CASE WHEN isnan(u.w) THEN NULL ELSE u.w END), 0) AS unlinked_weight
FROM used u LEFT JOIN per_route p ON u.route = p.route
WHERE p.route IS NULL OR p.with_mode = 0
GROUP BY u.wave, u.route, p.route
