-- Routes with several routes-dimension rows, their modes in level order and
-- how many responses of each wave name them.  DuckDB.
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
conflicts AS (
    SELECT route, count(*) AS dimension_rows FROM dim GROUP BY route HAVING count(*) >= 2
),
modes AS (
    SELECT c.route,
           list(l.mode ORDER BY l.ordinal) FILTER (WHERE l.mode IS NOT NULL) AS modes
    FROM conflicts c
    LEFT JOIN (SELECT DISTINCT d.route, d.mode, v.ordinal
               FROM dim d JOIN (VALUES ('Local', 1), ('Rapid', 2), ('Express', 3), ('LRT', 4), ('Commuter Rail', 5)) AS v(mode, ordinal)
               ON d.mode = v.mode) l ON l.route = c.route
    GROUP BY c.route
),
r15 AS (
    SELECT CAST(substr(CASE WHEN ROUTE_SURVEYED_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ROUTE_SURVEYED_CODE END, 2, 3) AS BIGINT) AS route, count(*) AS n
    FROM responses_2015 GROUP BY 1
),
r23 AS (
    SELECT CAST(split_part(replace(replace(replace(CASE WHEN ROUTE_DIRECTION_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ROUTE_DIRECTION_CODE END,
           'Blue', '510'), 'Orange', '520'), 'Green', '530'), '_', 3) AS BIGINT) AS route, count(*) AS n
    FROM responses_2023 GROUP BY 1
)
SELECT c.route, c.dimension_rows, coalesce(m.modes, []) AS modes,
       coalesce(r15.n, 0) AS responses_2015, coalesce(r23.n, 0) AS responses_2023
FROM conflicts c
JOIN modes m ON m.route = c.route
LEFT JOIN r15 ON r15.route = c.route
LEFT JOIN r23 ON r23.route = c.route
