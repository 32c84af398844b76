-- Filled rows and weight per derived column and wave; a used route with
-- several routes rows fails.  DuckDB.
WITH t2015 AS (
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
x AS (
    SELECT CASE WHEN ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ID END AS ID, CAST(substr(CASE WHEN ROUTE_SURVEYED_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ROUTE_SURVEYED_CODE END, 2, 3) AS BIGINT) AS route,
           CASE WHEN ACCESS_MODE IN ('Walked', 'Bike', 'Was dropped off by someone', 'Drove alone and parked', 'Drove or rode with others and parked', 'Wheelchair', 'Skateboard', 'Carshare (i.e. car2go, Zipcar, etc.)', 'Taxi, Uber, Lyft, etc.', 'Free Shuttle', 'Other') THEN ACCESS_MODE END AS access_mode,
           CASE WHEN EGRESS_MODE IN ('Walk', 'Bike', 'Be picked up by someone', 'Get in a parked vehicle and drive alone', 'Get in a parked vehicle and drive/ride with others', 'Wheelchair', 'Skateboard', 'Carshare (i.e. car2go, Zipcar, etc.)', 'Taxi, Uber, Lyft, etc.', 'Free Shuttle', 'Other') THEN EGRESS_MODE END AS egress_mode,
           CAST(year(coalesce(try_strptime(CASE WHEN DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DATE END, '%Y-%m-%d %H:%M:%S'), try_strptime(CASE WHEN DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DATE END, '%Y-%m-%d'), CASE WHEN regexp_matches(CASE WHEN DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DATE END, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(CASE WHEN DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DATE END, '%m/%d/%Y') END)) - CAST(CASE WHEN YEAR_OF_BIRTH IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE YEAR_OF_BIRTH END AS INTEGER) AS INTEGER) AS age,
           CASE WHEN isnan(CAST(CASE WHEN UNLINKED_WEIGHT_FACTOR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNLINKED_WEIGHT_FACTOR END AS DOUBLE)) THEN NULL ELSE CAST(CASE WHEN UNLINKED_WEIGHT_FACTOR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNLINKED_WEIGHT_FACTOR END AS DOUBLE) END AS unlinked_weight, CASE WHEN isnan(CAST(CASE WHEN FACTOR_TO_EXPAND_TO_LINKED_TRIPS IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE FACTOR_TO_EXPAND_TO_LINKED_TRIPS END AS DOUBLE)) THEN NULL ELSE CAST(CASE WHEN FACTOR_TO_EXPAND_TO_LINKED_TRIPS IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE FACTOR_TO_EXPAND_TO_LINKED_TRIPS END AS DOUBLE) END AS linked_weight
    FROM responses_2015
)
SELECT x.ID, x.route, CASE WHEN d.dimension_rows > 1 THEN error('a used route has several routes rows') ELSE coalesce(d.mode, 'Local') END AS transit_mode, x.access_mode, x.egress_mode, CASE x.access_mode
            WHEN 'Walked' THEN 'Walk to transit' WHEN 'Wheelchair' THEN 'Walk to transit' WHEN 'Skateboard' THEN 'Walk to transit'
            WHEN 'Bike' THEN 'Bike to transit' WHEN 'Was dropped off by someone' THEN 'KNR to transit'
            WHEN 'Drove alone and parked' THEN 'PNR to transit' WHEN 'Drove or rode with others and parked' THEN 'PNR to transit'
            WHEN 'Carshare (i.e. car2go, Zipcar, etc.)' THEN 'TNC to transit' WHEN 'Taxi, Uber, Lyft, etc.' THEN 'TNC to transit'
            WHEN 'Free Shuttle' THEN 'TNC to transit' END AS access_mode_abm,
    x.age,
    CASE WHEN x.age IS NULL OR x.age = 0 THEN NULL
         WHEN x.age < 5 THEN 'Under 5' WHEN x.age < 16 THEN '5-15' WHEN x.age < 18 THEN '16-17'
         WHEN x.age < 25 THEN '18-24' WHEN x.age < 35 THEN '25-34' WHEN x.age < 45 THEN '35-44'
         WHEN x.age < 55 THEN '45-54' WHEN x.age < 65 THEN '55-64' WHEN x.age < 75 THEN '65-74'
         WHEN x.age < 85 THEN '75-84' ELSE '85 or Older' END AS age_category,
    CASE WHEN x.age IS NULL OR x.age = 0 THEN NULL
         WHEN x.age < 18 THEN 'Youth' WHEN x.age < 65 THEN 'Adult' ELSE 'Senior' END AS age_yas,
    x.unlinked_weight, x.linked_weight
FROM x LEFT JOIN (SELECT route, mode, count(*) OVER (PARTITION BY route) AS dimension_rows FROM dim) d ON x.route = d.route
),
t2023 AS (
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
x AS (
    SELECT CASE WHEN ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ID END AS ID, CAST(split_part(replace(replace(replace(CASE WHEN ROUTE_DIRECTION_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ROUTE_DIRECTION_CODE END, 'Blue', '510'), 'Orange', '520'), 'Green', '530'), '_', 3) AS BIGINT) AS route,
           CASE WHEN ORIGIN_TRANSPORT IN ('Walk', 'Wheelchair', 'Bike (personal)', 'E-Bike (personal)', 'E-Bike (shared)', 'Skateboard', 'E-scooter (personal)', 'E-scooter (shared)', 'Uber, Lyft, etc. (private)', 'Uber, Lyft, etc. (pool or shared)', 'Taxi', 'Was dropped off by someone', 'Drove alone and parked', 'Drove or rode with others and parked', 'Electric vehicle shuttle', 'Other shuttle', 'Other') THEN ORIGIN_TRANSPORT END AS access_mode,
           CASE WHEN DESTIN_TRANSPORT IN ('Walk', 'Wheelchair', 'Bike (personal)', 'E-Bike (personal)', 'E-Bike (shared)', 'Skateboard', 'E-scooter (personal)', 'E-scooter (shared)', 'Uber, Lyft, etc. (private)', 'Uber, Lyft, etc. (pool or shared)', 'Taxi', 'Be picked up by someone', 'Get in a parked vehicle & drive alone', 'Get in a parked vehicle & drive/ride w/others', 'Electric vehicle shuttle', 'Other shuttle', 'Other', 'Refused/No Answer') THEN DESTIN_TRANSPORT END AS egress_mode,
           CAST(year(coalesce(try_strptime(CASE WHEN DATE_COMPLETED IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DATE_COMPLETED END, '%Y-%m-%d %H:%M:%S'), try_strptime(CASE WHEN DATE_COMPLETED IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DATE_COMPLETED END, '%Y-%m-%d'))) - CAST(CASE WHEN YEAR_BORN IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE YEAR_BORN END AS INTEGER) AS INTEGER) AS age,
           CASE WHEN isnan(CAST(CASE WHEN UNLINKED_WGHT_FCTR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNLINKED_WGHT_FCTR END AS DOUBLE)) THEN NULL ELSE CAST(CASE WHEN UNLINKED_WGHT_FCTR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNLINKED_WGHT_FCTR END AS DOUBLE) END AS unlinked_weight, CASE WHEN isnan(CAST(CASE WHEN LINKED_WGHT_FCTR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE LINKED_WGHT_FCTR END AS DOUBLE)) THEN NULL ELSE CAST(CASE WHEN LINKED_WGHT_FCTR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE LINKED_WGHT_FCTR END AS DOUBLE) END AS linked_weight
    FROM responses_2023
)
SELECT x.ID, x.route, CASE WHEN d.dimension_rows > 1 THEN error('a used route has several routes rows') ELSE d.mode END AS transit_mode, x.access_mode, x.egress_mode, CASE
            WHEN x.access_mode IN ('Walk', 'Wheelchair', 'Skateboard') THEN 'Walk to transit'
            WHEN x.access_mode = 'Bike (personal)' THEN 'Bike to transit'
            WHEN x.access_mode IN ('E-Bike (personal)', 'E-Bike (shared)', 'E-scooter (personal)', 'E-scooter (shared)') THEN 'Micromobility to transit'
            WHEN x.access_mode IN ('Uber, Lyft, etc. (private)', 'Uber, Lyft, etc. (pool or shared)', 'Taxi', 'Electric vehicle shuttle', 'Other shuttle') THEN 'TNC to transit'
            WHEN x.access_mode = 'Was dropped off by someone' THEN 'KNR to transit'
            WHEN x.access_mode IN ('Drove alone and parked', 'Drove or rode with others and parked') THEN 'PNR to transit' END AS access_mode_abm,
    x.age,
    CASE WHEN x.age IS NULL OR x.age = 0 THEN NULL
         WHEN x.age < 5 THEN 'Under 5' WHEN x.age < 16 THEN '5-15' WHEN x.age < 18 THEN '16-17'
         WHEN x.age < 25 THEN '18-24' WHEN x.age < 35 THEN '25-34' WHEN x.age < 45 THEN '35-44'
         WHEN x.age < 55 THEN '45-54' WHEN x.age < 65 THEN '55-64' WHEN x.age < 75 THEN '65-74'
         WHEN x.age < 85 THEN '75-84' ELSE '85 or Older' END AS age_category,
    CASE WHEN x.age IS NULL OR x.age = 0 THEN NULL
         WHEN x.age < 18 THEN 'Youth' WHEN x.age < 65 THEN 'Adult' ELSE 'Senior' END AS age_yas,
    x.unlinked_weight, x.linked_weight
FROM x LEFT JOIN (SELECT route, mode, count(*) OVER (PARTITION BY route) AS dimension_rows FROM dim) d ON x.route = d.route
)
SELECT CAST(wave AS INTEGER) AS wave, "column", rows, filled, filled_share, filled_unlinked_weight, filled_unlinked_share FROM (
SELECT 2015 AS wave, 'route' AS "column", count(*) AS rows, count(route) AS filled,
       count(route) / nullif(count(*), 0) AS filled_share,
       coalesce(sum(unlinked_weight) FILTER (WHERE route IS NOT NULL), 0) AS filled_unlinked_weight,
       coalesce(sum(unlinked_weight) FILTER (WHERE route IS NOT NULL), 0) / nullif(sum(unlinked_weight), 0) AS filled_unlinked_share
FROM t2015
UNION ALL
SELECT 2015 AS wave, 'transit_mode' AS "column", count(*) AS rows, count(transit_mode) AS filled,
       count(transit_mode) / nullif(count(*), 0) AS filled_share,
       coalesce(sum(unlinked_weight) FILTER (WHERE transit_mode IS NOT NULL), 0) AS filled_unlinked_weight,
       coalesce(sum(unlinked_weight) FILTER (WHERE transit_mode IS NOT NULL), 0) / nullif(sum(unlinked_weight), 0) AS filled_unlinked_share
FROM t2015
UNION ALL
SELECT 2015 AS wave, 'access_mode' AS "column", count(*) AS rows, count(access_mode) AS filled,
       count(access_mode) / nullif(count(*), 0) AS filled_share,
       coalesce(sum(unlinked_weight) FILTER (WHERE access_mode IS NOT NULL), 0) AS filled_unlinked_weight,
       coalesce(sum(unlinked_weight) FILTER (WHERE access_mode IS NOT NULL), 0) / nullif(sum(unlinked_weight), 0) AS filled_unlinked_share
FROM t2015
UNION ALL
SELECT 2015 AS wave, 'egress_mode' AS "column", count(*) AS rows, count(egress_mode) AS filled,
       count(egress_mode) / nullif(count(*), 0) AS filled_share,
       coalesce(sum(unlinked_weight) FILTER (WHERE egress_mode IS NOT NULL), 0) AS filled_unlinked_weight,
       coalesce(sum(unlinked_weight) FILTER (WHERE egress_mode IS NOT NULL), 0) / nullif(sum(unlinked_weight), 0) AS filled_unlinked_share
FROM t2015
UNION ALL
SELECT 2015 AS wave, 'access_mode_abm' AS "column", count(*) AS rows, count(access_mode_abm) AS filled,
       count(access_mode_abm) / nullif(count(*), 0) AS filled_share,
       coalesce(sum(unlinked_weight) FILTER (WHERE access_mode_abm IS NOT NULL), 0) AS filled_unlinked_weight,
       coalesce(sum(unlinked_weight) FILTER (WHERE access_mode_abm IS NOT NULL), 0) / nullif(sum(unlinked_weight), 0) AS filled_unlinked_share
FROM t2015
UNION ALL
SELECT 2015 AS wave, 'age' AS "column", count(*) AS rows, count(age) AS filled,
       count(age) / nullif(count(*), 0) AS filled_share,
       coalesce(sum(unlinked_weight) FILTER (WHERE age IS NOT NULL), 0) AS filled_unlinked_weight,
       coalesce(sum(unlinked_weight) FILTER (WHERE age IS NOT NULL), 0) / nullif(sum(unlinked_weight), 0) AS filled_unlinked_share
FROM t2015
UNION ALL
SELECT 2015 AS wave, 'age_category' AS "column", count(*) AS rows, count(age_category) AS filled,
       count(age_category) / nullif(count(*), 0) AS filled_share,
       coalesce(sum(unlinked_weight) FILTER (WHERE age_category IS NOT NULL), 0) AS filled_unlinked_weight,
       coalesce(sum(unlinked_weight) FILTER (WHERE age_category IS NOT NULL), 0) / nullif(sum(unlinked_weight), 0) AS filled_unlinked_share
FROM t2015
UNION ALL
SELECT 2015 AS wave, 'age_yas' AS "column", count(*) AS rows, count(age_yas) AS filled,
       count(age_yas) / nullif(count(*), 0) AS filled_share,
       coalesce(sum(unlinked_weight) FILTER (WHERE age_yas IS NOT NULL), 0) AS filled_unlinked_weight,
       coalesce(sum(unlinked_weight) FILTER (WHERE age_yas IS NOT NULL), 0) / nullif(sum(unlinked_weight), 0) AS filled_unlinked_share
FROM t2015
UNION ALL
SELECT 2015 AS wave, 'unlinked_weight' AS "column", count(*) AS rows, count(unlinked_weight) AS filled,
       count(unlinked_weight) / nullif(count(*), 0) AS filled_share,
       coalesce(sum(unlinked_weight) FILTER (WHERE unlinked_weight IS NOT NULL), 0) AS filled_unlinked_weight,
       coalesce(sum(unlinked_weight) FILTER (WHERE unlinked_weight IS NOT NULL), 0) / nullif(sum(unlinked_weight), 0) AS filled_unlinked_share
FROM t2015
UNION ALL
SELECT 2015 AS wave, 'linked_weight' AS "column", count(*) AS rows, count(linked_weight) AS filled,
       count(linked_weight) / nullif(count(*), 0) AS filled_share,
       coalesce(sum(unlinked_weight) FILTER (WHERE linked_weight IS NOT NULL), 0) AS filled_unlinked_weight,
       coalesce(sum(unlinked_weight) FILTER (WHERE linked_weight IS NOT NULL), 0) / nullif(sum(unlinked_weight), 0) AS filled_unlinked_share
FROM t2015
UNION ALL
SELECT 2023 AS wave, 'route' AS "column", count(*) AS rows, count(route) AS filled,
       count(route) / nullif(count(*), 0) AS filled_share,
       coalesce(sum(unlinked_weight) FILTER (WHERE route IS NOT NULL), 0) AS filled_unlinked_weight,
       coalesce(sum(unlinked_weight) FILTER (WHERE route IS NOT NULL), 0) / nullif(sum(unlinked_weight), 0) AS filled_unlinked_share
FROM t2023
UNION ALL
SELECT 2023 AS wave, 'transit_mode' AS "column", count(*) AS rows, count(transit_mode) AS filled,
       count(transit_mode) / nullif(count(*), 0) AS filled_share,
       coalesce(sum(unlinked_weight) FILTER (WHERE transit_mode IS NOT NULL), 0) AS filled_unlinked_weight,
       coalesce(sum(unlinked_weight) FILTER (WHERE transit_mode IS NOT NULL), 0) / nullif(sum(unlinked_weight), 0) AS filled_unlinked_share
FROM t2023
UNION ALL
SELECT 2023 AS wave, 'access_mode' AS "column", count(*) AS rows, count(access_mode) AS filled,
       count(access_mode) / nullif(count(*), 0) AS filled_share,
       coalesce(sum(unlinked_weight) FILTER (WHERE access_mode IS NOT NULL), 0) AS filled_unlinked_weight,
       coalesce(sum(unlinked_weight) FILTER (WHERE access_mode IS NOT NULL), 0) / nullif(sum(unlinked_weight), 0) AS filled_unlinked_share
FROM t2023
UNION ALL
SELECT 2023 AS wave, 'egress_mode' AS "column", count(*) AS rows, count(egress_mode) AS filled,
       count(egress_mode) / nullif(count(*), 0) AS filled_share,
       coalesce(sum(unlinked_weight) FILTER (WHERE egress_mode IS NOT NULL), 0) AS filled_unlinked_weight,
       coalesce(sum(unlinked_weight) FILTER (WHERE egress_mode IS NOT NULL), 0) / nullif(sum(unlinked_weight), 0) AS filled_unlinked_share
FROM t2023
UNION ALL
SELECT 2023 AS wave, 'access_mode_abm' AS "column", count(*) AS rows, count(access_mode_abm) AS filled,
       count(access_mode_abm) / nullif(count(*), 0) AS filled_share,
       coalesce(sum(unlinked_weight) FILTER (WHERE access_mode_abm IS NOT NULL), 0) AS filled_unlinked_weight,
       coalesce(sum(unlinked_weight) FILTER (WHERE access_mode_abm IS NOT NULL), 0) / nullif(sum(unlinked_weight), 0) AS filled_unlinked_share
FROM t2023
UNION ALL
SELECT 2023 AS wave, 'age' AS "column", count(*) AS rows, count(age) AS filled,
       count(age) / nullif(count(*), 0) AS filled_share,
       coalesce(sum(unlinked_weight) FILTER (WHERE age IS NOT NULL), 0) AS filled_unlinked_weight,
       coalesce(sum(unlinked_weight) FILTER (WHERE age IS NOT NULL), 0) / nullif(sum(unlinked_weight), 0) AS filled_unlinked_share
FROM t2023
UNION ALL
SELECT 2023 AS wave, 'age_category' AS "column", count(*) AS rows, count(age_category) AS filled,
       count(age_category) / nullif(count(*), 0) AS filled_share,
       coalesce(sum(unlinked_weight) FILTER (WHERE age_category IS NOT NULL), 0) AS filled_unlinked_weight,
       coalesce(sum(unlinked_weight) FILTER (WHERE age_category IS NOT NULL), 0) / nullif(sum(unlinked_weight), 0) AS filled_unlinked_share
FROM t2023
UNION ALL
SELECT 2023 AS wave, 'age_yas' AS "column", count(*) AS rows, count(age_yas) AS filled,
       count(age_yas) / nullif(count(*), 0) AS filled_share,
       coalesce(sum(unlinked_weight) FILTER (WHERE age_yas IS NOT NULL), 0) AS filled_unlinked_weight,
       coalesce(sum(unlinked_weight) FILTER (WHERE age_yas IS NOT NULL), 0) / nullif(sum(unlinked_weight), 0) AS filled_unlinked_share
FROM t2023
UNION ALL
SELECT 2023 AS wave, 'unlinked_weight' AS "column", count(*) AS rows, count(unlinked_weight) AS filled,
       count(unlinked_weight) / nullif(count(*), 0) AS filled_share,
       coalesce(sum(unlinked_weight) FILTER (WHERE unlinked_weight IS NOT NULL), 0) AS filled_unlinked_weight,
       coalesce(sum(unlinked_weight) FILTER (WHERE unlinked_weight IS NOT NULL), 0) / nullif(sum(unlinked_weight), 0) AS filled_unlinked_share
FROM t2023
UNION ALL
SELECT 2023 AS wave, 'linked_weight' AS "column", count(*) AS rows, count(linked_weight) AS filled,
       count(linked_weight) / nullif(count(*), 0) AS filled_share,
       coalesce(sum(unlinked_weight) FILTER (WHERE linked_weight IS NOT NULL), 0) AS filled_unlinked_weight,
       coalesce(sum(unlinked_weight) FILTER (WHERE linked_weight IS NOT NULL), 0) / nullif(sum(unlinked_weight), 0) AS filled_unlinked_share
FROM t2023
)
