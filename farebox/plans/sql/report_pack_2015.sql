-- The four 2015 report pages (age, transit mode, access, access class), tagged.  DuckDB.
SELECT 'age' AS report, * FROM (
WITH aged AS (
    SELECT CAST(year(coalesce(try_strptime(CASE WHEN DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DATE END, '%Y-%m-%d %H:%M:%S'), try_strptime(CASE WHEN DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DATE END, '%Y-%m-%d'), CASE WHEN regexp_matches(CASE WHEN DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DATE END, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(CASE WHEN DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DATE END, '%m/%d/%Y') END)) - CAST(CASE WHEN YEAR_OF_BIRTH IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE YEAR_OF_BIRTH END AS INTEGER) AS INTEGER) AS age,
           CASE WHEN isnan(CAST(CASE WHEN UNLINKED_WEIGHT_FACTOR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNLINKED_WEIGHT_FACTOR END AS DOUBLE)) THEN NULL ELSE CAST(CASE WHEN UNLINKED_WEIGHT_FACTOR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNLINKED_WEIGHT_FACTOR END AS DOUBLE) END AS u, CASE WHEN isnan(CAST(CASE WHEN FACTOR_TO_EXPAND_TO_LINKED_TRIPS IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE FACTOR_TO_EXPAND_TO_LINKED_TRIPS END AS DOUBLE)) THEN NULL ELSE CAST(CASE WHEN FACTOR_TO_EXPAND_TO_LINKED_TRIPS IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE FACTOR_TO_EXPAND_TO_LINKED_TRIPS END AS DOUBLE) END AS l
    FROM responses_2015
),
banded AS (
    SELECT age, u, l,
        CASE WHEN age IS NULL OR age = 0 THEN NULL
             WHEN age < 5 THEN 'Under 5' WHEN age < 16 THEN '5-15' WHEN age < 18 THEN '16-17'
             WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
             WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' WHEN age < 75 THEN '65-74'
             WHEN age < 85 THEN '75-84' ELSE '85 or Older' END AS age_category,
        CASE WHEN age IS NULL OR age = 0 THEN NULL
             WHEN age < 18 THEN 'Youth' WHEN age < 65 THEN 'Adult' ELSE 'Senior' END AS age_yas
    FROM aged
),
levels AS (SELECT * FROM (VALUES ('Under 5', 1), ('5-15', 2), ('16-17', 3), ('18-24', 4), ('25-34', 5), ('35-44', 6), ('45-54', 7), ('55-64', 8), ('65-74', 9), ('75-84', 10), ('85 or Older', 11)) AS v(label, ordinal)),
keyed AS (
    SELECT lv.ordinal, lv.label, (t.age IS NOT NULL AND t.age_category IS NOT NULL AND t.age_yas IS NOT NULL AND t.u IS NOT NULL AND t.l IS NOT NULL) AS complete, t.u, t.l
    FROM banded t LEFT JOIN levels lv ON CAST(t.age_category AS VARCHAR) = lv.label
),
totals AS (
    SELECT
        count(*) AS all_rows,
        count(*) FILTER (WHERE complete AND ordinal IS NOT NULL) AS valid_rows,
        count(*) FILTER (WHERE ordinal IS NOT NULL) AS key_rows,
        coalesce(sum(u), 0) AS all_u,
        coalesce(sum(u) FILTER (WHERE ordinal IS NOT NULL), 0) AS key_u,
        coalesce(sum(l), 0) AS all_l,
        coalesce(sum(l) FILTER (WHERE ordinal IS NOT NULL), 0) AS key_l,
        (SELECT coalesce(max(ordinal), 0) FROM levels) AS n_levels
    FROM keyed
),
level_rows AS (
    SELECT lv.ordinal, lv.label, count(k.ordinal) AS c,
           coalesce(sum(k.u), 0) AS su, coalesce(sum(k.l), 0) AS sl
    FROM levels lv LEFT JOIN keyed k ON k.ordinal = lv.ordinal
    GROUP BY lv.ordinal, lv.label
)
SELECT CAST(lr.ordinal AS INTEGER) AS ordinal, lr.label, CAST(lr.c AS BIGINT) AS unweighted_count,
       lr.c / nullif(t.key_rows, 0) AS unweighted_percent,
       CAST(lr.su AS DOUBLE) AS unlinked_weight_count, lr.su / nullif(t.key_u, 0) AS unlinked_weight_percent,
       CAST(lr.sl AS DOUBLE) AS linked_weight_count, lr.sl / nullif(t.key_l, 0) AS linked_weight_percent
FROM level_rows lr JOIN totals t ON TRUE WHERE lr.c > 0
UNION ALL
SELECT CAST(n_levels + 1 AS INTEGER), 'Total valid', CAST(valid_rows AS BIGINT), valid_rows / nullif(all_rows, 0),
       CAST(key_u AS DOUBLE), key_u / nullif(all_u, 0), CAST(key_l AS DOUBLE), key_l / nullif(all_l, 0)
FROM totals
UNION ALL
SELECT CAST(n_levels + 2 AS INTEGER), 'Total', CAST(all_rows AS BIGINT), NULL, CAST(all_u AS DOUBLE), NULL, CAST(all_l AS DOUBLE), NULL
FROM totals
)
UNION ALL
SELECT 'transit_mode' AS report, * FROM (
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
parsed AS (
    SELECT CAST(substr(CASE WHEN ROUTE_SURVEYED_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ROUTE_SURVEYED_CODE END, 2, 3) AS BIGINT) AS route, CASE WHEN isnan(CAST(CASE WHEN UNLINKED_WEIGHT_FACTOR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNLINKED_WEIGHT_FACTOR END AS DOUBLE)) THEN NULL ELSE CAST(CASE WHEN UNLINKED_WEIGHT_FACTOR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNLINKED_WEIGHT_FACTOR END AS DOUBLE) END AS u, CASE WHEN isnan(CAST(CASE WHEN FACTOR_TO_EXPAND_TO_LINKED_TRIPS IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE FACTOR_TO_EXPAND_TO_LINKED_TRIPS END AS DOUBLE)) THEN NULL ELSE CAST(CASE WHEN FACTOR_TO_EXPAND_TO_LINKED_TRIPS IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE FACTOR_TO_EXPAND_TO_LINKED_TRIPS END AS DOUBLE) END AS l FROM responses_2015
),
routed AS (
    SELECT p.route,
           CASE WHEN d.dimension_rows > 1 THEN error('a used route has several routes rows') ELSE coalesce(d.mode, 'Local') END AS transit_mode,
           p.u, p.l
    FROM parsed p LEFT JOIN dim_counted d ON p.route = d.route
),
levels AS (SELECT * FROM (VALUES ('Local', 1), ('Rapid', 2), ('Express', 3), ('LRT', 4), ('Commuter Rail', 5)) AS v(label, ordinal)),
keyed AS (
    SELECT lv.ordinal, lv.label, (t.route IS NOT NULL AND t.transit_mode IS NOT NULL AND t.u IS NOT NULL AND t.l IS NOT NULL) AS complete, t.u, t.l
    FROM routed t LEFT JOIN levels lv ON CAST(t.transit_mode AS VARCHAR) = lv.label
),
totals AS (
    SELECT
        count(*) AS all_rows,
        count(*) FILTER (WHERE complete AND ordinal IS NOT NULL) AS valid_rows,
        count(*) FILTER (WHERE ordinal IS NOT NULL) AS key_rows,
        coalesce(sum(u), 0) AS all_u,
        coalesce(sum(u) FILTER (WHERE ordinal IS NOT NULL), 0) AS key_u,
        coalesce(sum(l), 0) AS all_l,
        coalesce(sum(l) FILTER (WHERE ordinal IS NOT NULL), 0) AS key_l,
        (SELECT coalesce(max(ordinal), 0) FROM levels) AS n_levels
    FROM keyed
),
level_rows AS (
    SELECT lv.ordinal, lv.label, count(k.ordinal) AS c,
           coalesce(sum(k.u), 0) AS su, coalesce(sum(k.l), 0) AS sl
    FROM levels lv LEFT JOIN keyed k ON k.ordinal = lv.ordinal
    GROUP BY lv.ordinal, lv.label
)
SELECT CAST(lr.ordinal AS INTEGER) AS ordinal, lr.label, CAST(lr.c AS BIGINT) AS unweighted_count,
       lr.c / nullif(t.key_rows, 0) AS unweighted_percent,
       CAST(lr.su AS DOUBLE) AS unlinked_weight_count, lr.su / nullif(t.key_u, 0) AS unlinked_weight_percent,
       CAST(lr.sl AS DOUBLE) AS linked_weight_count, lr.sl / nullif(t.key_l, 0) AS linked_weight_percent
FROM level_rows lr JOIN totals t ON TRUE WHERE lr.c > 0
UNION ALL
SELECT CAST(n_levels + 1 AS INTEGER), 'Total valid', CAST(valid_rows AS BIGINT), valid_rows / nullif(all_rows, 0),
       CAST(key_u AS DOUBLE), key_u / nullif(all_u, 0), CAST(key_l AS DOUBLE), key_l / nullif(all_l, 0)
FROM totals
UNION ALL
SELECT CAST(n_levels + 2 AS INTEGER), 'Total', CAST(all_rows AS BIGINT), NULL, CAST(all_u AS DOUBLE), NULL, CAST(all_l AS DOUBLE), NULL
FROM totals
)
UNION ALL
SELECT 'access' AS report, * FROM (
WITH modes AS (
    SELECT CASE WHEN ACCESS_MODE IN ('Walked', 'Bike', 'Was dropped off by someone', 'Drove alone and parked', 'Drove or rode with others and parked', 'Wheelchair', 'Skateboard', 'Carshare (i.e. car2go, Zipcar, etc.)', 'Taxi, Uber, Lyft, etc.', 'Free Shuttle', 'Other') THEN ACCESS_MODE END AS access_mode,
           CASE WHEN EGRESS_MODE IN ('Walk', 'Bike', 'Be picked up by someone', 'Get in a parked vehicle and drive alone', 'Get in a parked vehicle and drive/ride with others', 'Wheelchair', 'Skateboard', 'Carshare (i.e. car2go, Zipcar, etc.)', 'Taxi, Uber, Lyft, etc.', 'Free Shuttle', 'Other') THEN EGRESS_MODE END AS egress_mode,
           CASE WHEN isnan(CAST(CASE WHEN UNLINKED_WEIGHT_FACTOR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNLINKED_WEIGHT_FACTOR END AS DOUBLE)) THEN NULL ELSE CAST(CASE WHEN UNLINKED_WEIGHT_FACTOR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNLINKED_WEIGHT_FACTOR END AS DOUBLE) END AS u, CASE WHEN isnan(CAST(CASE WHEN FACTOR_TO_EXPAND_TO_LINKED_TRIPS IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE FACTOR_TO_EXPAND_TO_LINKED_TRIPS END AS DOUBLE)) THEN NULL ELSE CAST(CASE WHEN FACTOR_TO_EXPAND_TO_LINKED_TRIPS IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE FACTOR_TO_EXPAND_TO_LINKED_TRIPS END AS DOUBLE) END AS l
    FROM responses_2015
),
classed AS (
    SELECT access_mode, egress_mode, CASE access_mode
                WHEN 'Walked' THEN 'Walk to transit' WHEN 'Wheelchair' THEN 'Walk to transit' WHEN 'Skateboard' THEN 'Walk to transit'
                WHEN 'Bike' THEN 'Bike to transit' WHEN 'Was dropped off by someone' THEN 'KNR to transit'
                WHEN 'Drove alone and parked' THEN 'PNR to transit' WHEN 'Drove or rode with others and parked' THEN 'PNR to transit'
                WHEN 'Carshare (i.e. car2go, Zipcar, etc.)' THEN 'TNC to transit' WHEN 'Taxi, Uber, Lyft, etc.' THEN 'TNC to transit'
                WHEN 'Free Shuttle' THEN 'TNC to transit' END AS access_mode_abm, u, l FROM modes
),
levels AS (SELECT * FROM (VALUES ('Walked', 1), ('Bike', 2), ('Was dropped off by someone', 3), ('Drove alone and parked', 4), ('Drove or rode with others and parked', 5), ('Wheelchair', 6), ('Skateboard', 7), ('Carshare (i.e. car2go, Zipcar, etc.)', 8), ('Taxi, Uber, Lyft, etc.', 9), ('Free Shuttle', 10), ('Other', 11)) AS v(label, ordinal)),
keyed AS (
    SELECT lv.ordinal, lv.label, (t.access_mode IS NOT NULL AND t.egress_mode IS NOT NULL AND t.access_mode_abm IS NOT NULL AND t.u IS NOT NULL AND t.l IS NOT NULL) AS complete, t.u, t.l
    FROM classed t LEFT JOIN levels lv ON CAST(t.access_mode AS VARCHAR) = lv.label
),
totals AS (
    SELECT
        count(*) AS all_rows,
        count(*) FILTER (WHERE complete AND ordinal IS NOT NULL) AS valid_rows,
        count(*) FILTER (WHERE ordinal IS NOT NULL) AS key_rows,
        coalesce(sum(u), 0) AS all_u,
        coalesce(sum(u) FILTER (WHERE ordinal IS NOT NULL), 0) AS key_u,
        coalesce(sum(l), 0) AS all_l,
        coalesce(sum(l) FILTER (WHERE ordinal IS NOT NULL), 0) AS key_l,
        (SELECT coalesce(max(ordinal), 0) FROM levels) AS n_levels
    FROM keyed
),
level_rows AS (
    SELECT lv.ordinal, lv.label, count(k.ordinal) AS c,
           coalesce(sum(k.u), 0) AS su, coalesce(sum(k.l), 0) AS sl
    FROM levels lv LEFT JOIN keyed k ON k.ordinal = lv.ordinal
    GROUP BY lv.ordinal, lv.label
)
SELECT CAST(lr.ordinal AS INTEGER) AS ordinal, lr.label, CAST(lr.c AS BIGINT) AS unweighted_count,
       lr.c / nullif(t.key_rows, 0) AS unweighted_percent,
       CAST(lr.su AS DOUBLE) AS unlinked_weight_count, lr.su / nullif(t.key_u, 0) AS unlinked_weight_percent,
       CAST(lr.sl AS DOUBLE) AS linked_weight_count, lr.sl / nullif(t.key_l, 0) AS linked_weight_percent
FROM level_rows lr JOIN totals t ON TRUE WHERE lr.c > 0
UNION ALL
SELECT CAST(n_levels + 1 AS INTEGER), 'Total valid', CAST(valid_rows AS BIGINT), valid_rows / nullif(all_rows, 0),
       CAST(key_u AS DOUBLE), key_u / nullif(all_u, 0), CAST(key_l AS DOUBLE), key_l / nullif(all_l, 0)
FROM totals
UNION ALL
SELECT CAST(n_levels + 2 AS INTEGER), 'Total', CAST(all_rows AS BIGINT), NULL, CAST(all_u AS DOUBLE), NULL, CAST(all_l AS DOUBLE), NULL
FROM totals
)
UNION ALL
SELECT 'access_abm' AS report, * FROM (
WITH modes AS (
    SELECT CASE WHEN ACCESS_MODE IN ('Walked', 'Bike', 'Was dropped off by someone', 'Drove alone and parked', 'Drove or rode with others and parked', 'Wheelchair', 'Skateboard', 'Carshare (i.e. car2go, Zipcar, etc.)', 'Taxi, Uber, Lyft, etc.', 'Free Shuttle', 'Other') THEN ACCESS_MODE END AS access_mode,
           CASE WHEN EGRESS_MODE IN ('Walk', 'Bike', 'Be picked up by someone', 'Get in a parked vehicle and drive alone', 'Get in a parked vehicle and drive/ride with others', 'Wheelchair', 'Skateboard', 'Carshare (i.e. car2go, Zipcar, etc.)', 'Taxi, Uber, Lyft, etc.', 'Free Shuttle', 'Other') THEN EGRESS_MODE END AS egress_mode,
           CASE WHEN isnan(CAST(CASE WHEN UNLINKED_WEIGHT_FACTOR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNLINKED_WEIGHT_FACTOR END AS DOUBLE)) THEN NULL ELSE CAST(CASE WHEN UNLINKED_WEIGHT_FACTOR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNLINKED_WEIGHT_FACTOR END AS DOUBLE) END AS u, CASE WHEN isnan(CAST(CASE WHEN FACTOR_TO_EXPAND_TO_LINKED_TRIPS IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE FACTOR_TO_EXPAND_TO_LINKED_TRIPS END AS DOUBLE)) THEN NULL ELSE CAST(CASE WHEN FACTOR_TO_EXPAND_TO_LINKED_TRIPS IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE FACTOR_TO_EXPAND_TO_LINKED_TRIPS END AS DOUBLE) END AS l
    FROM responses_2015
),
classed AS (
    SELECT access_mode, egress_mode, CASE access_mode
                WHEN 'Walked' THEN 'Walk to transit' WHEN 'Wheelchair' THEN 'Walk to transit' WHEN 'Skateboard' THEN 'Walk to transit'
                WHEN 'Bike' THEN 'Bike to transit' WHEN 'Was dropped off by someone' THEN 'KNR to transit'
                WHEN 'Drove alone and parked' THEN 'PNR to transit' WHEN 'Drove or rode with others and parked' THEN 'PNR to transit'
                WHEN 'Carshare (i.e. car2go, Zipcar, etc.)' THEN 'TNC to transit' WHEN 'Taxi, Uber, Lyft, etc.' THEN 'TNC to transit'
                WHEN 'Free Shuttle' THEN 'TNC to transit' END AS access_mode_abm, u, l FROM modes
),
levels AS (SELECT * FROM (VALUES ('Walk to transit', 1), ('Bike to transit', 2), ('Micromobility to transit', 3), ('PNR to transit', 4), ('KNR to transit', 5), ('TNC to transit', 6)) AS v(label, ordinal)),
keyed AS (
    SELECT lv.ordinal, lv.label, (t.access_mode IS NOT NULL AND t.egress_mode IS NOT NULL AND t.access_mode_abm IS NOT NULL AND t.u IS NOT NULL AND t.l IS NOT NULL) AS complete, t.u, t.l
    FROM classed t LEFT JOIN levels lv ON CAST(t.access_mode_abm AS VARCHAR) = lv.label
),
totals AS (
    SELECT
        count(*) AS all_rows,
        count(*) FILTER (WHERE complete AND ordinal IS NOT NULL) AS valid_rows,
        count(*) FILTER (WHERE ordinal IS NOT NULL) AS key_rows,
        coalesce(sum(u), 0) AS all_u,
        coalesce(sum(u) FILTER (WHERE ordinal IS NOT NULL), 0) AS key_u,
        coalesce(sum(l), 0) AS all_l,
        coalesce(sum(l) FILTER (WHERE ordinal IS NOT NULL), 0) AS key_l,
        (SELECT coalesce(max(ordinal), 0) FROM levels) AS n_levels
    FROM keyed
),
level_rows AS (
    SELECT lv.ordinal, lv.label, count(k.ordinal) AS c,
           coalesce(sum(k.u), 0) AS su, coalesce(sum(k.l), 0) AS sl
    FROM levels lv LEFT JOIN keyed k ON k.ordinal = lv.ordinal
    GROUP BY lv.ordinal, lv.label
)
SELECT CAST(lr.ordinal AS INTEGER) AS ordinal, lr.label, CAST(lr.c AS BIGINT) AS unweighted_count,
       lr.c / nullif(t.key_rows, 0) AS unweighted_percent,
       CAST(lr.su AS DOUBLE) AS unlinked_weight_count, lr.su / nullif(t.key_u, 0) AS unlinked_weight_percent,
       CAST(lr.sl AS DOUBLE) AS linked_weight_count, lr.sl / nullif(t.key_l, 0) AS linked_weight_percent
FROM level_rows lr JOIN totals t ON TRUE 
UNION ALL
SELECT CAST(n_levels + 1 AS INTEGER), 'Total valid', CAST(valid_rows AS BIGINT), valid_rows / nullif(all_rows, 0),
       CAST(key_u AS DOUBLE), key_u / nullif(all_u, 0), CAST(key_l AS DOUBLE), key_l / nullif(all_l, 0)
FROM totals
UNION ALL
SELECT CAST(n_levels + 2 AS INTEGER), 'Total', CAST(all_rows AS BIGINT), NULL, CAST(all_u AS DOUBLE), NULL, CAST(all_l AS DOUBLE), NULL
FROM totals
)
