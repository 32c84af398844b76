-- The four 2023 report pages (age, transit mode, access, access class), tagged.  DuckDB.
SELECT 'age' AS report, * FROM (
WITH aged AS (
    SELECT CAST(year(coalesce(try_strptime(CASE WHEN DATE_COMPLETED IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DATE_COMPLETED END, '%Y-%m-%d %H:%M:%S'), try_strptime(CASE WHEN DATE_COMPLETED IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DATE_COMPLETED END, '%Y-%m-%d'))) - CAST(CASE WHEN YEAR_BORN IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE YEAR_BORN END AS INTEGER) AS INTEGER) AS age,
           CASE WHEN isnan(CAST(CASE WHEN UNLINKED_WGHT_FCTR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNLINKED_WGHT_FCTR END AS DOUBLE)) THEN NULL ELSE CAST(CASE WHEN UNLINKED_WGHT_FCTR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNLINKED_WGHT_FCTR END AS DOUBLE) END AS u, CASE WHEN isnan(CAST(CASE WHEN LINKED_WGHT_FCTR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE LINKED_WGHT_FCTR END AS DOUBLE)) THEN NULL ELSE CAST(CASE WHEN LINKED_WGHT_FCTR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE LINKED_WGHT_FCTR END AS DOUBLE) END AS l
    FROM responses_2023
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
WITH loaded AS (
    SELECT
        ID,
        CASE WHEN ROUTE_DIRECTION_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ROUTE_DIRECTION_CODE END AS route_code,
        CASE WHEN UNLINKED_WGHT_FCTR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNLINKED_WGHT_FCTR END AS unlinked_text,
        CASE WHEN LINKED_WGHT_FCTR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE LINKED_WGHT_FCTR END AS linked_text
    FROM responses_2023
),
dim AS (
    SELECT DISTINCT
        CAST(left(Route_Name, length(Route_Name) - 3) AS BIGINT) AS route,
        CASE Mode WHEN 4 THEN 'Commuter Rail' WHEN 5 THEN 'LRT' WHEN 6 THEN 'Rapid' WHEN 7 THEN 'Rapid'
                  WHEN 8 THEN 'Express' WHEN 9 THEN 'Express' WHEN 10 THEN 'Local' END AS mode
    FROM route_network
    UNION ALL
    SELECT * FROM (VALUES (651, 'Local'), (652, 'Local'), (280, 'Express'), (888, 'Local'),
                          (891, 'Local'), (892, 'Local'), (950, 'Express')) AS s(route, mode)
),
dim_counted AS (
    SELECT route, mode, count(*) OVER (PARTITION BY route) AS dimension_rows FROM dim
),
parsed AS (
    SELECT
        CAST(split_part(replace(replace(replace(route_code, 'Blue', '510'), 'Orange', '520'), 'Green', '530'), '_', 3) AS BIGINT) AS route,
        CASE WHEN isnan(CAST(unlinked_text AS DOUBLE)) THEN NULL ELSE CAST(unlinked_text AS DOUBLE) END AS unlinked_weight,
        CASE WHEN isnan(CAST(linked_text AS DOUBLE)) THEN NULL ELSE CAST(linked_text AS DOUBLE) END AS linked_weight
    FROM loaded
),
topic AS (
    SELECT
        p.route,
        CASE WHEN d.dimension_rows > 1 THEN error('route used by responses has several routes rows')
             WHEN d.mode IN ('Local', 'Rapid', 'Express', 'LRT', 'Commuter Rail') THEN d.mode END AS transit_mode,
        p.unlinked_weight,
        p.linked_weight
    FROM parsed p LEFT JOIN dim_counted d ON p.route = d.route
),
levels AS (
    SELECT * FROM (VALUES ('Local', 1), ('Rapid', 2), ('Express', 3), ('LRT', 4), ('Commuter Rail', 5)) AS l(label, ordinal)
),
keyed AS (
    SELECT l.ordinal, l.label, t.* FROM topic t LEFT JOIN levels l ON t.transit_mode = l.label
),
totals AS (
    SELECT
        count(*) AS all_rows,
        count(*) FILTER (WHERE route IS NOT NULL AND transit_mode IS NOT NULL AND unlinked_weight IS NOT NULL AND linked_weight IS NOT NULL) AS valid_rows,
        count(*) FILTER (WHERE ordinal IS NOT NULL) AS key_rows,
        coalesce(sum(unlinked_weight), 0) AS all_unlinked,
        coalesce(sum(unlinked_weight) FILTER (WHERE ordinal IS NOT NULL), 0) AS key_unlinked,
        coalesce(sum(linked_weight), 0) AS all_linked,
        coalesce(sum(linked_weight) FILTER (WHERE ordinal IS NOT NULL), 0) AS key_linked
    FROM keyed
),
level_rows AS (
    SELECT ordinal, label, count(*) AS n,
           coalesce(sum(unlinked_weight), 0) AS unlinked, coalesce(sum(linked_weight), 0) AS linked
    FROM keyed WHERE ordinal IS NOT NULL GROUP BY ordinal, label
)
SELECT CAST(l.ordinal AS INTEGER) AS ordinal, l.label, CAST(l.n AS BIGINT) AS unweighted_count,
       l.n / nullif(t.key_rows, 0) AS unweighted_percent,
       l.unlinked AS unlinked_weight_count, l.unlinked / nullif(t.key_unlinked, 0) AS unlinked_weight_percent,
       l.linked AS linked_weight_count, l.linked / nullif(t.key_linked, 0) AS linked_weight_percent
FROM level_rows l JOIN totals t ON TRUE
UNION ALL
SELECT 6, 'Total valid', CAST(valid_rows AS BIGINT), valid_rows / nullif(all_rows, 0),
       key_unlinked, key_unlinked / nullif(all_unlinked, 0), key_linked, key_linked / nullif(all_linked, 0)
FROM totals
UNION ALL
SELECT 7, 'Total', CAST(all_rows AS BIGINT), NULL, all_unlinked, NULL, all_linked, NULL
FROM totals
ORDER BY ordinal
)
UNION ALL
SELECT 'access' AS report, * FROM (
WITH modes AS (
    SELECT CASE WHEN ORIGIN_TRANSPORT IN ('Walk', 'Wheelchair', 'Bike (personal)', 'E-Bike (personal)', 'E-Bike (shared)', 'Skateboard', 'E-scooter (personal)', 'E-scooter (shared)', 'Uber, Lyft, etc. (private)', 'Uber, Lyft, etc. (pool or shared)', 'Taxi', 'Was dropped off by someone', 'Drove alone and parked', 'Drove or rode with others and parked', 'Electric vehicle shuttle', 'Other shuttle', 'Other') THEN ORIGIN_TRANSPORT END AS access_mode,
           CASE WHEN DESTIN_TRANSPORT IN ('Walk', 'Wheelchair', 'Bike (personal)', 'E-Bike (personal)', 'E-Bike (shared)', 'Skateboard', 'E-scooter (personal)', 'E-scooter (shared)', 'Uber, Lyft, etc. (private)', 'Uber, Lyft, etc. (pool or shared)', 'Taxi', 'Be picked up by someone', 'Get in a parked vehicle & drive alone', 'Get in a parked vehicle & drive/ride w/others', 'Electric vehicle shuttle', 'Other shuttle', 'Other', 'Refused/No Answer') THEN DESTIN_TRANSPORT END AS egress_mode,
           CASE WHEN isnan(CAST(CASE WHEN UNLINKED_WGHT_FCTR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNLINKED_WGHT_FCTR END AS DOUBLE)) THEN NULL ELSE CAST(CASE WHEN UNLINKED_WGHT_FCTR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNLINKED_WGHT_FCTR END AS DOUBLE) END AS u, CASE WHEN isnan(CAST(CASE WHEN LINKED_WGHT_FCTR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE LINKED_WGHT_FCTR END AS DOUBLE)) THEN NULL ELSE CAST(CASE WHEN LINKED_WGHT_FCTR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE LINKED_WGHT_FCTR END AS DOUBLE) END AS l
    FROM responses_2023
),
classed AS (
    SELECT access_mode, egress_mode, CASE
                WHEN access_mode IN ('Walk', 'Wheelchair', 'Skateboard') THEN 'Walk to transit'
                WHEN access_mode = 'Bike (personal)' THEN 'Bike to transit'
                WHEN access_mode IN ('E-Bike (personal)', 'E-Bike (shared)', 'E-scooter (personal)', 'E-scooter (shared)') THEN 'Micromobility to transit'
                WHEN access_mode IN ('Uber, Lyft, etc. (private)', 'Uber, Lyft, etc. (pool or shared)', 'Taxi', 'Electric vehicle shuttle', 'Other shuttle') THEN 'TNC to transit'
                WHEN access_mode = 'Was dropped off by someone' THEN 'KNR to transit'
                WHEN access_mode IN ('Drove alone and parked', 'Drove or rode with others and parked') THEN 'PNR to transit' END AS access_mode_abm, u, l FROM modes
),
levels AS (SELECT * FROM (VALUES ('Walk', 1), ('Wheelchair', 2), ('Bike (personal)', 3), ('E-Bike (personal)', 4), ('E-Bike (shared)', 5), ('Skateboard', 6), ('E-scooter (personal)', 7), ('E-scooter (shared)', 8), ('Uber, Lyft, etc. (private)', 9), ('Uber, Lyft, etc. (pool or shared)', 10), ('Taxi', 11), ('Was dropped off by someone', 12), ('Drove alone and parked', 13), ('Drove or rode with others and parked', 14), ('Electric vehicle shuttle', 15), ('Other shuttle', 16), ('Other', 17)) AS v(label, ordinal)),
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
    SELECT CASE WHEN ORIGIN_TRANSPORT IN ('Walk', 'Wheelchair', 'Bike (personal)', 'E-Bike (personal)', 'E-Bike (shared)', 'Skateboard', 'E-scooter (personal)', 'E-scooter (shared)', 'Uber, Lyft, etc. (private)', 'Uber, Lyft, etc. (pool or shared)', 'Taxi', 'Was dropped off by someone', 'Drove alone and parked', 'Drove or rode with others and parked', 'Electric vehicle shuttle', 'Other shuttle', 'Other') THEN ORIGIN_TRANSPORT END AS access_mode,
           CASE WHEN DESTIN_TRANSPORT IN ('Walk', 'Wheelchair', 'Bike (personal)', 'E-Bike (personal)', 'E-Bike (shared)', 'Skateboard', 'E-scooter (personal)', 'E-scooter (shared)', 'Uber, Lyft, etc. (private)', 'Uber, Lyft, etc. (pool or shared)', 'Taxi', 'Be picked up by someone', 'Get in a parked vehicle & drive alone', 'Get in a parked vehicle & drive/ride w/others', 'Electric vehicle shuttle', 'Other shuttle', 'Other', 'Refused/No Answer') THEN DESTIN_TRANSPORT END AS egress_mode,
           CASE WHEN isnan(CAST(CASE WHEN UNLINKED_WGHT_FCTR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNLINKED_WGHT_FCTR END AS DOUBLE)) THEN NULL ELSE CAST(CASE WHEN UNLINKED_WGHT_FCTR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNLINKED_WGHT_FCTR END AS DOUBLE) END AS u, CASE WHEN isnan(CAST(CASE WHEN LINKED_WGHT_FCTR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE LINKED_WGHT_FCTR END AS DOUBLE)) THEN NULL ELSE CAST(CASE WHEN LINKED_WGHT_FCTR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE LINKED_WGHT_FCTR END AS DOUBLE) END AS l
    FROM responses_2023
),
classed AS (
    SELECT access_mode, egress_mode, CASE
                WHEN access_mode IN ('Walk', 'Wheelchair', 'Skateboard') THEN 'Walk to transit'
                WHEN access_mode = 'Bike (personal)' THEN 'Bike to transit'
                WHEN access_mode IN ('E-Bike (personal)', 'E-Bike (shared)', 'E-scooter (personal)', 'E-scooter (shared)') THEN 'Micromobility to transit'
                WHEN access_mode IN ('Uber, Lyft, etc. (private)', 'Uber, Lyft, etc. (pool or shared)', 'Taxi', 'Electric vehicle shuttle', 'Other shuttle') THEN 'TNC to transit'
                WHEN access_mode = 'Was dropped off by someone' THEN 'KNR to transit'
                WHEN access_mode IN ('Drove alone and parked', 'Drove or rode with others and parked') THEN 'PNR to transit' END AS access_mode_abm, u, l FROM modes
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
FROM level_rows lr JOIN totals t ON TRUE WHERE lr.c > 0
UNION ALL
SELECT CAST(n_levels + 1 AS INTEGER), 'Total valid', CAST(valid_rows AS BIGINT), valid_rows / nullif(all_rows, 0),
       CAST(key_u AS DOUBLE), key_u / nullif(all_u, 0), CAST(key_l AS DOUBLE), key_l / nullif(all_l, 0)
FROM totals
UNION ALL
SELECT CAST(n_levels + 2 AS INTEGER), 'Total', CAST(all_rows AS BIGINT), NULL, CAST(all_u AS DOUBLE), NULL, CAST(all_l AS DOUBLE), NULL
FROM totals
)
