-- Weighted access mode shares of the 2023 wave.
-- Level rows, then Total valid and Total.  Written for DuckDB.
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
