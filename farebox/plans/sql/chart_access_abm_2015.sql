-- Chart data of report_access_abm_2015: the three share series of each level row.  DuckDB.
WITH report AS (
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
SELECT ordinal, label, series, share FROM (
    SELECT ordinal, label, 'Unweighted' AS series, unweighted_percent AS share FROM report
    UNION ALL SELECT ordinal, label, 'Weighted (Unlinked)', unlinked_weight_percent FROM report
    UNION ALL SELECT ordinal, label, 'Weighted (Linked)', linked_weight_percent FROM report
) WHERE label NOT IN ('Total valid', 'Total')
