-- Transit mode shares of both waves side by side with the linked change.  DuckDB.
WITH report_2015 AS (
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
),
report_2023 AS (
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
),
levels_2015 AS (SELECT * FROM report_2015 WHERE label NOT IN ('Total valid', 'Total')),
levels_2023 AS (SELECT * FROM report_2023 WHERE label NOT IN ('Total valid', 'Total')),
declared AS (SELECT * FROM (VALUES ('Local', 1), ('Rapid', 2), ('Express', 3), ('LRT', 4), ('Commuter Rail', 5)) AS v(label, ordinal)),
side AS (
    SELECT CAST(d.ordinal AS INTEGER) AS ordinal, d.label,
           CASE WHEN r2015.label IS NOT NULL THEN r2015.unweighted_percent
                 WHEN (SELECT coalesce(sum(unweighted_count), 0) FROM levels_2015) <> 0 THEN 0.0 END AS share_2015,
           CASE WHEN r2023.label IS NOT NULL THEN r2023.unweighted_percent
                 WHEN (SELECT coalesce(sum(unweighted_count), 0) FROM levels_2023) <> 0 THEN 0.0 END AS share_2023,
           CASE WHEN r2015.label IS NOT NULL THEN r2015.unlinked_weight_percent
                 WHEN (SELECT coalesce(sum(unlinked_weight_count), 0) FROM levels_2015) <> 0 THEN 0.0 END AS unlinked_share_2015,
           CASE WHEN r2023.label IS NOT NULL THEN r2023.unlinked_weight_percent
                 WHEN (SELECT coalesce(sum(unlinked_weight_count), 0) FROM levels_2023) <> 0 THEN 0.0 END AS unlinked_share_2023,
           CASE WHEN r2015.label IS NOT NULL THEN r2015.linked_weight_percent
                 WHEN (SELECT coalesce(sum(linked_weight_count), 0) FROM levels_2015) <> 0 THEN 0.0 END AS linked_share_2015,
           CASE WHEN r2023.label IS NOT NULL THEN r2023.linked_weight_percent
                 WHEN (SELECT coalesce(sum(linked_weight_count), 0) FROM levels_2023) <> 0 THEN 0.0 END AS linked_share_2023
    FROM declared d
    LEFT JOIN levels_2015 r2015 ON r2015.label = d.label
    LEFT JOIN levels_2023 r2023 ON r2023.label = d.label
)
SELECT *, linked_share_2023 - linked_share_2015 AS linked_change FROM side
