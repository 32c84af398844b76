-- Chart data of report_transit_mode_2023: the three share series of each level row.  DuckDB.
WITH report AS (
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
)
SELECT ordinal, label, series, share FROM (
    SELECT ordinal, label, 'Unweighted' AS series, unweighted_percent AS share FROM report
    UNION ALL SELECT ordinal, label, 'Weighted (Unlinked)', unlinked_weight_percent FROM report
    UNION ALL SELECT ordinal, label, 'Weighted (Linked)', linked_weight_percent FROM report
) WHERE label NOT IN ('Total valid', 'Total')
