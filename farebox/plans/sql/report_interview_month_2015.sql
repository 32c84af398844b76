-- Weighted interview month shares of the 2015 wave, months ascending.
-- Level rows, then Total valid and Total.  Written for DuckDB.
WITH months AS (
    SELECT strftime(coalesce(try_strptime(CASE WHEN DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DATE END, '%Y-%m-%d %H:%M:%S'), try_strptime(CASE WHEN DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DATE END, '%Y-%m-%d'), CASE WHEN regexp_matches(CASE WHEN DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DATE END, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(CASE WHEN DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DATE END, '%m/%d/%Y') END), '%Y-%m') AS interview_month, CASE WHEN isnan(CAST(CASE WHEN UNLINKED_WEIGHT_FACTOR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNLINKED_WEIGHT_FACTOR END AS DOUBLE)) THEN NULL ELSE CAST(CASE WHEN UNLINKED_WEIGHT_FACTOR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNLINKED_WEIGHT_FACTOR END AS DOUBLE) END AS u, CASE WHEN isnan(CAST(CASE WHEN FACTOR_TO_EXPAND_TO_LINKED_TRIPS IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE FACTOR_TO_EXPAND_TO_LINKED_TRIPS END AS DOUBLE)) THEN NULL ELSE CAST(CASE WHEN FACTOR_TO_EXPAND_TO_LINKED_TRIPS IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE FACTOR_TO_EXPAND_TO_LINKED_TRIPS END AS DOUBLE) END AS l
    FROM responses_2015
),
levels AS (SELECT interview_month AS label, CAST(row_number() OVER (ORDER BY interview_month) AS INTEGER) AS ordinal FROM (SELECT DISTINCT interview_month FROM months WHERE interview_month IS NOT NULL)),
keyed AS (
    SELECT lv.ordinal, lv.label, (t.interview_month IS NOT NULL AND t.u IS NOT NULL AND t.l IS NOT NULL) AS complete, t.u, t.l
    FROM months t LEFT JOIN levels lv ON CAST(t.interview_month AS VARCHAR) = lv.label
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
