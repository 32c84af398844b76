-- Weighted shares of the script's life stage bins, 2023.
-- Level rows, then Total valid and Total.  Written for DuckDB.
WITH aged AS (
    SELECT CAST(year(coalesce(try_strptime(CASE WHEN DATE_COMPLETED IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DATE_COMPLETED END, '%Y-%m-%d %H:%M:%S'), try_strptime(CASE WHEN DATE_COMPLETED IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DATE_COMPLETED END, '%Y-%m-%d'))) AS BIGINT)
             - CAST(CAST(CASE WHEN YEAR_BORN IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE YEAR_BORN END AS DOUBLE) AS BIGINT) AS age,
           CASE WHEN isnan(CAST(CASE WHEN UNLINKED_WGHT_FCTR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNLINKED_WGHT_FCTR END AS DOUBLE)) THEN NULL ELSE CAST(CASE WHEN UNLINKED_WGHT_FCTR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNLINKED_WGHT_FCTR END AS DOUBLE) END AS u, CASE WHEN isnan(CAST(CASE WHEN LINKED_WGHT_FCTR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE LINKED_WGHT_FCTR END AS DOUBLE)) THEN NULL ELSE CAST(CASE WHEN LINKED_WGHT_FCTR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE LINKED_WGHT_FCTR END AS DOUBLE) END AS l
    FROM responses_2023
),
binned AS (
    SELECT age, u, l,
        CASE WHEN age > 0 AND age <= 4 THEN 'Under 5' WHEN age > 4 AND age <= 15 THEN '5-15'
             WHEN age > 15 AND age <= 17 THEN '16-17' WHEN age > 17 AND age <= 18 THEN '17-18'
             WHEN age > 18 AND age <= 34 THEN '25-34' WHEN age > 34 AND age <= 44 THEN '35-44'
             WHEN age > 44 AND age <= 54 THEN '45-54' WHEN age > 54 AND age <= 64 THEN '55-64'
             WHEN age > 64 AND age <= 74 THEN '65-74' WHEN age > 74 AND age <= 84 THEN '75-84'
             WHEN age > 84 THEN '85 or Older' END AS hhts_age,
        CASE WHEN age > 0 AND age <= 18 THEN 'Youth' WHEN age > 18 AND age <= 64 THEN 'Adult'
             WHEN age > 64 THEN 'Senior' END AS yas
    FROM aged
),
levels AS (SELECT * FROM (VALUES ('Youth', 1), ('Adult', 2), ('Senior', 3)) AS v(label, ordinal)),
keyed AS (
    SELECT lv.ordinal, lv.label, (t.age IS NOT NULL AND t.hhts_age IS NOT NULL AND t.yas IS NOT NULL AND t.u IS NOT NULL AND t.l IS NOT NULL) AS complete, t.u, t.l
    FROM binned t LEFT JOIN levels lv ON CAST(t.yas AS VARCHAR) = lv.label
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
