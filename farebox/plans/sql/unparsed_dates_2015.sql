-- 2015 date texts that no accepted form reads, with responses and unlinked weight.  DuckDB.
WITH d AS (
    SELECT CASE WHEN DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DATE END AS date_text,
           CAST(CASE WHEN UNLINKED_WEIGHT_FACTOR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNLINKED_WEIGHT_FACTOR END AS DOUBLE) AS w
    FROM responses_2015
)
SELECT date_text, count(*) AS responses, coalesce(sum(CASE WHEN isnan(w) THEN NULL ELSE w END), 0) AS unlinked_weight
FROM d
WHERE date_text IS NOT NULL
  AND try_strptime(date_text, '%Y-%m-%d %H:%M:%S') IS NULL
  AND try_strptime(date_text, '%Y-%m-%d') IS NULL
  AND NOT (regexp_matches(date_text, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') AND try_strptime(date_text, '%m/%d/%Y') IS NOT NULL)
GROUP BY date_text
