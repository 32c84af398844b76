-- Both expansion weights of each 2015 response; NaN becomes null.  DuckDB.
WITH t AS (
    SELECT
        CASE WHEN ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ID END AS ID,
        CAST(CASE WHEN UNLINKED_WEIGHT_FACTOR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE UNLINKED_WEIGHT_FACTOR END AS DOUBLE) AS u,
        CAST(CASE WHEN FACTOR_TO_EXPAND_TO_LINKED_TRIPS IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE FACTOR_TO_EXPAND_TO_LINKED_TRIPS END AS DOUBLE) AS l
    FROM responses_2015
)
SELECT ID, CASE WHEN isnan(u) THEN NULL ELSE u END AS unlinked_weight,
           CASE WHEN isnan(l) THEN NULL ELSE l END AS linked_weight
FROM t
