-- 2023 responses with as many leading traits as ten different IDs share, tried from
-- all seven down to one, each time among the rows still without any.  Every response
-- gets a number in place of its ID, which repeats, so that its topics can be put
-- side by side; its own ID is counted.  DuckDB.
WITH numbered AS MATERIALIZED (SELECT *, CAST(row_number() OVER () AS VARCHAR) AS number FROM main.responses_2023),
responses_2023 AS MATERIALIZED (SELECT * EXCLUDE (number) REPLACE (number AS ID) FROM numbered),
people AS (
    SELECT number, CASE WHEN ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ID END AS person
    FROM numbered
),
shown_0 AS (
    SELECT person, mode AS transit_mode, age_category, access_mode_abm, student_status, employment_status, hh_income, hh_employed,
           unlinked_weight, linked_weight, 0 AS shown
    FROM ({{script_route}}) JOIN ({{age_2023}}) USING (ID) JOIN ({{access_egress_2023}}) USING (ID)
    JOIN ({{weights_2023}}) USING (ID) JOIN ({{income}}) USING (ID) JOIN ({{employment}}) USING (ID) JOIN ({{student}}) USING (ID)
    JOIN people ON number = ID
),
shown_1 AS (
    SELECT * REPLACE (CASE WHEN shown = 0 AND count(DISTINCT person) OVER (PARTITION BY shown, transit_mode, age_category, access_mode_abm, student_status, employment_status, hh_income, hh_employed) >= 10 THEN 7 ELSE shown END AS shown)
    FROM shown_0
),
shown_2 AS (
    SELECT * REPLACE (CASE WHEN shown = 0 AND count(DISTINCT person) OVER (PARTITION BY shown, transit_mode, age_category, access_mode_abm, student_status, employment_status, hh_income) >= 10 THEN 6 ELSE shown END AS shown)
    FROM shown_1
),
shown_3 AS (
    SELECT * REPLACE (CASE WHEN shown = 0 AND count(DISTINCT person) OVER (PARTITION BY shown, transit_mode, age_category, access_mode_abm, student_status, employment_status) >= 10 THEN 5 ELSE shown END AS shown)
    FROM shown_2
),
shown_4 AS (
    SELECT * REPLACE (CASE WHEN shown = 0 AND count(DISTINCT person) OVER (PARTITION BY shown, transit_mode, age_category, access_mode_abm, student_status) >= 10 THEN 4 ELSE shown END AS shown)
    FROM shown_3
),
shown_5 AS (
    SELECT * REPLACE (CASE WHEN shown = 0 AND count(DISTINCT person) OVER (PARTITION BY shown, transit_mode, age_category, access_mode_abm) >= 10 THEN 3 ELSE shown END AS shown)
    FROM shown_4
),
shown_6 AS (
    SELECT * REPLACE (CASE WHEN shown = 0 AND count(DISTINCT person) OVER (PARTITION BY shown, transit_mode, age_category) >= 10 THEN 2 ELSE shown END AS shown)
    FROM shown_5
),
shown_7 AS (
    SELECT * REPLACE (CASE WHEN shown = 0 AND count(DISTINCT person) OVER (PARTITION BY shown, transit_mode) >= 10 THEN 1 ELSE shown END AS shown)
    FROM shown_6
)
SELECT CASE WHEN shown >= 1 THEN transit_mode END AS transit_mode,
       CASE WHEN shown >= 2 THEN age_category END AS age_category,
       CASE WHEN shown >= 3 THEN access_mode_abm END AS access_mode_abm,
       CASE WHEN shown >= 4 THEN student_status END AS student_status,
       CASE WHEN shown >= 5 THEN employment_status END AS employment_status,
       CASE WHEN shown >= 6 THEN hh_income END AS hh_income,
       CASE WHEN shown >= 7 THEN hh_employed END AS hh_employed,
       unlinked_weight, linked_weight
FROM shown_7
