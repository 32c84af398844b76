-- Riders of each 2023 transit mode by age, access class and decoded answers.  Every
-- response gets a number in place of its ID, which repeats, so that its topics
-- can be put side by side.  DuckDB.
WITH responses_2023 AS MATERIALIZED (
    SELECT * REPLACE (CAST(row_number() OVER () AS VARCHAR) AS ID) FROM main.responses_2023
),
riders AS (
    SELECT *
    FROM ({{script_route}}) JOIN ({{age_2023}}) USING (ID) JOIN ({{access_egress_2023}}) USING (ID)
    JOIN ({{weights_2023}}) USING (ID) JOIN ({{income}}) USING (ID) JOIN ({{employment}}) USING (ID) JOIN ({{student}}) USING (ID)
),
answers AS (
    SELECT 'age_category' AS topic, age_category AS label, mode, unlinked_weight AS u, linked_weight AS l FROM riders
    UNION ALL SELECT 'access_mode_abm', access_mode_abm, mode, unlinked_weight, linked_weight FROM riders
    UNION ALL SELECT 'hh_income', hh_income, mode, unlinked_weight, linked_weight FROM riders
    UNION ALL SELECT 'employment_status', employment_status, mode, unlinked_weight, linked_weight FROM riders
    UNION ALL SELECT 'hh_employed', hh_employed, mode, unlinked_weight, linked_weight FROM riders
    UNION ALL SELECT 'student_status', student_status, mode, unlinked_weight, linked_weight FROM riders
),
levels AS (
    SELECT 'age_category' AS topic, unnest(['Under 5', '5-15', '16-17', '18-24', '25-34', '35-44', '45-54', '55-64', '65-74', '75-84', '85 or Older']) AS label,
           unnest(range(1, 12)) AS ordinal
    UNION ALL
    SELECT 'access_mode_abm', unnest(['Walk to transit', 'Bike to transit', 'Micromobility to transit', 'PNR to transit', 'KNR to transit', 'TNC to transit']),
           unnest(range(1, 7))
    UNION ALL
    SELECT CASE variable WHEN 'INCOME' THEN 'hh_income' WHEN 'EMPLOYMENT_STATUS' THEN 'employment_status'
                         WHEN 'EMPLOYED_IN_HH' THEN 'hh_employed' WHEN 'STUDENT_STATUS' THEN 'student_status' END, label, ordinal
    FROM ({{codebook}})
),
counted AS (
    SELECT topic, mode AS transit_mode, label, count(*) AS n, coalesce(sum(u), 0) AS u, coalesce(sum(l), 0) AS l
    FROM answers WHERE label IS NOT NULL AND mode IS NOT NULL
    GROUP BY ALL
)
SELECT topic, transit_mode, CAST(ordinal AS INTEGER) AS ordinal, label,
       n AS unweighted_count, n / sum(n) OVER within_mode AS unweighted_percent,
       u AS unlinked_weight_count, u / nullif(sum(u) OVER within_mode, 0) AS unlinked_weight_percent,
       l AS linked_weight_count, l / nullif(sum(l) OVER within_mode, 0) AS linked_weight_percent
FROM counted JOIN levels USING (topic, label)
WINDOW within_mode AS (PARTITION BY topic, transit_mode)
