-- Each change in linked share between the waves with its standard error and 95 %
-- interval; the variance is summed over the responses themselves.  DuckDB.
WITH changes AS (
    SELECT 'age' AS report, ordinal, label, linked_change FROM ({{compare_age_waves}})
    UNION ALL
    SELECT 'transit_mode', ordinal, label, linked_change FROM ({{compare_transit_mode_waves}})
    UNION ALL
    SELECT 'access_abm', ordinal, label, linked_change FROM ({{compare_access_abm_waves}})
),
saved AS (
    SELECT 2015 AS wave, * FROM ({{wave_2015_save}})
    UNION ALL
    SELECT 2023 AS wave, * FROM ({{wave_2023_save}})
),
answers AS (
    SELECT wave, 'age' AS report, age_category AS answer, linked_weight AS w FROM saved
    UNION ALL
    SELECT wave, 'transit_mode', transit_mode, linked_weight FROM saved
    UNION ALL
    SELECT wave, 'access_abm', access_mode_abm, linked_weight FROM saved
),
chosen AS (
    SELECT c.report, c.label, a.wave, a.w, CASE WHEN a.answer = c.label THEN 1 ELSE 0 END AS y
    FROM changes c JOIN answers a ON a.report = c.report AND a.answer IS NOT NULL AND a.w IS NOT NULL
),
shares AS (SELECT report, label, wave, sum(w * y) / sum(w) AS p, sum(w) AS total FROM chosen GROUP BY ALL),
variances AS (
    SELECT c.report, c.label, sum(c.w * c.w * (c.y - s.p) * (c.y - s.p) / (s.total * s.total)) AS variance
    FROM chosen c JOIN shares s ON c.report = s.report AND c.label = s.label AND c.wave = s.wave
    GROUP BY ALL
)
SELECT report, ordinal, label, linked_change, sqrt(variance) AS standard_error,
       linked_change - 1.96 * sqrt(variance) AS low, linked_change + 1.96 * sqrt(variance) AS high
FROM changes LEFT JOIN variances USING (report, label)
