-- Route → transit mode from the network export, distinct pairs, plus the
-- seven supplement routes appended without merging.  DuckDB.
SELECT * FROM (
    SELECT DISTINCT
        CAST(left(Route_Name, length(Route_Name) - 3) AS BIGINT) AS route,
        CASE Mode WHEN 4 THEN 'Commuter Rail' WHEN 5 THEN 'LRT' WHEN 6 THEN 'Rapid' WHEN 7 THEN 'Rapid'
                  WHEN 8 THEN 'Express' WHEN 9 THEN 'Express' WHEN 10 THEN 'Local' END AS mode
    FROM route_network
)
UNION ALL
SELECT * FROM (VALUES (651, 'Local'), (652, 'Local'), (280, 'Express'), (888, 'Local'),
                      (891, 'Local'), (892, 'Local'), (950, 'Express')) AS s(route, mode)
