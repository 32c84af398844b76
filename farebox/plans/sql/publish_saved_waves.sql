-- The report pages of both waves, as published together.  DuckDB.
SELECT 2015 AS wave, * FROM ({{report_pack_2015}})
UNION ALL
SELECT 2023 AS wave, * FROM ({{report_pack_2023}})
