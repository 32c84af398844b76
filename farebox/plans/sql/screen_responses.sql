-- Responses of both waves to set aside before saving, with all reasons.  DuckDB.
WITH r15 AS (SELECT * FROM ({{load_responses_2015}})),
r23 AS (SELECT * FROM ({{load_responses_2023}})),
readings AS (
    SELECT 2015 AS wave, ID, CAST(r15 AS VARCHAR) AS whole, substr(ROUTE_SURVEYED_CODE, 2, 3) AS route, FALSE AS bad_date,
           YEAR_OF_BIRTH AS born, UNLINKED_WEIGHT_FACTOR AS u, FACTOR_TO_EXPAND_TO_LINKED_TRIPS AS l
    FROM r15
    UNION ALL
    SELECT 2023, ID, CAST(r23 AS VARCHAR),
           split_part(replace(replace(replace(ROUTE_DIRECTION_CODE, 'Blue', '510'), 'Orange', '520'), 'Green', '530'), '_', 3),
           DATE_COMPLETED IS NOT NULL AND coalesce(try_strptime(DATE_COMPLETED, '%Y-%m-%d %H:%M:%S'), try_strptime(DATE_COMPLETED, '%Y-%m-%d')) IS NULL,
           YEAR_BORN, UNLINKED_WGHT_FCTR, LINKED_WGHT_FCTR
    FROM r23
),
checked AS (
    SELECT wave, ID, list_filter([
        CASE WHEN ID IS NULL THEN 'missing ID' END,
        CASE WHEN route IS NULL OR NOT regexp_full_match(trim(route), '[+-]?[0-9]+') THEN 'route' END,
        CASE WHEN bad_date THEN 'date' END,
        CASE WHEN NOT regexp_full_match(trim(born), '[+-]?[0-9]+') THEN 'birth year' END,
        CASE WHEN (u IS NOT NULL AND try_cast(u AS DOUBLE) IS NULL) OR (l IS NOT NULL AND try_cast(l AS DOUBLE) IS NULL) THEN 'weight' END,
        CASE WHEN ID IS NOT NULL AND min(whole) OVER (PARTITION BY wave, ID) <> max(whole) OVER (PARTITION BY wave, ID) THEN 'shared ID' END,
        CASE WHEN row_number() OVER (PARTITION BY wave, whole) > 1 THEN 'copy' END
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM readings
)
SELECT wave, ID, reasons FROM checked WHERE len(reasons) > 0
