-- Non-null access and egress answers that match no declared level.  DuckDB.
WITH a AS (
    SELECT 2015 AS wave, 'ACCESS_MODE' AS "column", CASE WHEN ACCESS_MODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ACCESS_MODE END AS answer FROM responses_2015
    UNION ALL
    SELECT 2015, 'EGRESS_MODE', CASE WHEN EGRESS_MODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE EGRESS_MODE END FROM responses_2015
    UNION ALL
    SELECT 2023, 'ORIGIN_TRANSPORT', CASE WHEN ORIGIN_TRANSPORT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ORIGIN_TRANSPORT END FROM responses_2023
    UNION ALL
    SELECT 2023, 'DESTIN_TRANSPORT', CASE WHEN DESTIN_TRANSPORT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DESTIN_TRANSPORT END FROM responses_2023
)
SELECT CAST(wave AS INTEGER) AS wave, "column", answer, count(*) AS responses
FROM a
WHERE answer IS NOT NULL AND NOT (
    (wave = 2015 AND "column" = 'ACCESS_MODE' AND answer IN ('Walked', 'Bike', 'Was dropped off by someone', 'Drove alone and parked', 'Drove or rode with others and parked', 'Wheelchair', 'Skateboard', 'Carshare (i.e. car2go, Zipcar, etc.)', 'Taxi, Uber, Lyft, etc.', 'Free Shuttle', 'Other')) OR
    (wave = 2015 AND "column" = 'EGRESS_MODE' AND answer IN ('Walk', 'Bike', 'Be picked up by someone', 'Get in a parked vehicle and drive alone', 'Get in a parked vehicle and drive/ride with others', 'Wheelchair', 'Skateboard', 'Carshare (i.e. car2go, Zipcar, etc.)', 'Taxi, Uber, Lyft, etc.', 'Free Shuttle', 'Other')) OR
    (wave = 2023 AND "column" = 'ORIGIN_TRANSPORT' AND answer IN ('Walk', 'Wheelchair', 'Bike (personal)', 'E-Bike (personal)', 'E-Bike (shared)', 'Skateboard', 'E-scooter (personal)', 'E-scooter (shared)', 'Uber, Lyft, etc. (private)', 'Uber, Lyft, etc. (pool or shared)', 'Taxi', 'Was dropped off by someone', 'Drove alone and parked', 'Drove or rode with others and parked', 'Electric vehicle shuttle', 'Other shuttle', 'Other')) OR
    (wave = 2023 AND "column" = 'DESTIN_TRANSPORT' AND answer IN ('Walk', 'Wheelchair', 'Bike (personal)', 'E-Bike (personal)', 'E-Bike (shared)', 'Skateboard', 'E-scooter (personal)', 'E-scooter (shared)', 'Uber, Lyft, etc. (private)', 'Uber, Lyft, etc. (pool or shared)', 'Taxi', 'Be picked up by someone', 'Get in a parked vehicle & drive alone', 'Get in a parked vehicle & drive/ride w/others', 'Electric vehicle shuttle', 'Other shuttle', 'Other', 'Refused/No Answer')))
GROUP BY wave, "column", answer
