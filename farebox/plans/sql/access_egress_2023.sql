-- 2023 access and egress as declared levels, and the travel-model access class.  DuckDB.
WITH t AS (
    SELECT
        CASE WHEN ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ID END AS ID,
        CASE WHEN ORIGIN_TRANSPORT IN ('Walk', 'Wheelchair', 'Bike (personal)', 'E-Bike (personal)', 'E-Bike (shared)', 'Skateboard', 'E-scooter (personal)', 'E-scooter (shared)', 'Uber, Lyft, etc. (private)', 'Uber, Lyft, etc. (pool or shared)', 'Taxi', 'Was dropped off by someone', 'Drove alone and parked', 'Drove or rode with others and parked', 'Electric vehicle shuttle', 'Other shuttle', 'Other') THEN ORIGIN_TRANSPORT END AS access_mode,
        CASE WHEN DESTIN_TRANSPORT IN ('Walk', 'Wheelchair', 'Bike (personal)', 'E-Bike (personal)', 'E-Bike (shared)', 'Skateboard', 'E-scooter (personal)', 'E-scooter (shared)', 'Uber, Lyft, etc. (private)', 'Uber, Lyft, etc. (pool or shared)', 'Taxi', 'Be picked up by someone', 'Get in a parked vehicle & drive alone', 'Get in a parked vehicle & drive/ride w/others', 'Electric vehicle shuttle', 'Other shuttle', 'Other', 'Refused/No Answer') THEN DESTIN_TRANSPORT END AS egress_mode
    FROM responses_2023
)
SELECT ID, access_mode, egress_mode,
    CASE
        WHEN access_mode IN ('Walk', 'Wheelchair', 'Skateboard') THEN 'Walk to transit'
        WHEN access_mode = 'Bike (personal)' THEN 'Bike to transit'
        WHEN access_mode IN ('E-Bike (personal)', 'E-Bike (shared)', 'E-scooter (personal)', 'E-scooter (shared)') THEN 'Micromobility to transit'
        WHEN access_mode IN ('Uber, Lyft, etc. (private)', 'Uber, Lyft, etc. (pool or shared)', 'Taxi', 'Electric vehicle shuttle', 'Other shuttle') THEN 'TNC to transit'
        WHEN access_mode = 'Was dropped off by someone' THEN 'KNR to transit'
        WHEN access_mode IN ('Drove alone and parked', 'Drove or rode with others and parked') THEN 'PNR to transit'
    END AS access_mode_abm
FROM t
