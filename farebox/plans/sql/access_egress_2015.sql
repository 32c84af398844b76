-- 2015 access and egress as declared levels, and the travel-model access class.  DuckDB.
WITH t AS (
    SELECT
        CASE WHEN ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ID END AS ID,
        CASE WHEN ACCESS_MODE IN ('Walked', 'Bike', 'Was dropped off by someone', 'Drove alone and parked', 'Drove or rode with others and parked', 'Wheelchair', 'Skateboard', 'Carshare (i.e. car2go, Zipcar, etc.)', 'Taxi, Uber, Lyft, etc.', 'Free Shuttle', 'Other') THEN ACCESS_MODE END AS access_mode,
        CASE WHEN EGRESS_MODE IN ('Walk', 'Bike', 'Be picked up by someone', 'Get in a parked vehicle and drive alone', 'Get in a parked vehicle and drive/ride with others', 'Wheelchair', 'Skateboard', 'Carshare (i.e. car2go, Zipcar, etc.)', 'Taxi, Uber, Lyft, etc.', 'Free Shuttle', 'Other') THEN EGRESS_MODE END AS egress_mode
    FROM responses_2015
)
SELECT ID, access_mode, egress_mode,
    CASE access_mode
        WHEN 'Walked' THEN 'Walk to transit' WHEN 'Wheelchair' THEN 'Walk to transit' WHEN 'Skateboard' THEN 'Walk to transit'
        WHEN 'Bike' THEN 'Bike to transit'
        WHEN 'Was dropped off by someone' THEN 'KNR to transit'
        WHEN 'Drove alone and parked' THEN 'PNR to transit' WHEN 'Drove or rode with others and parked' THEN 'PNR to transit'
        WHEN 'Carshare (i.e. car2go, Zipcar, etc.)' THEN 'TNC to transit' WHEN 'Taxi, Uber, Lyft, etc.' THEN 'TNC to transit'
        WHEN 'Free Shuttle' THEN 'TNC to transit' END AS access_mode_abm
FROM t
