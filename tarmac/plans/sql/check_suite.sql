-- The eight declared assertions: NULL counts, and distinct non-NULL values found in more than one row.
WITH src AS (
    SELECT flight_id, status, scheduled_departure FROM flights
), dup AS (
    SELECT count(*) AS n FROM (SELECT flight_id FROM src WHERE flight_id IS NOT NULL GROUP BY flight_id HAVING count(*) > 1)
), mart AS (
    SELECT DISTINCT CAST(scheduled_departure AT TIME ZONE 'UTC' AS DATE) AS flight_date, status FROM src
), r AS (
    SELECT 1 AS k, 'flights' AS relation, 'flight_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM src WHERE flight_id IS NULL) AS failures
    UNION ALL SELECT 2, 'flights', 'flight_id', 'unique', (SELECT n FROM dup)
    UNION ALL SELECT 3, 'stg_flights', 'flight_id', 'not_null', (SELECT count(*) FROM src WHERE flight_id IS NULL)
    UNION ALL SELECT 4, 'stg_flights', 'flight_id', 'unique', (SELECT n FROM dup)
    UNION ALL SELECT 5, 'stg_flights', 'flight_date', 'not_null', (SELECT count(*) FROM src WHERE scheduled_departure IS NULL)
    UNION ALL SELECT 6, 'stg_flights', 'status', 'not_null', (SELECT count(*) FROM src WHERE status IS NULL)
    UNION ALL SELECT 7, 'daily_flight_stats', 'flight_date', 'not_null', (SELECT count(*) FROM mart WHERE flight_date IS NULL)
    UNION ALL SELECT 8, 'daily_flight_stats', 'status', 'not_null', (SELECT count(*) FROM mart WHERE status IS NULL)
)
SELECT relation, column_name, rule, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM r ORDER BY k
