-- Source rows failing a key or not-null rule, with the sorted names of every rule they fail.
WITH dup AS (
    SELECT flight_id FROM flights WHERE flight_id IS NOT NULL GROUP BY flight_id HAVING count(*) > 1
), tagged AS (
    SELECT f.flight_id, f.route_no, f.status,
           f.scheduled_departure AT TIME ZONE 'UTC' AS scheduled_departure,
           f.scheduled_arrival AT TIME ZONE 'UTC' AS scheduled_arrival,
           f.actual_departure AT TIME ZONE 'UTC' AS actual_departure,
           f.actual_arrival AT TIME ZONE 'UTC' AS actual_arrival,
           list_sort(list_filter([
               CASE WHEN f.flight_id IS NULL THEN 'null_flight_id' END,
               CASE WHEN d.flight_id IS NOT NULL THEN 'duplicate_flight_id' END,
               CASE WHEN f.scheduled_departure IS NULL THEN 'null_flight_date' END,
               CASE WHEN f.status IS NULL THEN 'null_status' END], lambda x: x IS NOT NULL)) AS reasons
    FROM flights f LEFT JOIN dup d ON f.flight_id = d.flight_id
)
SELECT * FROM tagged WHERE len(reasons) > 0
