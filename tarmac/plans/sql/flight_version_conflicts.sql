-- Flight ids with more than one distinct version of the seven source columns.
WITH v AS (
    SELECT flight_id, route_no, status, scheduled_departure, scheduled_arrival, actual_departure, actual_arrival,
           count(*) AS n
    FROM flights WHERE flight_id IS NOT NULL
    GROUP BY flight_id, route_no, status, scheduled_departure, scheduled_arrival, actual_departure, actual_arrival
)
SELECT flight_id, CAST(sum(n) AS BIGINT) AS n_records, CAST(count(*) AS BIGINT) AS n_versions,
       list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))) AS statuses
FROM v GROUP BY flight_id HAVING count(*) > 1
