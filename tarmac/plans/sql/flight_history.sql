-- Versions of each flight's record over all loads.
WITH counted AS (
    SELECT * FROM flight_loads WHERE flight_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY flight_id, loaded_at ORDER BY row_id DESC) = 1
), v AS (
    SELECT *, row(route_no, status, scheduled_departure, actual_departure) AS tracked,
           lag(row(route_no, status, scheduled_departure, actual_departure)) OVER w AS last,
           row_number() OVER w AS nth
    FROM counted WINDOW w AS (PARTITION BY flight_id ORDER BY loaded_at)
)
SELECT flight_id, CAST(row_number() OVER w AS INTEGER) AS version_no, route_no, status, scheduled_departure, actual_departure,
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM v WHERE nth = 1 OR tracked IS DISTINCT FROM last
WINDOW w AS (PARTITION BY flight_id ORDER BY loaded_at)
