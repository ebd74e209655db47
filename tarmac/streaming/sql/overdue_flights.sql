-- Flights that were neither settled nor named again by their limit, with the first limit missed.
WITH named AS (
    SELECT flight_id, loaded_at,
           bool_or(coalesce(status IN ('Arrived', 'Cancelled'), false)) AS settles,
           arg_max(scheduled_departure, row_id) FILTER (WHERE scheduled_departure IS NOT NULL) AS scheduled
    FROM flight_loads WHERE flight_id IS NOT NULL GROUP BY ALL
), known AS (
    SELECT flight_id, loaded_at,
           bool_or(settles) OVER w AS settled,
           last_value(scheduled IGNORE NULLS) OVER w AS scheduled_departure,
           lead(loaded_at) OVER (PARTITION BY flight_id ORDER BY loaded_at) AS next_named
    FROM named
    WINDOW w AS (PARTITION BY flight_id ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), limits AS (
    SELECT *, greatest(scheduled_departure + INTERVAL 48 HOUR, loaded_at) AS due_at
    FROM known WHERE NOT settled AND scheduled_departure IS NOT NULL
)
SELECT flight_id, scheduled_departure, due_at
FROM limits
WHERE coalesce(next_named > due_at, true) AND due_at < (SELECT max(loaded_at) FROM flight_loads)
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY loaded_at) = 1
