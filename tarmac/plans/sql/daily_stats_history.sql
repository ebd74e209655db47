-- The daily figures after every load, from all versions valid then, in periods without a change.
WITH counted AS (
    SELECT * FROM flight_loads WHERE flight_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY flight_id, loaded_at ORDER BY row_id DESC) = 1
), versions AS (
    SELECT CAST(scheduled_departure AT TIME ZONE 'UTC' AS DATE) AS flight_date, status,
           coalesce(status IN ('Arrived', 'Departed', 'On Time', 'Boarding', 'Scheduled'), false) AS is_active,
           sign(epoch_us(actual_departure) - epoch_us(scheduled_departure))
             * ((abs(epoch_us(actual_departure) - epoch_us(scheduled_departure)) + 3000000) // 6000000) AS tenths,
           loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY flight_id ORDER BY loaded_at) AS valid_to
    FROM counted
), loads AS (
    SELECT loaded_at, row_number() OVER (ORDER BY loaded_at) AS nth, lead(loaded_at) OVER (ORDER BY loaded_at) AS following
    FROM (SELECT DISTINCT loaded_at FROM counted)
), shown AS (
    SELECT flight_date, status, nth, loaded_at, following, count(*) AS flight_count,
           count(*) FILTER (WHERE is_active) AS active_count,
           CAST(sign(sum(tenths)) * ((2 * abs(sum(tenths)) + count(tenths)) // nullif(2 * count(tenths), 0)) AS BIGINT) AS mean,
           CAST(max(tenths) AS BIGINT) AS largest
    FROM versions JOIN loads ON loaded_at >= valid_from AND (valid_to IS NULL OR loaded_at < valid_to)
    GROUP BY ALL
), marked AS (
    SELECT *, nth - row_number() OVER (PARTITION BY flight_date, status, flight_count, active_count, mean, largest ORDER BY nth) AS run
    FROM shown
)
SELECT flight_date, status, flight_count, active_count,
       CAST(CAST(mean AS DECIMAL(18,0)) / 10 AS DECIMAL(8,1)) AS avg_delay_min,
       CAST(CAST(largest AS DECIMAL(18,0)) / 10 AS DECIMAL(8,1)) AS max_delay_min,
       min(loaded_at) AS valid_from,
       CASE WHEN bool_or(following IS NULL) THEN NULL ELSE max(following) END AS valid_to
FROM marked
GROUP BY flight_date, status, flight_count, active_count, mean, largest, run
