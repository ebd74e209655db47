-- Flights and delay statistics per UTC scheduled departure hour.
WITH s AS (
    SELECT CAST(scheduled_departure AT TIME ZONE 'UTC' AS DATE) AS flight_date,
           CAST(hour(scheduled_departure AT TIME ZONE 'UTC') AS INTEGER) AS departure_hour,
           route_no,
           status,
           coalesce(status IN ('Arrived', 'Departed', 'On Time', 'Boarding', 'Scheduled'), false) AS is_active,
           sign(epoch_us(actual_departure) - epoch_us(scheduled_departure))
             * ((abs(epoch_us(actual_departure) - epoch_us(scheduled_departure)) + 3000000) // 6000000) AS tenths
    FROM flights
), g AS (
    SELECT departure_hour, count(*) AS flight_count, count(*) FILTER (WHERE tenths > 0) AS delayed_count,
           sum(tenths) AS s, count(tenths) AS n, max(tenths) AS mx
    FROM s GROUP BY departure_hour
)
SELECT departure_hour, CAST(flight_count AS BIGINT) AS flight_count, CAST(delayed_count AS BIGINT) AS delayed_count, CAST(CAST(sign(s) * ((2 * abs(s) + n) // nullif(2 * n, 0)) AS DECIMAL(18,0)) / 10 AS DECIMAL(8,1)) AS avg_delay_min, CAST(CAST(mx AS DECIMAL(18,0)) / 10 AS DECIMAL(8,1)) AS max_delay_min
FROM g
