-- Total, active and cancelled flights per UTC scheduled departure date.
WITH s AS (
    SELECT CAST(scheduled_departure AT TIME ZONE 'UTC' AS DATE) AS flight_date,
           CAST(hour(scheduled_departure AT TIME ZONE 'UTC') AS INTEGER) AS departure_hour,
           route_no,
           status,
           coalesce(status IN ('Arrived', 'Departed', 'On Time', 'Boarding', 'Scheduled'), false) AS is_active,
           sign(epoch_us(actual_departure) - epoch_us(scheduled_departure))
             * ((abs(epoch_us(actual_departure) - epoch_us(scheduled_departure)) + 3000000) // 6000000) AS tenths
    FROM flights
)
SELECT flight_date, CAST(count(*) AS BIGINT) AS flight_count,
       CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active_count,
       CAST(count(*) FILTER (WHERE status = 'Cancelled') AS BIGINT) AS cancelled_count
FROM s GROUP BY flight_date
