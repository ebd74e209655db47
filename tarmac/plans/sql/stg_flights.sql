-- Staged flights: seven source columns plus date, hour, delay (tenths, half away from zero) and active flag.
WITH d AS (
    SELECT *,
           epoch_us(actual_departure) - epoch_us(scheduled_departure) AS us
    FROM flights
)
SELECT flight_id,
       route_no,
       status,
       scheduled_departure AT TIME ZONE 'UTC' AS scheduled_departure,
       scheduled_arrival AT TIME ZONE 'UTC' AS scheduled_arrival,
       actual_departure AT TIME ZONE 'UTC' AS actual_departure,
       actual_arrival AT TIME ZONE 'UTC' AS actual_arrival,
       CAST(scheduled_departure AT TIME ZONE 'UTC' AS DATE) AS flight_date,
       CAST(hour(scheduled_departure AT TIME ZONE 'UTC') AS INTEGER) AS departure_hour,
       CAST(CAST(sign(us) * ((abs(us) + 3000000) // 6000000) AS DECIMAL(18,0)) / 10 AS DECIMAL(8,1)) AS departure_delay_min,
       coalesce(status IN ('Arrived', 'Departed', 'On Time', 'Boarding', 'Scheduled'), false) AS is_active
FROM d
