-- The 100 flights with the largest departure delay (per-flight maximum), ties to the smaller id.
WITH s AS (
    SELECT flight_id,
           sign(epoch_us(actual_departure) - epoch_us(scheduled_departure))
             * ((abs(epoch_us(actual_departure) - epoch_us(scheduled_departure)) + 3000000) // 6000000) AS tenths
    FROM flights
), g AS (
    SELECT flight_id, max(tenths) AS mx FROM s
    WHERE flight_id IS NOT NULL AND tenths IS NOT NULL GROUP BY flight_id
)
SELECT CAST(row_number() OVER (ORDER BY mx DESC, flight_id ASC) AS INTEGER) AS delay_rank,
       flight_id, CAST(CAST(mx AS DECIMAL(18,0)) / 10 AS DECIMAL(8,1)) AS departure_delay_min
FROM g ORDER BY mx DESC, flight_id ASC LIMIT 100
