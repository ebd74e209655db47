-- Daily mart groups changed by records that arrived after newer dates, before and after them.
WITH r AS (
    SELECT loaded_at, status, CAST(scheduled_departure AT TIME ZONE 'UTC' AS DATE) AS flight_date,
           sign(epoch_us(actual_departure) - epoch_us(scheduled_departure))
             * ((abs(epoch_us(actual_departure) - epoch_us(scheduled_departure)) + 3000000) // 6000000) AS tenths
    FROM flight_loads
), loads AS (
    SELECT loaded_at, max(flight_date) AS newest FROM r GROUP BY loaded_at
), known AS (
    SELECT a.loaded_at, max(b.newest) AS newest_before FROM loads a LEFT JOIN loads b ON b.loaded_at < a.loaded_at GROUP BY a.loaded_at
), m AS (
    SELECT r.*, coalesce(flight_date < newest_before, false) AS late FROM r JOIN known USING (loaded_at)
), g AS (
    SELECT flight_date, status, count(*) FILTER (WHERE late) AS late_rows, max(loaded_at) FILTER (WHERE late) AS last_loaded_at,
           count(*) FILTER (WHERE NOT late) AS flight_count_before, count(*) AS flight_count,
           sum(tenths) FILTER (WHERE NOT late) AS sb, count(tenths) FILTER (WHERE NOT late) AS nb, sum(tenths) AS s, count(tenths) AS n
    FROM m GROUP BY flight_date, status
)
SELECT flight_date, status, late_rows, last_loaded_at, flight_count_before, flight_count,
       CAST(CAST(sign(sb) * ((2 * abs(sb) + nb) // nullif(2 * nb, 0)) AS DECIMAL(18,0)) / 10 AS DECIMAL(8,1)) AS avg_delay_min_before,
       CAST(CAST(sign(s) * ((2 * abs(s) + n) // nullif(2 * n, 0)) AS DECIMAL(18,0)) / 10 AS DECIMAL(8,1)) AS avg_delay_min
FROM g WHERE late_rows > 0
