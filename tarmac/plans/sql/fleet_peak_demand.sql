-- Peak number of flights under way per aircraft type and date, tried at every departure and midnight.
WITH f AS (
    SELECT DISTINCT aircraft_code, scheduled_departure AS dep, scheduled_arrival AS arr,
           coalesce(CAST(flight_id AS VARCHAR), 'row ' || n) AS flight
    FROM (SELECT *, row_number() OVER () AS n FROM flights)
    WHERE scheduled_arrival > scheduled_departure
), d AS (
    SELECT *, unnest(generate_series(epoch_us(dep) // 86400000000, (epoch_us(arr) - 1) // 86400000000)) AS day FROM f
), moments AS (
    SELECT DISTINCT aircraft_code, day, greatest(epoch_us(dep), day * 86400000000) AS moment FROM d
), n AS (
    SELECT m.aircraft_code, m.day, m.moment, count(*) AS n
    FROM moments m JOIN d ON d.aircraft_code = m.aircraft_code AND d.day = m.day AND epoch_us(d.dep) <= m.moment AND epoch_us(d.arr) > m.moment
    GROUP BY ALL
)
SELECT aircraft_code, DATE '1970-01-01' + CAST(day AS INTEGER) AS flight_date, n AS peak_aircraft, make_timestamp(moment) AS peak_at
FROM n QUALIFY row_number() OVER (PARTITION BY aircraft_code, day ORDER BY n DESC, moment) = 1
