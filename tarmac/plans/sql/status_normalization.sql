-- Raw statuses with the documented status that each spells, in English or Russian.
WITH names(status, spelled) AS (
    VALUES ('Scheduled', 'scheduled'), ('On Time', 'on time'), ('Delayed', 'delayed'), ('Boarding', 'boarding'),
           ('Departed', 'departed'), ('Arrived', 'arrived'), ('Cancelled', 'cancelled'),
           ('Scheduled', 'по расписанию'), ('On Time', 'вовремя'), ('Delayed', 'задержан'), ('Boarding', 'посадка'),
           ('Departed', 'вылетел'), ('Arrived', 'прибыл'), ('Cancelled', 'отменён')
), raw AS (
    SELECT status, count(*) AS n_rows,
           lower(trim(regexp_replace(status, '[\s\p{Z}\x0B\x{85}]+', ' ', 'g'))) AS spelled
    FROM flights GROUP BY status
)
SELECT raw.status, names.status AS normalized, raw.n_rows, coalesce(names.status <> raw.status, false) AS changed
FROM raw LEFT JOIN names USING (spelled)
