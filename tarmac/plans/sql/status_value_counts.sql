-- Rows per exact raw status value and whether it is documented.
SELECT status, CAST(count(*) AS BIGINT) AS n_rows,
       coalesce(status IN ('Scheduled', 'On Time', 'Delayed', 'Boarding', 'Departed', 'Arrived', 'Cancelled'), false) AS documented
FROM flights GROUP BY status
