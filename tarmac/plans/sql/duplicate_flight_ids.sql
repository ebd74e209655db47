-- Flight ids found in more than one source row.
SELECT flight_id, CAST(count(*) AS BIGINT) AS n_records
FROM flights WHERE flight_id IS NOT NULL
GROUP BY flight_id HAVING count(*) > 1
