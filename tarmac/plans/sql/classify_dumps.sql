-- Each dump file labelled by the first five characters of its text.
WITH h AS (
    SELECT path, left(string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE line_no <= 5), 5) AS head
    FROM dump_lines GROUP BY path
)
SELECT path,
       CASE WHEN head = 'PGDMP' THEN 'custom' ELSE 'plain' END AS format,
       coalesce(head = 'PGDMP' OR starts_with(head, '--') OR starts_with(head, 'SET '), false) AS recognised
FROM h
