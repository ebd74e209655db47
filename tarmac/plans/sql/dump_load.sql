-- Per COPY block of a plain dump: rows loaded and rows rejected (other tables reject only on field count).
WITH f AS (
    SELECT path, left(string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE line_no <= 5), 5) AS head,
           max(line_no) + 1 AS eof
    FROM dump_lines GROUP BY path
), plain AS (
    SELECT path, eof FROM f WHERE head IS DISTINCT FROM 'PGDMP'
), ev AS (
    SELECT path, line_no, line <> '\.' AS is_header, line FROM dump_lines
    WHERE regexp_matches(line, '^COPY ([^ ]+) \((.*)\) FROM stdin;$') OR line = '\.'
), marked AS (
    SELECT *, lag(is_header) OVER (PARTITION BY path ORDER BY line_no) AS prev_header,
           min(CASE WHEN NOT is_header THEN line_no END) OVER (
               PARTITION BY path ORDER BY line_no DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS next_stop
    FROM ev
), blocks AS (
    SELECT m.path, m.line_no AS block_line, coalesce(m.next_stop, p.eof) AS stop_line,
           regexp_extract(m.line, '^COPY ([^ ]+) \((.*)\) FROM stdin;$', 1) AS table_name,
           list_transform(string_split(regexp_extract(m.line, '^COPY ([^ ]+) \((.*)\) FROM stdin;$', 2), ','), lambda c: regexp_replace(trim(c), '^"|"$', '', 'g')) AS cols
    FROM marked m JOIN plain p USING (path)
    WHERE m.is_header AND NOT coalesce(m.prev_header, false)
), data AS (
    SELECT d.path, d.line_no, d.line, b.block_line, b.table_name, b.cols, string_split(d.line, chr(9)) AS fields
    FROM dump_lines d JOIN blocks b ON d.path = b.path AND d.line_no > b.block_line AND d.line_no < b.stop_line
), texts AS (
    SELECT path, line_no, line, block_line, table_name, len(fields) = len(cols) AS count_ok,
           CASE WHEN fields[list_position(cols, 'flight_id')] = '\N' THEN NULL ELSE replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(fields[list_position(cols, 'flight_id')], '\\\\', chr(57344), 'g'), '\\t', chr(9), 'g'), '\\n', chr(10), 'g'), '\\r', chr(13), 'g'), '\\(.)', '\1', 'g'), chr(57344), '\') END AS t_flight_id,
           CASE WHEN fields[list_position(cols, 'route_no')] = '\N' THEN NULL ELSE replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(fields[list_position(cols, 'route_no')], '\\\\', chr(57344), 'g'), '\\t', chr(9), 'g'), '\\n', chr(10), 'g'), '\\r', chr(13), 'g'), '\\(.)', '\1', 'g'), chr(57344), '\') END AS t_route_no,
           CASE WHEN fields[list_position(cols, 'status')] = '\N' THEN NULL ELSE replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(fields[list_position(cols, 'status')], '\\\\', chr(57344), 'g'), '\\t', chr(9), 'g'), '\\n', chr(10), 'g'), '\\r', chr(13), 'g'), '\\(.)', '\1', 'g'), chr(57344), '\') END AS t_status,
           CASE WHEN fields[list_position(cols, 'scheduled_departure')] = '\N' THEN NULL ELSE replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(fields[list_position(cols, 'scheduled_departure')], '\\\\', chr(57344), 'g'), '\\t', chr(9), 'g'), '\\n', chr(10), 'g'), '\\r', chr(13), 'g'), '\\(.)', '\1', 'g'), chr(57344), '\') END AS t_scheduled_departure,
           CASE WHEN fields[list_position(cols, 'scheduled_arrival')] = '\N' THEN NULL ELSE replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(fields[list_position(cols, 'scheduled_arrival')], '\\\\', chr(57344), 'g'), '\\t', chr(9), 'g'), '\\n', chr(10), 'g'), '\\r', chr(13), 'g'), '\\(.)', '\1', 'g'), chr(57344), '\') END AS t_scheduled_arrival,
           CASE WHEN fields[list_position(cols, 'actual_departure')] = '\N' THEN NULL ELSE replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(fields[list_position(cols, 'actual_departure')], '\\\\', chr(57344), 'g'), '\\t', chr(9), 'g'), '\\n', chr(10), 'g'), '\\r', chr(13), 'g'), '\\(.)', '\1', 'g'), chr(57344), '\') END AS t_actual_departure,
           CASE WHEN fields[list_position(cols, 'actual_arrival')] = '\N' THEN NULL ELSE replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(fields[list_position(cols, 'actual_arrival')], '\\\\', chr(57344), 'g'), '\\t', chr(9), 'g'), '\\n', chr(10), 'g'), '\\r', chr(13), 'g'), '\\(.)', '\1', 'g'), chr(57344), '\') END AS t_actual_arrival
    FROM data
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(t_flight_id, '^[+-]?\d+$') THEN TRY_CAST(t_flight_id AS BIGINT) END AS flight_id,
           CASE WHEN regexp_full_match(t_scheduled_departure, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}(:\d{2})?$') THEN TRY_CAST(t_scheduled_departure AS TIMESTAMPTZ) END AS scheduled_departure, CASE WHEN regexp_full_match(t_scheduled_arrival, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}(:\d{2})?$') THEN TRY_CAST(t_scheduled_arrival AS TIMESTAMPTZ) END AS scheduled_arrival, CASE WHEN regexp_full_match(t_actual_departure, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}(:\d{2})?$') THEN TRY_CAST(t_actual_departure AS TIMESTAMPTZ) END AS actual_departure, CASE WHEN regexp_full_match(t_actual_arrival, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}(:\d{2})?$') THEN TRY_CAST(t_actual_arrival AS TIMESTAMPTZ) END AS actual_arrival
    FROM texts
), judged AS (
    SELECT *,
           CASE WHEN NOT count_ok THEN 'field_count'
                WHEN (t_flight_id IS NOT NULL AND flight_id IS NULL)
                  OR (t_scheduled_departure IS NOT NULL AND scheduled_departure IS NULL) OR (t_scheduled_arrival IS NOT NULL AND scheduled_arrival IS NULL) OR (t_actual_departure IS NOT NULL AND actual_departure IS NULL) OR (t_actual_arrival IS NOT NULL AND actual_arrival IS NULL) THEN 'bad_value' END AS reason
    FROM typed
), counted AS (
    SELECT path, block_line,
           count(*) FILTER (WHERE CASE WHEN table_name = 'bookings.flights' THEN reason IS NULL ELSE count_ok END) AS loaded,
           count(*) FILTER (WHERE NOT CASE WHEN table_name = 'bookings.flights' THEN reason IS NULL ELSE count_ok END) AS rejected
    FROM judged GROUP BY path, block_line
)
SELECT b.path, b.block_line, b.table_name, CAST(coalesce(c.loaded, 0) AS BIGINT) AS rows_loaded,
       CAST(coalesce(c.rejected, 0) AS BIGINT) AS rows_rejected
FROM blocks b LEFT JOIN counted c ON c.path = b.path AND c.block_line = b.block_line
