-- Data files and bytes per warehouse table; markers and hidden files are not data.
WITH p AS (
    SELECT string_split(path, '/') AS parts, length FROM file_listing
)
SELECT parts[2] AS database_name, parts[3] AS schema_name, parts[4] AS table_name,
       CAST(count(*) AS BIGINT) AS n_files, CAST(sum(length) AS BIGINT) AS total_bytes
FROM p
WHERE len(parts) >= 5
  AND len(list_filter(parts[5:], lambda s: starts_with(s, '_') OR starts_with(s, '.'))) = 0
GROUP BY 1, 2, 3
