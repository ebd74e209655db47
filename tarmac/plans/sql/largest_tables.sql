-- Ten largest ordinary tables of database demo outside the system schemas.
SELECT n.schema_name AS schema, r.name AS "table",
       CASE WHEN r.total_bytes < 10240 THEN CAST(r.total_bytes AS VARCHAR) || ' bytes'
            WHEN r.total_bytes // 512 < 20479 THEN CAST((r.total_bytes // 512 + 1) // 2 AS VARCHAR) || ' kB'
            WHEN r.total_bytes // 512 // 1024 < 20479 THEN CAST((r.total_bytes // 512 // 1024 + 1) // 2 AS VARCHAR) || ' MB'
            WHEN r.total_bytes // 512 // 1048576 < 20479 THEN CAST((r.total_bytes // 512 // 1048576 + 1) // 2 AS VARCHAR) || ' GB'
            WHEN r.total_bytes // 512 // 1073741824 < 20479 THEN CAST((r.total_bytes // 512 // 1073741824 + 1) // 2 AS VARCHAR) || ' TB'
            ELSE CAST((r.total_bytes // 512 // 1099511627776 + 1) // 2 AS VARCHAR) || ' PB' END AS size,
       CAST(round_even(r.est_rows, 0) AS BIGINT) AS est_rows
FROM relations r JOIN namespaces n ON n.namespace_id = r.namespace_id
WHERE r.kind = 'r' AND n.database_name = 'demo' AND n.schema_name NOT IN ('pg_catalog', 'information_schema')
ORDER BY r.total_bytes DESC, n.schema_name, r.name
LIMIT 10
