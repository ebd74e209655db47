-- One entity per table or view of the scanned schemas, with its live columns in order.
SELECT 'demo_postgres.' || n.database_name || '.' || n.schema_name || '.' || r.name AS fqn,
           n.database_name, n.schema_name, r.name AS table_name,
           CASE r.kind WHEN 'r' THEN 'Regular' WHEN 'p' THEN 'Partitioned' WHEN 'v' THEN 'View' WHEN 'm' THEN 'MaterializedView' END AS table_type,
           coalesce((SELECT list(struct_pack(ordinal := c.attnum, name := c.column_name, data_type := c.data_type, not_null := c.not_null) ORDER BY c.attnum)
                     FROM rel_columns c WHERE c.rel_id = r.rel_id AND c.data_type <> '-'), []) AS columns
    FROM relations r JOIN namespaces n ON n.namespace_id = r.namespace_id
    WHERE r.kind IN ('r', 'p', 'v', 'm')
      AND regexp_matches(n.schema_name, '(?i)^(bookings|public_staging|public_marts)$')
