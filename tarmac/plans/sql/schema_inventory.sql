-- Relations, bytes and analysed row estimates per (database, schema, kind).
SELECT n.database_name, n.schema_name, r.kind,
       CAST(count(*) AS BIGINT) AS n_relations,
       CAST(sum(r.total_bytes) AS BIGINT) AS total_bytes,
       CAST(sum(CASE WHEN r.est_rows <> -1 THEN CAST(round_even(r.est_rows, 0) AS BIGINT) END) AS BIGINT) AS est_rows,
       CAST(count(*) FILTER (WHERE r.est_rows = -1) AS BIGINT) AS n_unanalysed
FROM relations r JOIN namespaces n ON n.namespace_id = r.namespace_id
GROUP BY n.database_name, n.schema_name, r.kind
