-- Per schema: what the sync changes against the stored catalog.
WITH m AS (
    SELECT artifact_id, project_name, generated_at, body FROM artifacts
    WHERE artifact_kind = 'manifest' AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY project_name ORDER BY generated_at DESC, artifact_id DESC) AS rn FROM m
    ) WHERE rn = 1
), keyed AS (
    SELECT artifact_id, project_name, body, 'nodes' AS section, unnest(json_keys(body, '$.nodes')) AS node_id FROM latest
    UNION ALL
    SELECT artifact_id, project_name, body, 'sources', unnest(json_keys(body, '$.sources')) FROM latest
), nodes AS (
    SELECT artifact_id, project_name, node_id,
           json_extract(body, '$.' || section || '."' || node_id || '"') AS n
    FROM keyed
), named AS (
    SELECT artifact_id, project_name, node_id,
           json_extract_string(n, '$.resource_type') AS resource_type,
           'demo_postgres.' || json_extract_string(n, '$.database') || '.' || json_extract_string(n, '$.schema')
             || '.' || json_extract_string(n, '$.name') AS fqn,
           coalesce(json_extract_string(n, '$.depends_on.nodes[*]'), []) AS depends_on,
           coalesce(json_extract_string(n, '$.tags[*]'), []) AS tags,
           json_extract_string(n, '$.description') AS description
    FROM nodes
), nd AS (
    SELECT fqn, max(description) AS d FROM named
    WHERE resource_type IN ('model', 'source') AND regexp_matches(description, '\S') AND fqn IS NOT NULL
    GROUP BY fqn
), nt AS (
    SELECT fqn, list(DISTINCT tag_fqn) AS t
    FROM (SELECT fqn, 'dbt_tags.' || unnest(tags) AS tag_fqn FROM named WHERE resource_type = 'model')
    WHERE fqn IS NOT NULL GROUP BY fqn
), snap AS (
    SELECT 'demo_postgres.' || n.database_name || '.' || n.schema_name || '.' || r.name AS fqn,
           n.database_name, n.schema_name, r.name AS table_name,
           CASE r.kind WHEN 'r' THEN 'Regular' WHEN 'p' THEN 'Partitioned' WHEN 'v' THEN 'View' WHEN 'm' THEN 'MaterializedView' END AS table_type,
           coalesce((SELECT list(struct_pack(ordinal := c.attnum, name := c.column_name, data_type := c.data_type, not_null := c.not_null) ORDER BY c.attnum)
                     FROM rel_columns c WHERE c.rel_id = r.rel_id AND c.data_type <> '-'), []) AS columns
    FROM relations r JOIN namespaces n ON n.namespace_id = r.namespace_id
    WHERE r.kind IN ('r', 'p', 'v', 'm')
      AND regexp_matches(n.schema_name, '(?i)^(bookings|public_staging|public_marts)$')
), merged AS (
    SELECT coalesce(s.fqn, c.fqn) AS fqn,
           CASE WHEN s.fqn IS NOT NULL THEN s.database_name ELSE c.database_name END AS database_name,
           CASE WHEN s.fqn IS NOT NULL THEN s.schema_name ELSE c.schema_name END AS schema_name,
           CASE WHEN s.fqn IS NOT NULL THEN s.table_name ELSE c.table_name END AS table_name,
           CASE WHEN s.fqn IS NOT NULL THEN s.table_type ELSE c.table_type END AS table_type,
           c.description, c.tags,
           CASE WHEN s.fqn IS NOT NULL THEN false WHEN regexp_matches(c.schema_name, '(?i)^(bookings|public_staging|public_marts)$') THEN true ELSE c.deleted END AS deleted
    FROM catalog_entities c FULL OUTER JOIN snap s ON c.fqn = s.fqn
), synced AS (
    SELECT m.fqn, m.database_name, m.schema_name, m.table_name, m.table_type,
           coalesce(nd.d, m.description) AS description,
           list_sort(list_distinct(list_concat(coalesce(m.tags, []), coalesce(nt.t, [])))) AS tags,
           m.deleted
    FROM merged m LEFT JOIN nd ON nd.fqn = m.fqn LEFT JOIN nt ON nt.fqn = m.fqn
)
SELECT coalesce(n.database_name, o.database_name) AS database_name,
       coalesce(n.schema_name, o.schema_name) AS schema_name,
       CAST(count(n.fqn) AS BIGINT) AS n_entities,
       CAST(count(*) FILTER (WHERE o.fqn IS NULL AND n.fqn IS NOT NULL) AS BIGINT) AS n_new,
       CAST(count(*) FILTER (WHERE o.deleted AND NOT n.deleted) AS BIGINT) AS n_restored,
       CAST(count(*) FILTER (WHERE NOT o.deleted AND n.deleted) AS BIGINT) AS n_deleted,
       CAST(count(*) FILTER (WHERE n.fqn IS NOT NULL AND n.description IS DISTINCT FROM o.description) AS BIGINT) AS n_described
FROM synced n FULL OUTER JOIN catalog_entities o ON n.fqn = o.fqn
GROUP BY 1, 2
