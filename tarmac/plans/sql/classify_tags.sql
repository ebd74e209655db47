-- Model tags of the latest manifests as tags of the dbt_tags classification.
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
           coalesce(json_extract_string(n, '$.tags[*]'), []) AS tags
    FROM nodes
)
SELECT DISTINCT fqn, 'dbt_tags.' || tag AS tag_fqn
FROM (SELECT fqn, unnest(tags) AS tag FROM named WHERE resource_type = 'model')
WHERE fqn IS NOT NULL
