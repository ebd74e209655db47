-- Documentation rows for every existing column of every model of the latest artifacts.
WITH c AS (
    SELECT artifact_id, project_name, generated_at, body FROM artifacts
    WHERE artifact_kind = 'catalog' AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY project_name ORDER BY generated_at DESC, artifact_id DESC) = 1 AS is_latest FROM c
), keyed AS (
    SELECT artifact_id, project_name, is_latest, body, 'nodes' AS section, unnest(json_keys(body, '$.nodes')) AS node_id FROM ranked
    UNION ALL
    SELECT artifact_id, project_name, is_latest, body, 'sources', unnest(json_keys(body, '$.sources')) FROM ranked
), node_cols AS (
    SELECT artifact_id, project_name, is_latest, node_id,
           json_extract(body, '$.' || section || '."' || node_id || '".columns') AS cols
    FROM keyed
), columns AS (
    SELECT artifact_id, project_name, node_id, is_latest, column_name,
           json_extract_string(cols, '$."' || column_name || '".type') AS data_type,
           CAST(json_extract(cols, '$."' || column_name || '".index') AS INTEGER) AS column_index
    FROM (SELECT *, unnest(coalesce(json_keys(cols), [])) AS column_name FROM node_cols)
), m AS (
    SELECT artifact_id, project_name, generated_at, body FROM artifacts
    WHERE artifact_kind = 'manifest' AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY project_name ORDER BY generated_at DESC, artifact_id DESC) AS rn FROM m
    ) WHERE rn = 1
), mkeyed AS (
    SELECT artifact_id, project_name, body, 'nodes' AS section, unnest(json_keys(body, '$.nodes')) AS node_id FROM latest
    UNION ALL
    SELECT artifact_id, project_name, body, 'sources', unnest(json_keys(body, '$.sources')) FROM latest
), mnodes AS (
    SELECT project_name, node_id, json_extract(body, '$.' || section || '."' || node_id || '"') AS n FROM mkeyed
), docs AS (
    SELECT 'demo_postgres.' || json_extract_string(n, '$.database') || '.' || json_extract_string(n, '$.schema')
             || '.' || json_extract_string(n, '$.name') AS fqn,
           c.column_name, c.column_index, c.data_type,
           json_extract_string(n, '$.columns."' || c.column_name || '".description') AS column_description,
           json_extract_string(n, '$.description') AS model_description,
           json_extract_string(n, '$.meta.owner') AS owner,
           json_extract_string(n, '$.meta.contains_pii') AS contains_pii
    FROM columns c JOIN mnodes m ON m.project_name = c.project_name AND m.node_id = c.node_id
    WHERE c.is_latest AND starts_with(c.node_id, 'model.')
)
SELECT * FROM docs
