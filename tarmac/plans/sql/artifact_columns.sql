-- One row per column of every node of every valid catalog file.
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
)
SELECT artifact_id, project_name, node_id, column_name, data_type, column_index, is_latest FROM columns
