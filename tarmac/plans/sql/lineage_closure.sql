-- Every pair joined by a directed lineage path, with the length of the shortest one.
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
), deps AS (
    SELECT artifact_id, fqn AS downstream_fqn, unnest(depends_on) AS dep_id FROM named WHERE resource_type = 'model'
), e AS (
    SELECT DISTINCT u.fqn AS upstream_fqn, d.downstream_fqn
FROM deps d JOIN named u ON u.artifact_id = d.artifact_id AND u.node_id = d.dep_id
WHERE u.resource_type IN ('model', 'source') AND u.fqn IS NOT NULL AND d.downstream_fqn IS NOT NULL
), bound AS (
    SELECT count(*) AS n FROM (SELECT upstream_fqn AS x FROM e UNION SELECT downstream_fqn FROM e)
), walk AS (
    WITH RECURSIVE w(u, v, hops) AS (
        SELECT upstream_fqn, downstream_fqn, 1 FROM e
        UNION
        SELECT w.u, e.downstream_fqn, w.hops + 1
        FROM w JOIN e ON w.v = e.upstream_fqn
        WHERE w.hops < (SELECT n FROM bound)
    )
    SELECT u, v, min(hops) AS hops FROM w GROUP BY u, v
)
SELECT u AS upstream_fqn, v AS downstream_fqn, CAST(hops AS INTEGER) AS hops FROM walk
