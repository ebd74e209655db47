-- Users per authentication type, and how many hold a non-null password.
WITH a AS (
    SELECT CASE WHEN json_type(json, '$.authenticationMechanism') = 'OBJECT'
                THEN json_extract_string(json, '$.authenticationMechanism.authType') END AS auth_type,
           json_type(json, '$.authenticationMechanism') = 'OBJECT'
             AND json_type(json, '$.authenticationMechanism.config') = 'OBJECT'
             AND coalesce(json_type(json, '$.authenticationMechanism.config.password'), 'NULL') <> 'NULL' AS has_password
    FROM user_entity
)
SELECT auth_type, CAST(count(*) AS BIGINT) AS n_users,
       CAST(count(*) FILTER (WHERE coalesce(has_password, false)) AS BIGINT) AS n_with_password
FROM a GROUP BY auth_type
