-- The top-level name of each user document as text, next to the e-mail.
SELECT id, email,
       CASE WHEN json_type(json) = 'OBJECT' THEN json_extract_string(json, '$.name') END AS json_name
FROM user_entity
