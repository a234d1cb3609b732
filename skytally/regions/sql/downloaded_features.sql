WITH documents AS (
  SELECT file_id, fetched_at, json_extract(try_cast(body AS JSON), '$.features[*]') AS listed FROM boundary_files
), members AS (
  SELECT file_id, fetched_at, generate_subscripts(listed, 1) - 1 AS feature_pos, unnest(listed) AS feature
  FROM documents
)
SELECT file_id, fetched_at, feature_pos, (feature ->> '$.properties.OBJECTID')::BIGINT AS objectid,
       feature ->> '$.properties.IDENT' AS ident, feature ->> '$.properties.NAME' AS region_name,
       feature ->> '$.geometry' AS geometry_json
FROM members
