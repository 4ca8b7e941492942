-- One row per record of every landed file that is a JSON array of objects.
WITH f AS (
  SELECT file_name, content FROM headline_files
  WHERE json_valid(content) AND json_type(content) = 'ARRAY'
    AND coalesce(list_bool_and(list_transform(json_extract(content, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)
), e AS (
  SELECT file_name, content, unnest(range(CAST(json_array_length(content) AS BIGINT))) AS pos FROM f
)
SELECT file_name, CAST(pos AS INTEGER) AS pos,
       json_extract_string(content, '$[' || pos || '].title') AS title,
       json_extract_string(content, '$[' || pos || '].description') AS description,
       json_extract_string(content, '$[' || pos || '].sector') AS sector,
       json_extract_string(content, '$[' || pos || '].published_at') AS published_at,
       json_extract_string(content, '$[' || pos || '].ingested_at') AS ingested_at,
       json_extract_string(content, '$[' || pos || '].source') AS source,
       json_extract_string(content, '$[' || pos || '].url') AS url
FROM e
