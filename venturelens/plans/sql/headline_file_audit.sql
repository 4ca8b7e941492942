-- Landed headline file audit per collector.
WITH f AS (
  SELECT file_name, landed_at, content, split_part(file_name, '/', 2) AS collector,
         json_valid(content) AND json_type(content) = 'ARRAY' AS parseable,
         strptime(regexp_extract(file_name, 'headlines_([0-9]{8}_[0-9]{6})\.json$', 1), '%Y%m%d_%H%M%S') AS named_at
  FROM headline_files
), o AS (
  SELECT file_name, row_number() OVER (PARTITION BY content ORDER BY landed_at, file_name) AS k FROM f
)
SELECT collector, CAST(count(*) AS BIGINT) AS files,
       CAST(count(*) FILTER (WHERE parseable AND json_array_length(content) = 0) AS BIGINT) AS empty_files,
       CAST(count(*) FILTER (WHERE NOT parseable) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE o.k > 1) AS BIGINT) AS copies,
       CAST(count(*) FILTER (WHERE epoch_us(timezone('UTC', landed_at)) - epoch_us(named_at) > 3600000000) AS BIGINT) AS late_files,
       CAST(coalesce(sum(json_array_length(content)) FILTER (WHERE parseable), 0) AS BIGINT) AS records
FROM f JOIN o USING (file_name) GROUP BY collector
