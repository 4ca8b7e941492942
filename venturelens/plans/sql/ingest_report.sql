-- Articles fetched, headlines kept and the ingest time stamp per landed run.
WITH runs AS (SELECT DISTINCT ON (batch_id) * FROM news_payloads),
decoded AS (
  SELECT batch_id, collector, requested_at, http_status, body,
         CASE WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'unparseable'
              WHEN coalesce(json_type(body, '$.articles'), 'NULL') <> 'ARRAY' THEN 'no_articles'
              ELSE 'ok' END AS state
  FROM runs
), arts AS (
  SELECT batch_id, requested_at, pos, json_extract(body, '$.articles[' || pos || ']') AS a
  FROM (SELECT batch_id, requested_at, body, unnest(range(CAST(json_array_length(body, '$.articles') AS BIGINT))) AS pos
        FROM decoded WHERE state = 'ok')
), clean AS (
  SELECT batch_id, requested_at, pos, regexp_replace(json_extract_string(a, '$.title'), '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS title FROM arts
), kept AS (
  SELECT batch_id, title, min(pos) AS pos FROM clean
  WHERE title IS NOT NULL AND title <> '' AND title <> '[Removed]' GROUP BY batch_id, title
)
SELECT d.batch_id,
       CAST(CASE WHEN d.state = 'ok' THEN json_array_length(d.body, '$.articles') ELSE 0 END AS BIGINT) AS articles_fetched,
       CAST((SELECT count(*) FROM kept k WHERE k.batch_id = d.batch_id) AS BIGINT) AS headlines_kept,
       strftime(timezone('UTC', d.requested_at), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS ingested_at
FROM decoded d
