-- Landed response audit per collector.
WITH runs AS (SELECT DISTINCT ON (batch_id) * FROM news_payloads),
decoded AS (
  SELECT batch_id, collector, requested_at, http_status, body,
         CASE WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'unparseable'
              WHEN coalesce(json_type(body, '$.articles'), 'NULL') <> 'ARRAY' THEN 'no_articles'
              ELSE 'ok' END AS state
  FROM runs
)
SELECT d.collector, CAST(count(*) AS BIGINT) AS responses,
       CAST((SELECT count(*) FROM news_payloads p WHERE p.collector = d.collector) - count(*) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE http_status <> 200) AS BIGINT) AS error_responses,
       CAST(count(*) FILTER (WHERE state = 'unparseable') AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE state = 'no_articles') AS BIGINT) AS no_articles,
       CAST(coalesce(sum(json_array_length(body, '$.articles')) FILTER (WHERE state = 'ok'), 0) AS BIGINT) AS articles
FROM decoded d GROUP BY d.collector
