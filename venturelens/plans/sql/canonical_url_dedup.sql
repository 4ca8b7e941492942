-- One row per canonical article URL.
WITH c AS (
  SELECT batch_id, pos, u,
    CASE WHEN u IS NULL OR u = '' THEN NULL ELSE
      regexp_replace(
        CASE WHEN regexp_matches(q, '^[A-Za-z][A-Za-z0-9+.\-]*://')
             THEN lower(regexp_extract(q, '^([A-Za-z][A-Za-z0-9+.\-]*://[^/]*)', 1)) || regexp_extract(q, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*(.*)$', 1)
             ELSE q END, '/$', '') END AS canonical_url
  FROM (SELECT batch_id, pos, u, regexp_replace(u, '[?#][\s\S]*$', '') AS q
        FROM (SELECT batch_id, pos, regexp_replace(url, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS u FROM (SELECT DISTINCT batch_id, pos, title, description, sector, published_at, ingested_at, source, url FROM raw_headlines)))
)
SELECT canonical_url, min(batch_id) AS first_batch_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT batch_id) AS BIGINT) AS batches
FROM c WHERE canonical_url IS NOT NULL AND canonical_url <> '' GROUP BY canonical_url
