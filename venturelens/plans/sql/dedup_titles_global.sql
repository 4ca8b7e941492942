-- Earliest landed row per stripped title, with its copies.
WITH t AS (
  SELECT batch_id, pos, regexp_replace(title, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS title, CASE WHEN regexp_matches(ingested_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$') AND NOT starts_with(ingested_at, '0000') THEN try_cast(ingested_at AS TIMESTAMPTZ) END AS ts FROM (SELECT DISTINCT batch_id, pos, title, description, sector, published_at, ingested_at, source, url FROM raw_headlines)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY ts IS NULL, ts, batch_id, pos) AS rn,
         count(*) OVER (PARTITION BY title) AS copies
  FROM t WHERE title IS NOT NULL AND title <> ''
)
SELECT title, batch_id, pos, CAST(copies AS BIGINT) AS copies FROM r WHERE rn = 1
