-- Five publishers with most distinct landed rows per landing day.
WITH t AS (
  SELECT CAST(timezone('UTC', CASE WHEN regexp_matches(ingested_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$') AND NOT starts_with(ingested_at, '0000') THEN try_cast(ingested_at AS TIMESTAMPTZ) END) AS DATE) AS run_day, regexp_replace(source, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS source FROM (SELECT DISTINCT batch_id, pos, title, description, sector, published_at, ingested_at, source, url FROM raw_headlines)
), c AS (
  SELECT run_day, source, count(*) AS headlines FROM t
  WHERE run_day IS NOT NULL AND source IS NOT NULL AND source <> '' GROUP BY ALL
), r AS (
  SELECT run_day, CAST(row_number() OVER (PARTITION BY run_day ORDER BY headlines DESC, source COLLATE "C") AS INTEGER) AS rank,
         source, CAST(headlines AS BIGINT) AS headlines FROM c
)
SELECT * FROM r WHERE rank <= 5
