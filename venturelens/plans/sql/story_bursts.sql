-- Landing sessions per stripped title, split by gaps over 24 hours.
WITH t AS (
  SELECT regexp_replace(title, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS title, CASE WHEN regexp_matches(ingested_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$') AND NOT starts_with(ingested_at, '0000') THEN timezone('UTC', try_cast(ingested_at AS TIMESTAMPTZ)) END AS ts FROM (SELECT DISTINCT batch_id, pos, title, description, sector, published_at, ingested_at, source, url FROM raw_headlines)
), g AS (
  SELECT title, ts, CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY title ORDER BY ts)) > 86400000000
                    THEN 1 ELSE 0 END AS brk
  FROM t WHERE title IS NOT NULL AND title <> '' AND ts IS NOT NULL
), s AS (
  SELECT title, ts, sum(brk) OVER (PARTITION BY title ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g
)
SELECT title, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS rows
FROM s GROUP BY title, sid
