-- Rows published more than two days before their run, or after it.
WITH parsed AS (
  SELECT batch_id, pos, source, ingested_at, t,
         CASE WHEN t IS NULL OR t = '' THEN NULL ELSE coalesce(CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$') AND NOT starts_with(t, '0000') THEN timezone('UTC', try_cast(t AS TIMESTAMPTZ)) END, CASE WHEN regexp_matches(t, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun), [0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} GMT$') THEN try_strptime(substr(t, 6), '%d %b %Y %H:%M:%S GMT') END) END AS published_ts,
         CASE WHEN t IS NULL OR t = '' THEN 'missing'
              WHEN coalesce(CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$') AND NOT starts_with(t, '0000') THEN timezone('UTC', try_cast(t AS TIMESTAMPTZ)) END, CASE WHEN regexp_matches(t, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun), [0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} GMT$') THEN try_strptime(substr(t, 6), '%d %b %Y %H:%M:%S GMT') END) IS NULL THEN 'invalid' ELSE 'ok' END AS status
  FROM (SELECT batch_id, pos, source, ingested_at, regexp_replace(published_at, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t FROM (SELECT DISTINCT batch_id, pos, title, description, sector, published_at, ingested_at, source, url FROM raw_headlines))
), lags AS (
  SELECT batch_id, pos, source,
         (epoch_us(CASE WHEN regexp_matches(ingested_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$') AND NOT starts_with(ingested_at, '0000') THEN timezone('UTC', try_cast(ingested_at AS TIMESTAMPTZ)) END) - epoch_us(published_ts)) / 3600000000.0 AS lag_hours
  FROM parsed WHERE status = 'ok' AND CASE WHEN regexp_matches(ingested_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$') AND NOT starts_with(ingested_at, '0000') THEN timezone('UTC', try_cast(ingested_at AS TIMESTAMPTZ)) END IS NOT NULL
)
SELECT batch_id, pos, lag_hours, CASE WHEN lag_hours > 48 THEN 'late' ELSE 'future' END AS kind
FROM lags WHERE lag_hours > 48 OR lag_hours < 0
