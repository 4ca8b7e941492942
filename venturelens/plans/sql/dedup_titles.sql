-- First row per (run, stripped title).
SELECT batch_id, CAST(min(pos) AS INTEGER) AS pos, t AS title FROM (
  SELECT batch_id, pos, regexp_replace(title, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t FROM (SELECT DISTINCT batch_id, pos, title, description, sector, published_at, ingested_at, source, url FROM raw_headlines)
) WHERE t IS NOT NULL AND t <> '' GROUP BY batch_id, t
