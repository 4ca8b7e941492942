-- Per run, the hundred newest articles containing every search term.
WITH runs AS (SELECT DISTINCT ON (batch_id) * FROM news_payloads),
ok AS (
  SELECT batch_id, body FROM runs
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.articles') = 'ARRAY'
), arts AS (
  SELECT batch_id, pos, json_extract(body, '$.articles[' || pos || ']') AS a
  FROM (SELECT batch_id, body, unnest(range(CAST(json_array_length(body, '$.articles') AS BIGINT))) AS pos FROM ok)
), m AS (
  SELECT batch_id, CAST(pos AS INTEGER) AS pos, json_extract_string(a, '$.title') AS title,
         json_extract_string(a, '$.publishedAt') AS published_at,
         coalesce(CASE WHEN regexp_matches(regexp_replace(json_extract_string(a, '$.publishedAt'), '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$') AND NOT starts_with(regexp_replace(json_extract_string(a, '$.publishedAt'), '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '0000') THEN timezone('UTC', try_cast(regexp_replace(json_extract_string(a, '$.publishedAt'), '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS TIMESTAMPTZ)) END, CASE WHEN regexp_matches(regexp_replace(json_extract_string(a, '$.publishedAt'), '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun), [0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} GMT$') THEN try_strptime(substr(regexp_replace(json_extract_string(a, '$.publishedAt'), '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 6), '%d %b %Y %H:%M:%S GMT') END) AS ts,
         lower(coalesce(json_extract_string(a, '$.title'), '') || ' ' || coalesce(json_extract_string(a, '$.description'), '')) AS text
  FROM arts
), r AS (
  SELECT batch_id, pos, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY ts DESC NULLS LAST, pos) AS INTEGER) AS rank,
         title, published_at
  FROM m
  WHERE contains(text, 'startup') AND contains(text, 'funding') AND contains(text, 'venture')
    AND contains(text, 'capital') AND contains(text, 'investor') AND contains(text, 'series')
)
SELECT * FROM r WHERE rank <= 100
