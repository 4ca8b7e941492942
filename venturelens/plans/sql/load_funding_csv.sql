-- Typed funding rows from raw export text.
SELECT line_no,
       CASE WHEN regexp_replace(name, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '' THEN NULL ELSE regexp_replace(name, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS name,
       CASE WHEN m IS NULL OR m = '' THEN NULL ELSE CASE
  WHEN contains(lower(m), 'tech') OR contains(lower(m), 'software') OR contains(lower(m), 'ai') OR contains(lower(m), 'artificial intelligence') OR contains(lower(m), 'cloud') OR contains(lower(m), 'cybersecurity') OR contains(lower(m), 'semiconductor') OR contains(lower(m), 'startup') OR contains(lower(m), 'machine learning') OR contains(lower(m), 'deep learning') OR contains(lower(m), 'saas') OR contains(lower(m), 'api') THEN 'Technology'
  WHEN contains(lower(m), 'fintech') OR contains(lower(m), 'payments') OR contains(lower(m), 'banking') OR contains(lower(m), 'crypto') OR contains(lower(m), 'blockchain') OR contains(lower(m), 'lending') OR contains(lower(m), 'insurtech') OR contains(lower(m), 'neobank') OR contains(lower(m), 'defi') OR contains(lower(m), 'bitcoin') OR contains(lower(m), 'investment') OR contains(lower(m), 'fund') OR contains(lower(m), 'capital') OR contains(lower(m), 'ipo') THEN 'Fintech'
  WHEN contains(lower(m), 'health') OR contains(lower(m), 'biotech') OR contains(lower(m), 'pharma') OR contains(lower(m), 'medical') OR contains(lower(m), 'clinical') OR contains(lower(m), 'drug') OR contains(lower(m), 'hospital') OR contains(lower(m), 'wellness') OR contains(lower(m), 'medtech') OR contains(lower(m), 'genomics') THEN 'Healthcare'
  WHEN contains(lower(m), 'retail') OR contains(lower(m), 'ecommerce') OR contains(lower(m), 'consumer') OR contains(lower(m), 'fashion') OR contains(lower(m), 'food') OR contains(lower(m), 'beverage') OR contains(lower(m), 'marketplace') OR contains(lower(m), 'd2c') OR contains(lower(m), 'brand') THEN 'Consumer & Retail'
  WHEN contains(lower(m), 'edtech') OR contains(lower(m), 'education') OR contains(lower(m), 'learning') OR contains(lower(m), 'university') OR contains(lower(m), 'school') OR contains(lower(m), 'training') OR contains(lower(m), 'skills') OR contains(lower(m), 'upskilling') OR contains(lower(m), 'mooc') THEN 'Education'
  WHEN contains(lower(m), 'cleantech') OR contains(lower(m), 'climate') OR contains(lower(m), 'solar') OR contains(lower(m), 'renewable') OR contains(lower(m), 'energy') OR contains(lower(m), 'sustainability') OR contains(lower(m), 'ev') OR contains(lower(m), 'battery') OR contains(lower(m), 'carbon') OR contains(lower(m), 'green') THEN 'CleanTech'
  WHEN contains(lower(m), 'media') OR contains(lower(m), 'entertainment') OR contains(lower(m), 'gaming') OR contains(lower(m), 'streaming') OR contains(lower(m), 'content') OR contains(lower(m), 'music') OR contains(lower(m), 'film') OR contains(lower(m), 'podcast') OR contains(lower(m), 'creator') OR contains(lower(m), 'metaverse') THEN 'Media & Entertainment'
  ELSE 'Other' END END AS sector,
       CASE WHEN upper(regexp_replace(country_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = '' THEN NULL ELSE upper(regexp_replace(country_code, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END AS country_code,
       CASE WHEN regexp_matches(replace(regexp_replace(regexp_replace(funding_total_usd, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^\$', ''), ',', ''), '^[0-9]+(\.[0-9]+)?$') THEN CAST(replace(regexp_replace(regexp_replace(funding_total_usd, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^\$', ''), ',', '') AS DOUBLE) END AS funding_total_usd,
       coalesce(CASE WHEN regexp_matches(regexp_replace(founded_year, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[0-9]+(\.0)?$') THEN try_cast(regexp_replace(regexp_replace(founded_year, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\.0$', '') AS INTEGER) END, CAST(year(coalesce(CASE WHEN regexp_matches(regexp_replace(founded_at, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(regexp_replace(founded_at, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '%Y-%m-%d') END, CASE WHEN regexp_matches(regexp_replace(founded_at, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN try_strptime(regexp_replace(founded_at, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '%m/%d/%Y') END, CASE WHEN regexp_matches(regexp_replace(founded_at, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}$') THEN try_strptime(regexp_replace(founded_at, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') || '-01', '%Y-%m-%d') END)) AS INTEGER)) AS founded_year,
       CASE WHEN regexp_matches(replace(regexp_replace(regexp_replace(seed, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^\$', ''), ',', ''), '^[0-9]+(\.[0-9]+)?$') THEN CAST(replace(regexp_replace(regexp_replace(seed, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^\$', ''), ',', '') AS DOUBLE) END AS seed, CASE WHEN regexp_matches(replace(regexp_replace(regexp_replace(round_a, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^\$', ''), ',', ''), '^[0-9]+(\.[0-9]+)?$') THEN CAST(replace(regexp_replace(regexp_replace(round_a, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^\$', ''), ',', '') AS DOUBLE) END AS round_a, CASE WHEN regexp_matches(replace(regexp_replace(regexp_replace(round_b, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^\$', ''), ',', ''), '^[0-9]+(\.[0-9]+)?$') THEN CAST(replace(regexp_replace(regexp_replace(round_b, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^\$', ''), ',', '') AS DOUBLE) END AS round_b,
       CASE WHEN regexp_matches(replace(regexp_replace(regexp_replace(round_c, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^\$', ''), ',', ''), '^[0-9]+(\.[0-9]+)?$') THEN CAST(replace(regexp_replace(regexp_replace(round_c, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^\$', ''), ',', '') AS DOUBLE) END AS round_c, CASE WHEN regexp_matches(replace(regexp_replace(regexp_replace(round_d, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^\$', ''), ',', ''), '^[0-9]+(\.[0-9]+)?$') THEN CAST(replace(regexp_replace(regexp_replace(round_d, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^\$', ''), ',', '') AS DOUBLE) END AS round_d
FROM (SELECT *, regexp_replace(market, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS m FROM funding_raw)
