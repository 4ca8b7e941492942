-- Fine sector of every distinct landed row, from the title alone.
SELECT batch_id, pos,
CASE
  WHEN contains(lower(coalesce(title, '')), 'software') OR contains(lower(coalesce(title, '')), 'app') OR contains(lower(coalesce(title, '')), 'saas') OR contains(lower(coalesce(title, '')), 'code') OR contains(lower(coalesce(title, '')), 'developer') OR contains(lower(coalesce(title, '')), 'platform') THEN 'software'
  WHEN contains(lower(coalesce(title, '')), 'biotech') OR contains(lower(coalesce(title, '')), 'genomics') OR contains(lower(coalesce(title, '')), 'crispr') OR contains(lower(coalesce(title, '')), 'therapeutics') OR contains(lower(coalesce(title, '')), 'bio') THEN 'biotech'
  WHEN contains(lower(coalesce(title, '')), 'mobile') OR contains(lower(coalesce(title, '')), 'ios') OR contains(lower(coalesce(title, '')), 'android') OR contains(lower(coalesce(title, '')), 'smartphone') OR contains(lower(coalesce(title, '')), 'app') THEN 'mobile'
  WHEN contains(lower(coalesce(title, '')), 'web') OR contains(lower(coalesce(title, '')), 'internet') OR contains(lower(coalesce(title, '')), 'website') OR contains(lower(coalesce(title, '')), 'online') THEN 'web'
  WHEN contains(lower(coalesce(title, '')), 'cleantech') OR contains(lower(coalesce(title, '')), 'solar') OR contains(lower(coalesce(title, '')), 'wind') OR contains(lower(coalesce(title, '')), 'climate') OR contains(lower(coalesce(title, '')), 'sustainability') OR contains(lower(coalesce(title, '')), 'green tech') THEN 'cleantech'
  WHEN contains(lower(coalesce(title, '')), 'ecommerce') OR contains(lower(coalesce(title, '')), 'retail') OR contains(lower(coalesce(title, '')), 'shop') OR contains(lower(coalesce(title, '')), 'marketplace') OR contains(lower(coalesce(title, '')), 'd2c') THEN 'ecommerce'
  WHEN contains(lower(coalesce(title, '')), 'medical') OR contains(lower(coalesce(title, '')), 'healthcare') OR contains(lower(coalesce(title, '')), 'healthtech') OR contains(lower(coalesce(title, '')), 'hospital') OR contains(lower(coalesce(title, '')), 'pharma') THEN 'medical'
  WHEN contains(lower(coalesce(title, '')), 'enterprise') OR contains(lower(coalesce(title, '')), 'b2b') OR contains(lower(coalesce(title, '')), 'corporate') OR contains(lower(coalesce(title, '')), 'cloud') OR contains(lower(coalesce(title, '')), 'infrastructure') THEN 'enterprise'
  ELSE 'other' END AS fine_sector
FROM (SELECT DISTINCT batch_id, pos, title, description, sector, published_at, ingested_at, source, url FROM raw_headlines)
