-- Broad sector of every distinct landed row, by whole-word keywords.
SELECT batch_id, pos,
CASE
  WHEN regexp_matches(lower(coalesce(title, '') || ' ' || coalesce(description, '')), '(^|[^\p{L}\p{N}])(tech|software|ai|artificial intelligence|cloud|cybersecurity|semiconductor|startup|machine learning|deep learning|saas|api)([^\p{L}\p{N}]|$)') THEN 'Technology'
  WHEN regexp_matches(lower(coalesce(title, '') || ' ' || coalesce(description, '')), '(^|[^\p{L}\p{N}])(fintech|payments|banking|crypto|blockchain|lending|insurtech|neobank|defi|bitcoin|investment|fund|capital|ipo)([^\p{L}\p{N}]|$)') THEN 'Fintech'
  WHEN regexp_matches(lower(coalesce(title, '') || ' ' || coalesce(description, '')), '(^|[^\p{L}\p{N}])(health|biotech|pharma|medical|clinical|drug|hospital|wellness|medtech|genomics)([^\p{L}\p{N}]|$)') THEN 'Healthcare'
  WHEN regexp_matches(lower(coalesce(title, '') || ' ' || coalesce(description, '')), '(^|[^\p{L}\p{N}])(retail|ecommerce|consumer|fashion|food|beverage|marketplace|d2c|brand)([^\p{L}\p{N}]|$)') THEN 'Consumer & Retail'
  WHEN regexp_matches(lower(coalesce(title, '') || ' ' || coalesce(description, '')), '(^|[^\p{L}\p{N}])(edtech|education|learning|university|school|training|skills|upskilling|mooc)([^\p{L}\p{N}]|$)') THEN 'Education'
  WHEN regexp_matches(lower(coalesce(title, '') || ' ' || coalesce(description, '')), '(^|[^\p{L}\p{N}])(cleantech|climate|solar|renewable|energy|sustainability|ev|battery|carbon|green)([^\p{L}\p{N}]|$)') THEN 'CleanTech'
  WHEN regexp_matches(lower(coalesce(title, '') || ' ' || coalesce(description, '')), '(^|[^\p{L}\p{N}])(media|entertainment|gaming|streaming|content|music|film|podcast|creator|metaverse)([^\p{L}\p{N}]|$)') THEN 'Media & Entertainment'
  ELSE 'Other' END AS broad_sector
FROM (SELECT DISTINCT batch_id, pos, title, description, sector, published_at, ingested_at, source, url FROM raw_headlines)
