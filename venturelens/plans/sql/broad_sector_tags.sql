-- Broad sector of every distinct landed row, by keyword substrings.
SELECT batch_id, pos,
CASE
  WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tech') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'software') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ai') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'artificial intelligence') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'cloud') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'cybersecurity') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'semiconductor') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'startup') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'machine learning') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'deep learning') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'saas') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'api') THEN 'Technology'
  WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'fintech') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'payments') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'banking') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'crypto') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'blockchain') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'lending') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'insurtech') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'neobank') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'defi') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'bitcoin') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'investment') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'fund') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'capital') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ipo') THEN 'Fintech'
  WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'health') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'biotech') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'pharma') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'medical') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'clinical') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'drug') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hospital') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'wellness') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'medtech') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'genomics') THEN 'Healthcare'
  WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'retail') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ecommerce') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'consumer') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'fashion') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'food') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'beverage') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'marketplace') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'd2c') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'brand') THEN 'Consumer & Retail'
  WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'edtech') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'education') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'learning') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'university') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'school') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'training') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'skills') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'upskilling') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'mooc') THEN 'Education'
  WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'cleantech') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'climate') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'solar') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'renewable') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'energy') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'sustainability') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ev') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'battery') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'carbon') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'green') THEN 'CleanTech'
  WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'media') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'entertainment') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'gaming') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'streaming') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'content') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'music') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'film') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'podcast') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'creator') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'metaverse') THEN 'Media & Entertainment'
  ELSE 'Other' END AS broad_sector
FROM (SELECT DISTINCT batch_id, pos, title, description, sector, published_at, ingested_at, source, url FROM raw_headlines)
