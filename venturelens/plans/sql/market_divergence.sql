-- Sectors with news ranked on sentiment and funding, emerging ones flagged.
WITH cells AS (
  SELECT sector, country_code, count(DISTINCT name) AS startup_count,
         sum(funding_total_usd) AS total_funding,
         CAST(round(CAST(avg(funding_total_usd) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_funding
  FROM startup_funding
  WHERE country_code IS NOT NULL AND country_code <> '' AND sector IS NOT NULL AND funding_total_usd > 0
  GROUP BY sector, country_code
), rollup AS (
  SELECT sector, CAST(sum(startup_count) AS BIGINT) AS startup_count,
         sum(total_funding) AS total_funding, avg(avg_funding) AS avg_funding
  FROM cells WHERE sector <> 'Other' GROUP BY sector
), news AS (
  SELECT sector, count(*) AS headlines, avg(CAST(sentiment_score AS DOUBLE)) AS mean_score,
         round_even((count(*) FILTER (WHERE sentiment_label = 'positive')
                     - count(*) FILTER (WHERE sentiment_label = 'negative')) * 100.0 / count(*), 2) AS isi
  FROM (SELECT CASE
  WHEN contains(lower(coalesce(title, '') || ' '), 'tech') OR contains(lower(coalesce(title, '') || ' '), 'software') OR contains(lower(coalesce(title, '') || ' '), 'ai') OR contains(lower(coalesce(title, '') || ' '), 'artificial intelligence') OR contains(lower(coalesce(title, '') || ' '), 'cloud') OR contains(lower(coalesce(title, '') || ' '), 'cybersecurity') OR contains(lower(coalesce(title, '') || ' '), 'semiconductor') OR contains(lower(coalesce(title, '') || ' '), 'startup') OR contains(lower(coalesce(title, '') || ' '), 'machine learning') OR contains(lower(coalesce(title, '') || ' '), 'deep learning') OR contains(lower(coalesce(title, '') || ' '), 'saas') OR contains(lower(coalesce(title, '') || ' '), 'api') THEN 'Technology'
  WHEN contains(lower(coalesce(title, '') || ' '), 'fintech') OR contains(lower(coalesce(title, '') || ' '), 'payments') OR contains(lower(coalesce(title, '') || ' '), 'banking') OR contains(lower(coalesce(title, '') || ' '), 'crypto') OR contains(lower(coalesce(title, '') || ' '), 'blockchain') OR contains(lower(coalesce(title, '') || ' '), 'lending') OR contains(lower(coalesce(title, '') || ' '), 'insurtech') OR contains(lower(coalesce(title, '') || ' '), 'neobank') OR contains(lower(coalesce(title, '') || ' '), 'defi') OR contains(lower(coalesce(title, '') || ' '), 'bitcoin') OR contains(lower(coalesce(title, '') || ' '), 'investment') OR contains(lower(coalesce(title, '') || ' '), 'fund') OR contains(lower(coalesce(title, '') || ' '), 'capital') OR contains(lower(coalesce(title, '') || ' '), 'ipo') THEN 'Fintech'
  WHEN contains(lower(coalesce(title, '') || ' '), 'health') OR contains(lower(coalesce(title, '') || ' '), 'biotech') OR contains(lower(coalesce(title, '') || ' '), 'pharma') OR contains(lower(coalesce(title, '') || ' '), 'medical') OR contains(lower(coalesce(title, '') || ' '), 'clinical') OR contains(lower(coalesce(title, '') || ' '), 'drug') OR contains(lower(coalesce(title, '') || ' '), 'hospital') OR contains(lower(coalesce(title, '') || ' '), 'wellness') OR contains(lower(coalesce(title, '') || ' '), 'medtech') OR contains(lower(coalesce(title, '') || ' '), 'genomics') THEN 'Healthcare'
  WHEN contains(lower(coalesce(title, '') || ' '), 'retail') OR contains(lower(coalesce(title, '') || ' '), 'ecommerce') OR contains(lower(coalesce(title, '') || ' '), 'consumer') OR contains(lower(coalesce(title, '') || ' '), 'fashion') OR contains(lower(coalesce(title, '') || ' '), 'food') OR contains(lower(coalesce(title, '') || ' '), 'beverage') OR contains(lower(coalesce(title, '') || ' '), 'marketplace') OR contains(lower(coalesce(title, '') || ' '), 'd2c') OR contains(lower(coalesce(title, '') || ' '), 'brand') THEN 'Consumer & Retail'
  WHEN contains(lower(coalesce(title, '') || ' '), 'edtech') OR contains(lower(coalesce(title, '') || ' '), 'education') OR contains(lower(coalesce(title, '') || ' '), 'learning') OR contains(lower(coalesce(title, '') || ' '), 'university') OR contains(lower(coalesce(title, '') || ' '), 'school') OR contains(lower(coalesce(title, '') || ' '), 'training') OR contains(lower(coalesce(title, '') || ' '), 'skills') OR contains(lower(coalesce(title, '') || ' '), 'upskilling') OR contains(lower(coalesce(title, '') || ' '), 'mooc') THEN 'Education'
  WHEN contains(lower(coalesce(title, '') || ' '), 'cleantech') OR contains(lower(coalesce(title, '') || ' '), 'climate') OR contains(lower(coalesce(title, '') || ' '), 'solar') OR contains(lower(coalesce(title, '') || ' '), 'renewable') OR contains(lower(coalesce(title, '') || ' '), 'energy') OR contains(lower(coalesce(title, '') || ' '), 'sustainability') OR contains(lower(coalesce(title, '') || ' '), 'ev') OR contains(lower(coalesce(title, '') || ' '), 'battery') OR contains(lower(coalesce(title, '') || ' '), 'carbon') OR contains(lower(coalesce(title, '') || ' '), 'green') THEN 'CleanTech'
  WHEN contains(lower(coalesce(title, '') || ' '), 'media') OR contains(lower(coalesce(title, '') || ' '), 'entertainment') OR contains(lower(coalesce(title, '') || ' '), 'gaming') OR contains(lower(coalesce(title, '') || ' '), 'streaming') OR contains(lower(coalesce(title, '') || ' '), 'content') OR contains(lower(coalesce(title, '') || ' '), 'music') OR contains(lower(coalesce(title, '') || ' '), 'film') OR contains(lower(coalesce(title, '') || ' '), 'podcast') OR contains(lower(coalesce(title, '') || ' '), 'creator') OR contains(lower(coalesce(title, '') || ' '), 'metaverse') THEN 'Media & Entertainment'
  ELSE 'Other' END AS sector, sentiment_score, sentiment_label FROM news_sentiment)
  GROUP BY sector
), joined AS (
  SELECT r.sector, r.startup_count, r.total_funding, r.avg_funding,
         CAST(coalesce(n.headlines, 0) AS BIGINT) AS headlines, n.mean_score, n.isi
  FROM rollup r LEFT JOIN news n ON n.sector = r.sector
), s AS (SELECT * FROM joined WHERE headlines > 0), ranked AS (
  SELECT sector, mean_score, total_funding,
         CAST(rank() OVER (ORDER BY mean_score DESC) AS INTEGER) AS sentiment_rank,
         CAST(rank() OVER (ORDER BY total_funding DESC) AS INTEGER) AS funding_rank,
         (SELECT median(mean_score) FROM s) AS ms, (SELECT median(total_funding) FROM s) AS mf
  FROM s
)
SELECT sector, mean_score, total_funding, sentiment_rank, funding_rank,
       CAST(sentiment_rank - funding_rank AS INTEGER) AS divergence,
       mean_score > ms AND total_funding < mf AS is_emerging
FROM ranked
