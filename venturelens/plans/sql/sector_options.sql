-- Sectors a report user can choose, numbered in code-point order.
WITH cells AS (
  SELECT sector, country_code, count(DISTINCT name) AS startup_count,
         sum(funding_total_usd) AS total_funding,
         CAST(round(CAST(avg(funding_total_usd) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_funding
  FROM startup_funding
  WHERE country_code IS NOT NULL AND country_code <> '' AND sector IS NOT NULL AND funding_total_usd > 0
  GROUP BY sector, country_code
)
SELECT sector, CAST(row_number() OVER (ORDER BY sector COLLATE "C") AS INTEGER) AS ordinal
FROM (SELECT DISTINCT sector FROM cells WHERE sector <> 'Other')
