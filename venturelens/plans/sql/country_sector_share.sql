-- Each cell's share of its country's funding.
WITH cells AS (
  SELECT sector, country_code, count(DISTINCT name) AS startup_count,
         sum(funding_total_usd) AS total_funding,
         CAST(round(CAST(avg(funding_total_usd) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_funding
  FROM startup_funding
  WHERE country_code IS NOT NULL AND country_code <> '' AND sector IS NOT NULL AND funding_total_usd > 0
  GROUP BY sector, country_code
)
SELECT country_code, sector, total_funding,
       total_funding / sum(total_funding) OVER (PARTITION BY country_code) * 100.0 AS share_pct
FROM cells
