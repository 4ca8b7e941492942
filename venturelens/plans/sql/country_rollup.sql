-- Cells of the default sector choice rolled up per country.
WITH cells AS (
  SELECT sector, country_code, count(DISTINCT name) AS startup_count,
         sum(funding_total_usd) AS total_funding,
         CAST(round(CAST(avg(funding_total_usd) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_funding
  FROM startup_funding
  WHERE country_code IS NOT NULL AND country_code <> '' AND sector IS NOT NULL AND funding_total_usd > 0
  GROUP BY sector, country_code
)
SELECT country_code, CAST(sum(startup_count) AS BIGINT) AS startup_count,
       sum(total_funding) AS total_funding,
       CASE WHEN sum(total_funding) > 0 THEN log10(sum(total_funding)) ELSE 0.0 END AS log_funding
FROM cells WHERE sector <> 'Other' GROUP BY country_code
