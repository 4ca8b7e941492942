-- Headline funding figures of the default sector choice.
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
)
SELECT CAST(coalesce(sum(startup_count), 0) AS BIGINT) AS total_startups,
       coalesce(sum(total_funding), 0.0) AS total_funding,
       CASE WHEN coalesce(sum(startup_count), 0) = 0 THEN 0.0
            ELSE sum(total_funding) / sum(startup_count) END AS avg_deal_size
FROM rollup
