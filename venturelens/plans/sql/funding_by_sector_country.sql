-- Valid funding records rolled up per sector and country.
SELECT sector, country_code,
       CAST(count(DISTINCT name) AS BIGINT) AS startup_count,
       sum(funding_total_usd) AS total_funding,
       CAST(round(CAST(avg(funding_total_usd) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_funding,
       sum(seed) AS total_seed, sum(round_a) AS total_series_a, sum(round_b) AS total_series_b,
       sum(round_c) AS total_series_c, sum(round_d) AS total_series_d
FROM startup_funding
WHERE country_code IS NOT NULL AND country_code <> '' AND sector IS NOT NULL AND funding_total_usd > 0
GROUP BY sector, country_code
