-- Names of valid records found in more than one sector-country cell.
SELECT name, CAST(count(DISTINCT (sector, country_code)) AS BIGINT) AS cells,
       CAST(count(*) AS BIGINT) AS rows, sum(funding_total_usd) AS total_funding
FROM startup_funding
WHERE country_code IS NOT NULL AND country_code <> '' AND sector IS NOT NULL
  AND funding_total_usd > 0 AND name IS NOT NULL
GROUP BY name HAVING count(DISTINCT (sector, country_code)) > 1
