-- Five best-funded names per sector among valid records.
WITH per_name AS (
  SELECT sector, name, sum(funding_total_usd) AS total_funding
  FROM startup_funding
  WHERE country_code IS NOT NULL AND country_code <> '' AND sector IS NOT NULL
    AND funding_total_usd > 0 AND name IS NOT NULL
  GROUP BY sector, name
), ranked AS (
  SELECT sector, CAST(row_number() OVER (PARTITION BY sector
           ORDER BY total_funding DESC, name COLLATE "C") AS INTEGER) AS rank, name, total_funding
  FROM per_name
)
SELECT * FROM ranked WHERE rank <= 5
