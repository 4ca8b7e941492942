-- Rows failing each funding data rule, and rows valid for the report.
WITH f AS (SELECT * FROM startup_funding), c AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE name IS NULL) AS null_name,
    count(*) FILTER (WHERE sector IS NULL) AS null_sector,
    count(*) FILTER (WHERE country_code IS NULL) AS null_country,
    count(*) FILTER (WHERE country_code = '') AS empty_country,
    count(*) FILTER (WHERE funding_total_usd IS NULL) AS null_funding,
    count(*) FILTER (WHERE funding_total_usd <= 0) AS nonpositive_funding,
    count(*) FILTER (WHERE founded_year IS NULL) AS null_year,
    count(*) FILTER (WHERE founded_year < 1900 OR founded_year > 2024) AS year_out_of_range,
    count(*) FILTER (WHERE seed < 0 OR round_a < 0 OR round_b < 0 OR round_c < 0 OR round_d < 0) AS negative_stage,
    count(*) FILTER (WHERE country_code IS NOT NULL AND country_code <> '' AND sector IS NOT NULL
                       AND funding_total_usd > 0) AS valid_for_report
  FROM f
), d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM f))
SELECT rule, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 'null_name' AS rule, null_name AS rows FROM c
  UNION ALL SELECT 'null_sector', null_sector FROM c
  UNION ALL SELECT 'null_country', null_country FROM c
  UNION ALL SELECT 'empty_country', empty_country FROM c
  UNION ALL SELECT 'null_funding', null_funding FROM c
  UNION ALL SELECT 'nonpositive_funding', nonpositive_funding FROM c
  UNION ALL SELECT 'null_year', null_year FROM c
  UNION ALL SELECT 'year_out_of_range', year_out_of_range FROM c
  UNION ALL SELECT 'negative_stage', negative_stage FROM c
  UNION ALL SELECT 'repeated_row', c.total - d.n FROM c, d
  UNION ALL SELECT 'valid_for_report', valid_for_report FROM c
)
