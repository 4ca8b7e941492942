-- Funnel stages as percentages of Seed.
WITH c AS (
  SELECT count(*) FILTER (WHERE seed > 0) AS s0, count(*) FILTER (WHERE round_a > 0) AS s1,
         count(*) FILTER (WHERE round_b > 0) AS s2, count(*) FILTER (WHERE round_c > 0) AS s3,
         count(*) FILTER (WHERE round_d > 0) AS s4
  FROM startup_funding
), funnel AS (
  SELECT 1 AS stage_order, 'Seed' AS stage, s0 AS companies FROM c
  UNION ALL SELECT 2, 'Series A', s1 FROM c
  UNION ALL SELECT 3, 'Series B', s2 FROM c
  UNION ALL SELECT 4, 'Series C', s3 FROM c
  UNION ALL SELECT 5, 'Series D', s4 FROM c
)
SELECT CAST(stage_order AS INTEGER) AS stage_order, stage, CAST(companies AS BIGINT) AS companies,
       CASE WHEN (SELECT s0 FROM c) = 0 THEN NULL
            ELSE companies * 100.0 / (SELECT s0 FROM c) END AS pct_of_seed
FROM funnel
