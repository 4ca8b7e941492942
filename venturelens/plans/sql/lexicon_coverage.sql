-- Distinct titles with at least one lexicon word.
WITH t AS (SELECT DISTINCT title FROM raw_headlines WHERE title IS NOT NULL),
w AS (SELECT DISTINCT title, unnest(regexp_extract_all(lower(title), '[A-Za-z0-9'']+')) AS word FROM t),
c AS (SELECT count(DISTINCT title) AS covered FROM w WHERE word IN (SELECT token FROM lexicon))
SELECT CAST((SELECT count(*) FROM t) AS BIGINT) AS titles, CAST(covered AS BIGINT) AS covered,
       CASE WHEN (SELECT count(*) FROM t) = 0 THEN NULL ELSE covered * 100.0 / (SELECT count(*) FROM t) END AS coverage_pct
FROM c
