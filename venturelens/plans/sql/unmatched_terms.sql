-- The fifty words in most distinct titles that the lexicon lacks.
WITH t AS (SELECT DISTINCT title FROM raw_headlines WHERE title IS NOT NULL),
w AS (SELECT DISTINCT title, unnest(regexp_extract_all(lower(title), '[A-Za-z0-9'']+')) AS word FROM t),
c AS (SELECT word, count(*) AS titles FROM w WHERE length(word) >= 3 AND word NOT IN (SELECT token FROM lexicon) GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY titles DESC, word COLLATE "C") AS INTEGER) AS rank, word, CAST(titles AS BIGINT) AS titles
FROM c ORDER BY titles DESC, word COLLATE "C" LIMIT 50
