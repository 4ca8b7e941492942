-- Majority label and support per rated URL.
WITH votes AS (SELECT url, label, count(*) AS n FROM (SELECT * FROM headline_ratings WHERE label IN ('positive', 'neutral', 'negative') AND url IS NOT NULL) GROUP BY url, label),
ranked AS (SELECT url, label, n, row_number() OVER (PARTITION BY url ORDER BY n DESC) AS rn,
                  count(*) OVER (PARTITION BY url, n) AS ties, max(n) OVER (PARTITION BY url) AS top,
                  sum(n) OVER (PARTITION BY url) AS total FROM votes),
majority AS (SELECT url, CAST(total AS BIGINT) AS ratings,
                    CASE WHEN ties > 1 THEN NULL ELSE label END AS majority, CAST(top AS BIGINT) AS support
             FROM ranked WHERE rn = 1)
SELECT url, ratings, majority, support FROM majority
