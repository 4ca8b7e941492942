-- How often each rater's valid ratings equal the URL's clear majority.
WITH votes AS (SELECT url, label, count(*) AS n FROM (SELECT * FROM headline_ratings WHERE label IN ('positive', 'neutral', 'negative') AND url IS NOT NULL) GROUP BY url, label),
ranked AS (SELECT url, label, n, row_number() OVER (PARTITION BY url ORDER BY n DESC) AS rn,
                  count(*) OVER (PARTITION BY url, n) AS ties, max(n) OVER (PARTITION BY url) AS top,
                  sum(n) OVER (PARTITION BY url) AS total FROM votes),
majority AS (SELECT url, CAST(total AS BIGINT) AS ratings,
                    CASE WHEN ties > 1 THEN NULL ELSE label END AS majority, CAST(top AS BIGINT) AS support
             FROM ranked WHERE rn = 1),
counted AS (SELECT url, majority FROM majority WHERE ratings >= 2 AND majority IS NOT NULL)
SELECT r.rater_id, CAST(count(c.url) AS BIGINT) AS rated,
       CAST(count(*) FILTER (WHERE c.url IS NOT NULL AND r.label = c.majority) AS BIGINT) AS agree,
       CASE WHEN count(c.url) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE c.url IS NOT NULL AND r.label = c.majority) / count(c.url) END AS agreement
FROM (SELECT * FROM headline_ratings WHERE label IN ('positive', 'neutral', 'negative') AND url IS NOT NULL) r LEFT JOIN counted c ON r.url = c.url GROUP BY r.rater_id
