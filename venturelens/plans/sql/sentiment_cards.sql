-- Count and mean score of each label in fixed slots.
WITH d AS (
  SELECT sentiment_label, count(*) AS c,
         CAST(round(CAST(avg(CAST(sentiment_score AS DOUBLE)) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS a
  FROM news_sentiment GROUP BY sentiment_label
)
SELECT CAST(max(c) FILTER (WHERE sentiment_label = 'positive') AS BIGINT) AS positive_count,
       max(a) FILTER (WHERE sentiment_label = 'positive') AS positive_avg,
       CAST(max(c) FILTER (WHERE sentiment_label = 'neutral') AS BIGINT) AS neutral_count,
       max(a) FILTER (WHERE sentiment_label = 'neutral') AS neutral_avg,
       CAST(max(c) FILTER (WHERE sentiment_label = 'negative') AS BIGINT) AS negative_count,
       max(a) FILTER (WHERE sentiment_label = 'negative') AS negative_avg
FROM d
