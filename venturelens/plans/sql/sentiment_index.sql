-- Investor Sentiment Index: net share of positive over negative headlines.
WITH c AS (
  SELECT count(*) FILTER (WHERE sentiment_label = 'positive') AS p,
         count(*) FILTER (WHERE sentiment_label = 'negative') AS n, count(*) AS t
  FROM news_sentiment
), i AS (
  SELECT CASE WHEN t = 0 THEN 0.0 ELSE round_even((p - n) * 100.0 / t, 2) END AS isi FROM c
)
SELECT isi, CASE WHEN isi > 5 THEN 'Bullish' WHEN isi < -5 THEN 'Bearish' ELSE 'Neutral' END AS isi_label
FROM i
