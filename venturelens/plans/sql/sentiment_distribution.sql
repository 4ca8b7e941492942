-- Headline count and mean score per stored label.
SELECT sentiment_label, CAST(count(*) AS BIGINT) AS headline_count,
       CAST(round(CAST(avg(CAST(sentiment_score AS DOUBLE)) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS avg_score
FROM news_sentiment GROUP BY sentiment_label
