-- Stored labels against the label each stored score implies.
SELECT sentiment_label,
       CASE WHEN CAST(sentiment_score AS DOUBLE) >= 0.05 THEN 'positive'
            WHEN CAST(sentiment_score AS DOUBLE) <= -0.05 THEN 'negative'
            WHEN sentiment_score IS NOT NULL THEN 'neutral' END AS expected_label,
       CAST(count(*) AS BIGINT) AS headlines
FROM news_sentiment GROUP BY ALL
