-- Each label's share of all headlines, in percent.
SELECT sentiment_label, CAST(count(*) AS BIGINT) AS headline_count,
       count(*) * 100.0 / sum(count(*)) OVER () AS share_pct
FROM news_sentiment GROUP BY sentiment_label
