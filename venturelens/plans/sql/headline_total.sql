-- Rows of the scored table.
SELECT CAST(count(*) AS BIGINT) AS total FROM news_sentiment
