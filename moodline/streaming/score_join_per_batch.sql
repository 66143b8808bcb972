WITH records AS (
    SELECT time_bucket(INTERVAL 2 SECOND, arrived_at) AS batch_start, * FROM scored_messages
)
SELECT batch_start, tweet_id, tweet_text, tweet_keywords, p.positive_score, n.negative_score,
    p.sentiment
FROM records p JOIN records n USING (batch_start, tweet_id, tweet_text, tweet_keywords)
