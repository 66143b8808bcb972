WITH thirds AS (
    SELECT user_id, tweet_id, received_at AS alert_at, lag(tweet_id, 2) OVER in_order AS first_tweet_id
    FROM first_results WINDOW in_order AS (PARTITION BY user_id ORDER BY received_at, tweet_id)
    QUALIFY sentiment = 'negative' AND lag(sentiment, 1) OVER in_order = 'negative'
        AND lag(sentiment, 2) OVER in_order = 'negative'
        AND lag(sentiment, 3) OVER in_order IS DISTINCT FROM 'negative'
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY alert_at, tweet_id) AS alert_no,
    tweet_id, alert_at, first_tweet_id
FROM thirds
