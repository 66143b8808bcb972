WITH marked AS (
    SELECT *, coalesce(created_at > lag(created_at) OVER in_order + INTERVAL 30 MINUTE, true) AS is_new
    FROM first_results WINDOW in_order AS (PARTITION BY user_id ORDER BY created_at, tweet_id)
),
numbered AS (
    SELECT *, count_if(is_new) OVER (PARTITION BY user_id ORDER BY created_at, tweet_id) AS session_no
    FROM marked
)
SELECT user_id, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS tweets,
    count(*) FILTER (sentiment = 'negative') AS negative,
    arg_min(sentiment, (created_at, tweet_id)) AS first_sentiment,
    arg_max(sentiment, (created_at, tweet_id)) AS last_sentiment
FROM numbered GROUP BY user_id, session_no
