WITH all_hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(created_at)), max(created_at), INTERVAL 1 HOUR))
        AS hour_start
    FROM results
),
counts AS (
    SELECT hour_start, count(tweet_id) AS tweets, count(*) FILTER (sentiment = 'positive') AS positive
    FROM all_hours LEFT JOIN results ON date_trunc('hour', created_at) = hour_start GROUP BY hour_start
)
SELECT *, positive / nullif(tweets, 0) AS positive_share,
    (sum(tweets) OVER last_day)::BIGINT AS trailing_tweets,
    sum(positive) OVER last_day / nullif(sum(tweets) OVER last_day, 0) AS trailing_share
FROM counts WINDOW last_day AS (ORDER BY hour_start ROWS 23 PRECEDING)
