WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at, tweet_id) AS n,
        row_number() OVER (PARTITION BY user_id, sentiment ORDER BY created_at, tweet_id) AS same
    FROM results
),
in_runs AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, sentiment, n - same) AS run_length FROM numbered
)
SELECT user_id, arg_max(screen_name, n) FILTER (screen_name IS NOT NULL) AS screen_name,
    count(*) AS tweets, count(*) FILTER (sentiment = 'negative') AS negative,
    count(DISTINCT tweet_day) AS active_days, count(DISTINCT (sentiment, n - same)) - 1 AS flips,
    max(if(sentiment = 'negative', run_length, 0)) AS longest_negative_run,
    arg_max(sentiment, n) AS last_sentiment
FROM in_runs GROUP BY user_id
