WITH matched AS (
    SELECT *, count(DISTINCT tweet_id) OVER (PARTITION BY tweet_day) AS day_tweets
    FROM results JOIN term_matches USING (tweet_text)
)
SELECT term, tweet_day, count(*) AS tweets,
    count(*) FILTER (sentiment = 'positive') AS positive,
    count(*) FILTER (sentiment = 'negative') AS negative,
    avg(positive_score) FILTER (n_tokens > 0) AS mean_positive_score,
    avg(negative_score) FILTER (n_tokens > 0) AS mean_negative_score,
    count(*) / any_value(day_tweets) AS share_of_voice
FROM matched GROUP BY term, tweet_day
