WITH weighed AS (
    SELECT tweet_day, user_id, (sentiment = 'positive')::INT AS is_positive,
        count(*) OVER (PARTITION BY tweet_day, user_id) AS own_tweets
    FROM results
)
SELECT tweet_day, count(*) AS tweets, count(DISTINCT user_id) AS authors,
    avg(is_positive) AS positive_share,
    sum(is_positive / own_tweets) / authors AS author_positive_share,
    max(own_tweets) / count(*) AS top_author_share
FROM weighed GROUP BY tweet_day
