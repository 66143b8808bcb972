WITH leaning AS (
    SELECT *, (positive_hits - negative_hits) / n_tokens AS net_score
    FROM results WHERE retweet_of_id IS NULL AND positive_hits <> negative_hits
)
SELECT tweet_day, sentiment AS side,
    (row_number() OVER (PARTITION BY tweet_day, sentiment ORDER BY abs(net_score) DESC, tweet_id))::INT
        AS place,
    tweet_id, tweet_text, net_score
FROM leaning QUALIFY place <= 10
