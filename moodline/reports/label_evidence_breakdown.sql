WITH counts AS (
    SELECT tweet_day,
        CASE WHEN n_tokens = 0 THEN 'no_tokens'
             WHEN positive_hits = 0 AND negative_hits = 0 THEN 'no_hits'
             WHEN positive_hits = negative_hits THEN 'tie'
             WHEN positive_hits > negative_hits THEN 'more_positive'
             ELSE 'more_negative' END AS evidence,
        sentiment, count(*) AS tweets
    FROM results GROUP BY ALL
)
SELECT *, tweets / sum(tweets) OVER (PARTITION BY tweet_day) AS share FROM counts
