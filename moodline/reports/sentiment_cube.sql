WITH dimensions AS (
    SELECT tweet_day::VARCHAR AS d, coalesce(client_app, '(none)') AS c,
        CASE WHEN retweet_of_id IS NOT NULL THEN 'retweet'
             WHEN reply_to_id IS NOT NULL THEN 'reply' ELSE 'original' END AS k,
        user_id, sentiment
    FROM results
)
SELECT grouping(d, c, k)::INT AS totalled, coalesce(d, '(all)') AS tweet_day,
    coalesce(c, '(all)') AS client_app, coalesce(k, '(all)') AS kind,
    count(*) AS tweets, count(DISTINCT user_id) AS authors,
    count(*) FILTER (sentiment = 'positive') AS positive, positive / count(*) AS positive_share
FROM dimensions GROUP BY CUBE (d, c, k) HAVING count(*) > 0
