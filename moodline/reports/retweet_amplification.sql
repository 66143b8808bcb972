WITH audiences AS (
    SELECT original_id, coalesce(sum(followers), 0)::BIGINT AS reach
    FROM (SELECT retweet_of_id AS original_id, max(followers_count) AS followers
          FROM results GROUP BY retweet_of_id, user_id)
    GROUP BY original_id
)
SELECT original_id, count(*) AS retweets,
    count(*) FILTER (r.sentiment = 'negative') AS negative_retweets,
    count(DISTINCT r.user_id) AS retweeters, reach, o.sentiment AS original_sentiment,
    sum((r.created_at BETWEEN o.created_at AND o.created_at + INTERVAL 1 HOUR)::INT)::BIGINT
        AS first_hour_retweets
FROM results r JOIN audiences ON original_id = r.retweet_of_id
LEFT JOIN results o ON o.tweet_id = original_id
GROUP BY original_id, reach, o.sentiment
