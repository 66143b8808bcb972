WITH firsts AS (
    SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at) = 1
),
complaints AS (
    SELECT * FROM firsts JOIN scores USING (tweet_text)
    WHERE lang = 'en' AND retweet_of_id IS NULL AND sentiment = 'negative'
)
SELECT c.tweet_id, c.user_id, c.created_at, count(r.tweet_id) AS responses,
    min(r.created_at) AS first_response_at
FROM complaints c LEFT JOIN firsts r
    ON r.reply_to_id = c.tweet_id AND r.user_id <> c.user_id
    AND r.created_at BETWEEN c.created_at AND c.created_at + INTERVAL 1 HOUR
GROUP BY ALL
