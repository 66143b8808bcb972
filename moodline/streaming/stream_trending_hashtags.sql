WITH uses AS (
    SELECT date_trunc('hour', arrived_at) AS hour_start, tweet_id, sentiment,
        translate(unnest(hashtags), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS hashtag
    FROM scored_messages
),
counts AS (
    SELECT hour_start, hashtag, count(DISTINCT tweet_id) AS n,
        count(DISTINCT tweet_id) FILTER (sentiment = 'negative') AS negative
    FROM uses WHERE hashtag <> '' GROUP BY ALL
),
rising AS (
    SELECT c.*, c.n - coalesce(b.n, 0) AS growth
    FROM counts c LEFT JOIN counts b
        ON b.hashtag = c.hashtag AND b.hour_start = c.hour_start - INTERVAL 1 HOUR
)
SELECT hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY growth DESC, n DESC, hashtag))::INT AS place,
    hashtag, n AS tweets, negative, growth
FROM rising WHERE growth > 0 QUALIFY place <= 5
