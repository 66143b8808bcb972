WITH RECURSIVE partners AS MATERIALIZED (
    SELECT user_id AS a, reply_to_user_id AS b FROM tweets WHERE user_id <> reply_to_user_id
    INTERSECT SELECT reply_to_user_id, user_id FROM tweets
),
reached(user_id, origin) AS (
    SELECT a, a FROM partners GROUP BY a HAVING a < min(b)
    UNION SELECT b, origin FROM reached JOIN partners ON a = user_id WHERE origin < b
),
members AS (SELECT user_id, min(origin) AS circle_id FROM reached GROUP BY user_id),
circles AS (
    SELECT circle_id, count(DISTINCT user_id) AS circle_size, count(tweet_id) AS circle_tweets,
        avg((sentiment = 'negative')::INT) AS circle_negative_share
    FROM members LEFT JOIN results USING (user_id) GROUP BY circle_id
)
SELECT * FROM members JOIN circles USING (circle_id)
