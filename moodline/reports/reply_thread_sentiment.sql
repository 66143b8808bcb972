WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT tweet_id, reply_to_id, user_id FROM tweets
    QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at DESC) = 1
),
tree(root_id, tweet_id, author, steps) AS (
    SELECT tweet_id, tweet_id, user_id, 0::BIGINT FROM nodes
    WHERE reply_to_id IS NULL OR reply_to_id NOT IN (SELECT tweet_id FROM nodes)
    UNION ALL
    SELECT root_id, n.tweet_id, n.user_id, steps + 1 FROM tree JOIN nodes n ON n.reply_to_id = tree.tweet_id
)
SELECT root_id, count(*) AS tweets, count(DISTINCT author) AS authors, max(steps) AS depth,
    count(*) FILTER (sentiment = 'positive') AS positive,
    count(*) FILTER (sentiment = 'negative') AS negative,
    max(sentiment) FILTER (steps = 0) AS root_sentiment
FROM tree LEFT JOIN results USING (tweet_id) GROUP BY root_id HAVING count(*) > 1
