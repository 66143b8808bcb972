WITH named AS (
    SELECT tweet_id, 'hashtag' AS kind, unnest(hashtags) AS typed FROM results
    UNION ALL SELECT tweet_id, 'mention', unnest(mentions) FROM results
    UNION ALL SELECT tweet_id, 'host', regexp_extract(unnest(urls), '://([^/?#:]*)', 1) FROM results
),
entities AS (
    SELECT DISTINCT tweet_id, kind,
        translate(typed, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS entity
    FROM named WHERE typed <> ''
)
SELECT kind, entity, count(*) AS tweets, count(DISTINCT user_id) AS authors,
    count(*) FILTER (sentiment = 'negative') AS negative, negative / count(*) AS negative_share
FROM entities JOIN results USING (tweet_id) GROUP BY kind, entity
