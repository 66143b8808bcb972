WITH classes(name) AS (VALUES ('positive'), ('negative')),
counts AS (
    SELECT g.name AS gold, s.name AS sentiment,
        (SELECT count(*) FROM results r JOIN gold_labels l USING (tweet_id)
         WHERE l.gold = g.name AND r.sentiment = s.name) AS tweets
    FROM classes g, classes s
)
SELECT *, tweets / nullif(sum(tweets) OVER (PARTITION BY gold), 0) AS share_of_gold,
    tweets / nullif(sum(tweets) OVER (PARTITION BY sentiment), 0) AS share_of_sentiment
FROM counts
