WITH counts AS (
    SELECT coalesce(p.sentiment, 'unknown') AS parent_sentiment,
        coalesce(r.reply_to_user_id = r.user_id, false) AS self_reply,
        r.sentiment AS reply_sentiment, count(*) AS replies
    FROM results r LEFT JOIN results p ON p.tweet_id = r.reply_to_id
    WHERE r.reply_to_id IS NOT NULL GROUP BY ALL
)
SELECT *, replies / sum(replies) OVER (PARTITION BY parent_sentiment, self_reply) AS share FROM counts
