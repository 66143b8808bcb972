SELECT tweet_id, m.tweet_text, m.tweet_keywords, m.positive_score, m.negative_score, m.sentiment,
    CASE WHEN r.tweet_text IS NULL THEN 'inserted'
         WHEN r.tweet_text = m.tweet_text THEN 'rewritten' ELSE 'updated' END AS change_kind
FROM last_messages m LEFT JOIN results r USING (tweet_id)
UNION ALL
SELECT tweet_id, tweet_text, tweet_keywords, positive_score, negative_score, sentiment, 'untouched'
FROM results ANTI JOIN last_messages USING (tweet_id)
