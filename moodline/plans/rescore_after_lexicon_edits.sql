WITH decisions AS (
    SELECT polarity, word, arg_max(edit_kind, (effective_at, edit_no)) AS edit_kind
    FROM lexicon_edits WHERE edit_kind IN ('add', 'remove') GROUP BY ALL
),
revised AS (
    (SELECT polarity, word FROM lexicon UNION SELECT polarity, word FROM decisions)
    EXCEPT SELECT polarity, word FROM decisions WHERE edit_kind = 'remove'
),
recounted AS (
    SELECT tweet_id, count(*) FILTER (polarity = 'pos') AS p, count(*) FILTER (polarity = 'neg') AS n
    FROM (SELECT tweet_id, unnest(tokens) AS word FROM results)
    LEFT JOIN revised USING (word) GROUP BY tweet_id
)
SELECT tweet_id, sentiment AS old_sentiment,
    (p / n_tokens)::FLOAT AS positive_score, (n / n_tokens)::FLOAT AS negative_score,
    if(p >= n, 'positive', 'negative') AS sentiment
FROM results JOIN recounted USING (tweet_id)
WHERE p <> positive_hits OR n <> negative_hits
