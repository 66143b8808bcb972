WITH entries_hit AS (
    SELECT tweet_id, 'pos' AS polarity, unnest(positive_words) AS word FROM results
    UNION
    SELECT tweet_id, 'neg', unnest(negative_words) FROM results
)
SELECT polarity, word, count(*) AS tweets,
    count(*) FILTER (starts_with(gold, polarity)) AS agreeing,
    agreeing / count(*) AS agreement,
    agreeing < count(*) / 2 - sqrt(count(*)) AS misleading
FROM entries_hit JOIN gold_labels USING (tweet_id) GROUP BY polarity, word
