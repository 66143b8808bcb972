WITH usage AS (
    SELECT word, count(*) AS n_hits, count(DISTINCT tweet_id) AS n_tweets
    FROM (SELECT tweet_id, unnest(tokens) AS word FROM results) GROUP BY word
)
SELECT polarity, word,
    CASE WHEN NOT regexp_full_match(word, '[a-z]+') THEN 'not_plain'
         WHEN EXISTS (SELECT 1 FROM stop_entries WHERE word LIKE replace(entry, '.', '_'))
             THEN 'stopped'
         WHEN in_pos AND in_neg THEN 'conflict'
         WHEN n_hits IS NULL THEN 'unused'
         ELSE 'active' END AS verdict,
    coalesce(n_hits, 0) AS hits, coalesce(n_tweets, 0) AS tweets
FROM (SELECT DISTINCT polarity, word FROM lexicon WHERE polarity IN ('pos', 'neg'))
JOIN polar_words USING (word) LEFT JOIN usage USING (word)
