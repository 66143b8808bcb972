WITH used AS (
    SELECT tweet_text, 'pos' AS polarity, unnest(positive_words) AS word FROM results
    UNION ALL SELECT tweet_text, 'neg', unnest(negative_words) FROM results
),
counts AS (
    SELECT term, polarity, word, count(*) AS n FROM used JOIN term_matches USING (tweet_text)
    GROUP BY ALL
)
SELECT term, polarity,
    (row_number() OVER (PARTITION BY term, polarity ORDER BY n DESC, word))::INT AS place,
    word, n AS hits, n / sum(n) OVER (PARTITION BY term, polarity) AS share
FROM counts QUALIFY place <= 10
