WITH unstopped AS (
    SELECT tweet_id, count(*) FILTER (in_pos) AS p, count(*) FILTER (in_neg) AS n
    FROM (SELECT tweet_id, unnest(string_split(clean_text, ' ')) AS word FROM results)
    LEFT JOIN polar_words USING (word) GROUP BY tweet_id
)
SELECT sentiment, if(p >= n, 'positive', 'negative') AS sentiment_unstopped, count(*) AS tweets,
    sum(p - positive_hits)::BIGINT AS positive_hits_lost,
    sum(n - negative_hits)::BIGINT AS negative_hits_lost
FROM results JOIN unstopped USING (tweet_id) GROUP BY ALL
