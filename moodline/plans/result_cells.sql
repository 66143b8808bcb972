WITH float_bytes AS (
    SELECT score, printf('%08X', (127 + e) * 8388608 + ((score / pow(2, e) - 1) * 8388608)::BIGINT)
        AS bytes
    FROM (SELECT DISTINCT unnest([positive_score, negative_score]) AS score FROM results)
    JOIN range(-60, 1) exponents(e) ON score >= pow(2, e) AND score < pow(2, e + 1)
    UNION ALL VALUES (0::FLOAT, '00000000'), ('NaN'::FLOAT, '7FC00000')
)
SELECT lpad(hex(tweet_id), 16, '0') AS row_key, 'tweet' AS family,
    unnest(['tweet_text', 'tweet_keywords', 'positive_score', 'negative_score', 'sentiment'])
        AS qualifier,
    unnest([hex(tweet_text), hex(tweet_keywords), p.bytes, n.bytes, hex(sentiment)]) AS cell_value
FROM results
JOIN float_bytes p ON p.score = positive_score
JOIN float_bytes n ON n.score = negative_score
