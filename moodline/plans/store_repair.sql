WITH due AS (
    SELECT *, lpad(hex(tweet_id), 16, '0') AS row_key,
        greatest(TIMESTAMP '2024-03-20', last_touched_at + INTERVAL 1 MILLISECOND) AS written_at
    FROM store_findings
    LEFT JOIN (SELECT tweet_id, max(written_at) AS last_touched_at FROM tweet_cells GROUP BY ALL)
        USING (tweet_id)
    WHERE finding <> 'orphan'
),
float_bytes AS (
    SELECT score, printf('%08X', (127 + e) * 8388608 + ((score / pow(2, e) - 1) * 8388608)::BIGINT)
        AS bytes
    FROM (SELECT DISTINCT unnest([positive_score, negative_score]) AS score FROM due)
    JOIN range(-60, 1) exponents(e) ON score >= pow(2, e) AND score < pow(2, e + 1)
    UNION ALL VALUES (0::FLOAT, '00000000'), ('NaN'::FLOAT, '7FC00000')
)
SELECT row_key, 'tweet' AS family,
    unnest(['tweet_text', 'tweet_keywords', 'positive_score', 'negative_score', 'sentiment'])
        AS qualifier,
    written_at, 'put' AS cell_kind,
    unnest([hex(tweet_text), hex(tweet_keywords), p.bytes, n.bytes, hex(sentiment)]) AS cell_value
FROM due
JOIN float_bytes p ON p.score = positive_score
JOIN float_bytes n ON n.score = negative_score
UNION ALL
SELECT row_key, 'tweet', '', written_at, 'delete', NULL FROM due WHERE finding = 'undeleted'
