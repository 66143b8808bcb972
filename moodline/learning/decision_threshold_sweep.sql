WITH calls AS (
    SELECT pct, gold, 100 * (positive_hits - negative_hits) >= pct * n_tokens AS is_called
    FROM range(-100, 101) thresholds(pct)
    LEFT JOIN (SELECT * FROM results JOIN gold_labels USING (tweet_id) WHERE n_tokens > 0) ON true
)
SELECT pct::INT AS threshold_pct,
    count(*) FILTER (is_called AND gold = 'positive') AS true_pos,
    count(*) FILTER (is_called AND gold = 'negative') AS false_pos,
    count(*) FILTER (NOT is_called AND gold = 'positive') AS false_neg,
    count(*) FILTER (NOT is_called AND gold = 'negative') AS true_neg,
    true_pos / nullif(true_pos + false_pos, 0) AS pos_precision,
    true_pos / nullif(true_pos + false_neg, 0) AS pos_recall
FROM calls GROUP BY pct
