WITH examples AS (
    SELECT words, gold = 'positive' AS is_positive FROM results JOIN gold_labels USING (tweet_id)
    WHERE created_at < TIMESTAMP '2024-03-14'
),
priors AS (
    SELECT ln(nullif(avg(is_positive::INT), 0)) AS prior_p,
        ln(nullif(avg((NOT is_positive)::INT), 0)) AS prior_n
    FROM examples
),
likelihoods AS (
    SELECT word, ln((p + 1) / sum(p + 1) OVER ()) AS word_p, ln((n + 1) / sum(n + 1) OVER ()) AS word_n
    FROM (SELECT word, count(*) FILTER (is_positive) AS p, count(*) FILTER (NOT is_positive) AS n
          FROM (SELECT is_positive, unnest(words) AS word FROM examples) GROUP BY word)
),
predictions AS (
    SELECT tweet_text, prior_p + coalesce(sum(word_p), 0) AS log_positive,
        prior_n + coalesce(sum(word_n), 0) AS log_negative,
        CASE log_positive >= log_negative - 1e-9
            WHEN true THEN 'positive' WHEN false THEN 'negative' END AS predicted
    FROM (SELECT tweet_text, unnest(list_append(words, NULL)) AS word FROM scores)
    LEFT JOIN likelihoods USING (word), priors
    GROUP BY tweet_text, prior_p, prior_n
)
SELECT tweet_id, log_positive, log_negative, predicted
FROM results JOIN predictions USING (tweet_text)
WHERE created_at >= TIMESTAMP '2024-03-14' AND predicted IS NOT NULL
