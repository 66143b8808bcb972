WITH candidates AS (
    SELECT arrival_no, arrived_at, polarity, unnest(tokens) AS word,
        generate_subscripts(tokens, 1) AS token_no
    FROM scored_messages, (VALUES ('pos'), ('neg')) polarities(polarity)
),
decided AS (
    SELECT arrival_no, c.polarity, c.word, token_no,
        arg_max(edit_kind = 'add', (effective_at, edit_no)) AS by_edit
    FROM candidates c LEFT JOIN lexicon_edits e
        ON e.polarity = c.polarity AND e.word = c.word AND edit_kind IN ('add', 'remove')
        AND epoch_us(effective_at) <= epoch_us(arrived_at)
    GROUP BY ALL
),
recounted AS (
    SELECT arrival_no,
        count(*) FILTER (polarity = 'pos' AND coalesce(by_edit, in_pos)) AS p,
        count(*) FILTER (polarity = 'neg' AND coalesce(by_edit, in_neg)) AS n
    FROM decided LEFT JOIN polar_words USING (word) GROUP BY arrival_no
)
SELECT topic, partition_no, msg_offset, tweet_id,
    coalesce(p / n_tokens, 'NaN'::DOUBLE)::FLOAT AS positive_score,
    coalesce(n / n_tokens, 'NaN'::DOUBLE)::FLOAT AS negative_score,
    if(p >= n, 'positive', 'negative') AS sentiment
FROM scored_messages LEFT JOIN recounted USING (arrival_no)
