WITH decisions AS (
    SELECT polarity, word, arg_max(edit_kind, (effective_at, edit_no)) AS edit_kind
    FROM lexicon_edits WHERE edit_kind IN ('add', 'remove') AND polarity IN ('pos', 'neg')
    GROUP BY ALL
),
changes AS (
    SELECT *, 1 AS sign FROM decisions ANTI JOIN lexicon USING (polarity, word)
    WHERE edit_kind = 'add'
    UNION ALL
    SELECT *, -1 FROM decisions SEMI JOIN lexicon USING (polarity, word) WHERE edit_kind = 'remove'
),
held AS (
    SELECT *, count(*) AS repeats
    FROM (SELECT tweet_id, positive_hits, negative_hits, unnest(tokens) AS word FROM results)
    GROUP BY ALL
)
SELECT polarity, word, edit_kind, count(tweet_id) AS tweets,
    count(*) FILTER ((positive_hits >= negative_hits) <> (
        positive_hits + if(polarity = 'pos', sign * repeats, 0)
        >= negative_hits + if(polarity = 'neg', sign * repeats, 0))) AS labels_turned
FROM changes LEFT JOIN held USING (word) GROUP BY ALL
