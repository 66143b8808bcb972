WITH uses AS (
    SELECT cue, in_pos <> (gold = 'positive') AS is_contrary
    FROM (
        SELECT gold, unnest(runs[:-2]) AS cue, unnest(runs[2:]) AS word
        FROM (SELECT gold, regexp_extract_all(clean_text, '[a-z]+') AS runs
              FROM results JOIN gold_labels USING (tweet_id) WHERE retweet_of_id IS NULL))
    JOIN polar_words USING (word) WHERE in_pos <> in_neg
)
SELECT cue, count(*) AS uses, count(*) FILTER (is_contrary) AS contrary,
    avg(is_contrary::INT) AS contrary_share,
    contrary_share / (SELECT nullif(avg(is_contrary::INT), 0) FROM uses) AS lift,
    cue IN (FROM stopped_pieces) AS stopped
FROM uses GROUP BY cue HAVING count(*) >= 5
