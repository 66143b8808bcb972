WITH votes AS MATERIALIZED (
    SELECT row_number() OVER () AS vote_no, make_timestamp(epoch_us(labeled_at))::DATE AS label_day,
        label = 'positive' AS is_positive, label = sentiment AS lists_agree, words
    FROM (SELECT DISTINCT * FROM tweet_labels WHERE label IN ('positive', 'negative'))
    JOIN results USING (tweet_id)
),
training AS (
    SELECT d.label_day, v.is_positive, v.words
    FROM (SELECT DISTINCT label_day FROM votes) d LEFT JOIN votes v ON v.label_day < d.label_day
),
priors AS (
    SELECT label_day, count(*) FILTER (is_positive) AS p, count(*) FILTER (NOT is_positive) AS n
    FROM training GROUP BY label_day
),
weights AS (
    SELECT label_day, word,
        ln((p + 1) / sum(p + 1) OVER by_day) - ln((n + 1) / sum(n + 1) OVER by_day) AS log_odds
    FROM (SELECT label_day, word, count(*) FILTER (is_positive) AS p,
              count(*) FILTER (NOT is_positive) AS n
          FROM (SELECT label_day, is_positive, unnest(words) AS word FROM training) GROUP BY ALL)
    WINDOW by_day AS (PARTITION BY label_day)
),
evidence AS (
    SELECT vote_no, sum(log_odds) AS log_odds
    FROM (SELECT vote_no, label_day, unnest(words) AS word FROM votes)
    JOIN weights USING (label_day, word) GROUP BY vote_no
)
SELECT label_day, p + n AS trained_on, count(*) AS examples,
    count(*) FILTER (is_positive = coalesce(
        ln(nullif(p, 0) / nullif(n, 0)) + coalesce(log_odds, 0) >= -1e-9, true)) AS model_correct,
    count(*) FILTER (lists_agree) AS lexicon_correct
FROM votes JOIN priors USING (label_day) LEFT JOIN evidence USING (vote_no)
GROUP BY label_day, p, n
