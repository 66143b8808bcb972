WITH RECURSIVE held AS MATERIALIZED (
    SELECT tweet_id, word, CASE WHEN in_pos <> in_neg THEN in_pos::DOUBLE END AS seed
    FROM (SELECT tweet_id, unnest(list_distinct(words)) AS word FROM results)
    LEFT JOIN polar_words USING (word)
),
passes(pass_no, word, n_tweets, positivity) AS (
    SELECT DISTINCT 0, word, 0::BIGINT, 0.5::DOUBLE FROM held WHERE seed IS NULL
    UNION ALL
    SELECT pass_no + 1, word, count(*), avg(tweet_mean)
    FROM (SELECT pass_no, word, avg(coalesce(seed, positivity)) OVER (PARTITION BY tweet_id) AS tweet_mean
          FROM held LEFT JOIN passes USING (word))
    WHERE pass_no < 10 GROUP BY pass_no, word
)
SELECT word, n_tweets AS tweets, positivity FROM passes WHERE pass_no = 10 AND n_tweets >= 5
