WITH leaning AS (
    SELECT words, positive_hits > negative_hits AS praises
    FROM results WHERE positive_hits <> negative_hits
),
totals AS (SELECT count_if(praises) AS all_p, count_if(NOT praises) AS all_n FROM leaning),
counts AS (
    SELECT word, count(*) FILTER (praises) AS p, count(*) FILTER (NOT praises) AS n
    FROM (SELECT praises, unnest(list_distinct(words)) AS word FROM leaning)
    ANTI JOIN polar_words USING (word) GROUP BY word HAVING count(*) >= 5
)
SELECT word, p AS positive_tweets, n AS negative_tweets,
    ((p + 0.5) / (all_p::DOUBLE - p + 0.5)) / ((n + 0.5) / (all_n::DOUBLE - n + 0.5)) AS odds_ratio,
    if(p * all_n >= n * all_p, 'pos', 'neg') AS suggested
FROM counts, totals
