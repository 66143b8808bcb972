WITH daily AS (
    SELECT term, tweet_day, count(*) AS n, count(*) FILTER (sentiment = 'positive') AS p
    FROM results JOIN term_matches USING (tweet_text) GROUP BY ALL
),
compared AS (
    SELECT d.*, sum(b.n)::BIGINT AS bn, sum(b.p)::BIGINT AS bp
    FROM daily d LEFT JOIN daily b ON b.term = d.term AND d.tweet_day - b.tweet_day BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT term, tweet_day, n AS tweets, p / n AS positive_share,
    coalesce(bn, 0) AS baseline_tweets, bp / bn AS baseline_share,
    (p / n - bp / bn) / nullif(sqrt((p + bp) * (n + bn - p - bp) / (n + bn) / n / bn), 0) AS z_score,
    CASE WHEN round(z_score, 9) >= 3 THEN 'up' WHEN round(z_score, 9) <= -3 THEN 'down' END AS shift
FROM compared
