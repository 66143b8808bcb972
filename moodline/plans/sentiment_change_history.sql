WITH marked AS (
    SELECT *, tweet_text IS DISTINCT FROM
        lag(tweet_text) OVER (PARTITION BY tweet_id ORDER BY arrival_no) AS is_new
    FROM scored_messages
),
versions AS (
    SELECT tweet_id, version_no, sentiment, min(arrived_at) AS valid_from, count(*) AS n
    FROM (SELECT *, (count_if(is_new) OVER (PARTITION BY tweet_id ORDER BY arrival_no))::INT
              AS version_no
          FROM marked)
    GROUP BY ALL
)
SELECT tweet_id, version_no, valid_from, lead(valid_from) OVER by_version AS valid_to,
    n AS deliveries, sentiment,
    coalesce(sentiment <> lag(sentiment) OVER by_version, false) AS flipped
FROM versions WINDOW by_version AS (PARTITION BY tweet_id ORDER BY version_no)
