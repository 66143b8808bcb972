WITH counts AS (
    SELECT created_at::DATE AS tweet_day, coalesce(lang, '(none)') AS lang, count(*) AS tweets,
        count(*) FILTER (lang IS DISTINCT FROM 'en' OR text IS NULL) AS unscored,
        count(DISTINCT user_id) AS authors
    FROM (SELECT * FROM deliveries
          QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at DESC) = 1)
    GROUP BY 1, 2
)
SELECT *, tweets / sum(tweets) OVER (PARTITION BY tweet_day) AS share FROM counts
