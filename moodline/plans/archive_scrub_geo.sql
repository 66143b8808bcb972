WITH bounds AS (
    SELECT scrub_user_id AS user_id, max(scrub_up_to) AS up_to_status_id
    FROM lines WHERE scrub_user_id IS NOT NULL AND scrub_up_to IS NOT NULL GROUP BY scrub_user_id
)
SELECT user_id, up_to_status_id,
    count(geo) FILTER (tweet_id <= up_to_status_id) AS rows_scrubbed,
    count(geo) FILTER (tweet_id > up_to_status_id) AS rows_still_located
FROM bounds LEFT JOIN tweets USING (user_id) GROUP BY ALL
