WITH arrivals AS (
    SELECT tweet_id, count(*) AS n, min(arrived_at) AS first_arrived_at
    FROM messages WHERE is_status GROUP BY tweet_id
)
SELECT tweet_id, expected, coalesce(n, 0) AS delivered,
    CASE WHEN n IS NULL THEN 'lost' WHEN n < expected THEN 'short'
         WHEN n = expected THEN 'ok' ELSE 'repeated' END AS verdict,
    first_arrived_at
FROM (SELECT tweet_id, count(*) AS expected FROM published_lines GROUP BY tweet_id)
LEFT JOIN arrivals USING (tweet_id)
