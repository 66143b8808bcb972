WITH timed AS (
    SELECT sentiment, coalesce(created_at, arrived_at) AS written_at,
        arrived_at > written_at + INTERVAL 10 MINUTE AS is_late
    FROM scored_messages
)
SELECT time_bucket(INTERVAL 5 MINUTE, written_at) AS window_start,
    count(*) FILTER (NOT is_late AND sentiment = 'positive') AS positive,
    count(*) FILTER (NOT is_late AND sentiment = 'negative') AS negative,
    count(*) FILTER (is_late) AS late
FROM timed GROUP BY 1
