SELECT time_bucket(INTERVAL 2 SECOND, arrived_at) AS batch_start, count(*) AS messages,
    count(*) FILTER (outcome = 'accepted' AND sentiment = 'positive') AS positive,
    count(*) FILTER (outcome = 'accepted' AND sentiment = 'negative') AS negative,
    count(*) FILTER (outcome NOT IN ('accepted', 'other_language')) AS quarantined,
    count(*) FILTER (outcome = 'other_language') AS other_language,
    coalesce(sum(strlen(msg_value)), 0)::BIGINT AS payload_bytes
FROM messages LEFT JOIN scores USING (tweet_text) GROUP BY 1
