SELECT topic, partition_no, msg_offset, arrived_at, tweet_id, sentiment
FROM scored_messages m
WHERE NOT EXISTS (
    SELECT 1 FROM scored_messages e
    WHERE e.tweet_id = m.tweet_id AND e.tweet_text = m.tweet_text AND e.arrival_no < m.arrival_no
        AND e.arrived_at >= m.arrived_at - INTERVAL 10 MINUTE)
