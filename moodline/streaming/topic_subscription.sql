SELECT topic, partition_no, count(*) AS messages, count(*) FILTER (outcome = 'accepted') AS accepted,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    last_offset - first_offset + 1 - count(DISTINCT msg_offset) AS skipped_offsets
FROM messages WHERE topic IN ('tweets.live', 'tweets.replay', ' tweets.test')
GROUP BY topic, partition_no
