SELECT topic, partition_no, msg_offset, arrived_at, tweet_id, tweet_text
FROM messages WHERE outcome = 'accepted'
