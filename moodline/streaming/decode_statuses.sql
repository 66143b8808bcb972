SELECT topic, partition_no, msg_offset, tweet_id, tweet_text, lang, user_id, screen_name,
    reply_to_id, retweet_of_id, created_at, hashtags
FROM messages WHERE is_status
