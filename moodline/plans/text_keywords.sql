SELECT tweet_id, received_at, clean_text, tweet_keywords, removed_words
FROM scored_deliveries
