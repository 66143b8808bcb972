SELECT tweet_id, finding, stored_sentiment, sentiment AS expected_sentiment, last_written_at
FROM store_findings WHERE finding IS NOT NULL
