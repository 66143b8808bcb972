SELECT tweet_id, tweet_text, tweet_keywords, positive_score, negative_score, sentiment,
    sentiment IS NOT NULL AS found
FROM (SELECT DISTINCT tweet_id FROM tweet_labels) LEFT JOIN results USING (tweet_id)
