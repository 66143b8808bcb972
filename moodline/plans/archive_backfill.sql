SELECT tweet_id, tweet_text, tweet_keywords, positive_score, negative_score, sentiment
FROM results
