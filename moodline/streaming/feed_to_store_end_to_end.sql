SELECT tweet_id, tweet_text, tweet_keywords, positive_score, negative_score, sentiment
FROM scored_lines SEMI JOIN published_lines USING (line_no)
QUALIFY line_no = max(line_no) OVER (PARTITION BY tweet_id)
