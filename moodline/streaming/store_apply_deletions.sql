SELECT tweet_id, tweet_text, tweet_keywords, positive_score, negative_score, sentiment
FROM (SELECT * FROM scored_lines UNION ALL BY NAME SELECT * FROM results)
WHERE tweet_id NOT IN (SELECT deleted_id FROM lines WHERE deleted_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY line_no DESC NULLS LAST) = 1
