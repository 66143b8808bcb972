SELECT DISTINCT tweet_id, term FROM deliveries JOIN term_matches USING (tweet_text)
