SELECT term, time_bucket(INTERVAL 15 MINUTE, arrived_at) - to_minutes(15 * back) AS window_start,
    count(*) AS messages, count(*) FILTER (sentiment = 'negative') AS negative,
    negative / count(*) AS negative_share
FROM scored_messages JOIN term_matches USING (tweet_text), range(4) quarters(back)
GROUP BY 1, 2
