SELECT word, count(*) AS occurrences,
    count(DISTINCT tweet_id) FILTER (sentiment = 'positive') AS positive_tweets,
    count(DISTINCT tweet_id) FILTER (sentiment = 'negative') AS negative_tweets,
    count(DISTINCT tweet_id) / (SELECT count(*) FROM results) AS tweet_share
FROM (SELECT tweet_id, sentiment, unnest(words) AS word FROM results) GROUP BY word
