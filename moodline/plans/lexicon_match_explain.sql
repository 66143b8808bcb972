SELECT tweet_id, n_tokens, len(list_filter(tokens, lambda token: token = '')) AS empty_tokens,
    positive_hits, negative_hits, positive_words, negative_words
FROM results
