WITH search_words AS (
    SELECT DISTINCT term_no, unnest(regexp_extract_all(
        lower(regexp_replace(term, '[^a-zA-Z \t-\r]', '', 'g')), '[a-z]+')) AS word
    FROM track_terms
),
wanted AS (
    SELECT *, count(*) OVER (PARTITION BY term_no) AS n_words FROM search_words
    WHERE NOT EXISTS (SELECT 1 FROM stop_entries WHERE word LIKE replace(entry, '.', '_'))
),
found AS (
    SELECT term_no, sentiment, tweet_id, count(*) AS occurrences
    FROM (SELECT tweet_id, sentiment, unnest(words) AS word FROM results) JOIN wanted USING (word)
    GROUP BY term_no, n_words, sentiment, tweet_id HAVING count(DISTINCT word) = n_words
)
SELECT term_no, sentiment,
    (row_number() OVER (PARTITION BY term_no, sentiment ORDER BY occurrences DESC, tweet_id DESC))::INT
        AS place,
    tweet_id, occurrences, count(*) OVER (PARTITION BY term_no, sentiment) AS total_found
FROM found QUALIFY place <= 20
