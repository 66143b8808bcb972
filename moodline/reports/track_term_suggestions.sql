WITH texts AS (
    SELECT tweet_text, count(*) AS n_lines, tweet_text IN (SELECT tweet_text FROM term_matches) AS tracked
    FROM lines WHERE is_status GROUP BY tweet_text
),
text_words AS (
    SELECT DISTINCT *, lower(unnest(regexp_extract_all(tweet_text, '\w+'))) AS word FROM texts
),
by_word AS (
    SELECT word, count(*) AS word_texts, (sum(n_lines) FILTER (NOT tracked))::BIGINT AS extra_lines
    FROM text_words GROUP BY word
),
by_term AS (
    SELECT term, count(*) AS term_texts FROM texts JOIN term_matches USING (tweet_text) GROUP BY term
),
pairs AS (
    SELECT term, word, count(*) AS shared_texts, count(*) * (SELECT count(*) FROM texts) AS seen
    FROM text_words JOIN term_matches USING (tweet_text) GROUP BY term, word
)
SELECT term, word, term_texts, word_texts, shared_texts, seen / (term_texts * word_texts) AS lift,
    extra_lines
FROM pairs JOIN by_word USING (word) JOIN by_term USING (term)
WHERE shared_texts >= 5 AND seen >= 3 * term_texts * word_texts AND extra_lines > 0
