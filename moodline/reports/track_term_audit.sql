WITH matched AS (
    SELECT term, lang, strlen(raw_line) AS bytes, count(*) OVER (PARTITION BY line_no) AS n_terms
    FROM published_lines JOIN term_matches USING (tweet_text)
)
SELECT term, count(bytes) AS statuses,
    count(*) FILTER (lang = 'en') AS english_statuses,
    count(*) FILTER (n_terms = 1) AS sole_statuses,
    coalesce(sum(bytes), 0)::BIGINT AS payload_bytes,
    CASE WHEN statuses = 0 THEN 'unused' WHEN sole_statuses = 0 THEN 'redundant'
         ELSE 'needed' END AS verdict
FROM (SELECT DISTINCT term FROM term_words) LEFT JOIN matched USING (term) GROUP BY term
