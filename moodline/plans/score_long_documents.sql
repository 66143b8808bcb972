WITH stopped AS (
    SELECT doc_id, regexp_replace(
        lower(regexp_replace(
            regexp_replace(text, '[^a-zA-Z \t-\r]', '', 'g'), '^[ \t-\r]+|[ \t-\r]+$', '', 'g')),
        '\b(the|of|and|is|by|on|in|it|that|this|with|co|co[a-z])\b', '', 'g') AS kept
    FROM documents WHERE lang = 'en' AND text IS NOT NULL
),
counted AS (
    SELECT doc_id,
        if(regexp_full_match(kept, ' +'), [], string_split(rtrim(kept, ' '), ' ')) AS tokens,
        len(tokens) AS n_tokens,
        len(list_filter(tokens, lambda t: t IN ('thor', 'ed', 'ing', 'work', 'ble', 'tion'))) AS p,
        len(list_filter(tokens, lambda t: t IN ('er', 'ntble', 'hehely', 'en', 'st', 'a'))) AS n
    FROM stopped
)
SELECT doc_id, n_tokens,
    if(n_tokens > 0, p / n_tokens, 'NaN'::DOUBLE)::FLOAT AS positive_score,
    if(n_tokens > 0, n / n_tokens, 'NaN'::DOUBLE)::FLOAT AS negative_score,
    if(n_tokens > 0 AND p >= n, 'positive', 'negative') AS sentiment
FROM counted
