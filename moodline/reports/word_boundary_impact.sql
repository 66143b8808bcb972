WITH spaced AS (
    SELECT tweet_id,
        regexp_replace(replace(tweet_text, '''', ''), '[[:punct:]\t-\r]', ' ', 'g') AS separated,
        string_split(lower(trim(regexp_replace(separated, '[^a-zA-Z ]', '', 'g'))), ' ') AS parts
    FROM results
),
parts AS (
    SELECT tweet_id, unnest(parts) AS part, generate_subscripts(parts, 1) AS n FROM spaced
),
stopped AS (
    SELECT entry AS part FROM stop_entries
    UNION
    SELECT part FROM (SELECT DISTINCT part FROM parts) JOIN stop_entries
        ON contains(entry, '.') AND part LIKE replace(entry, '.', '_')
),
kept AS (
    SELECT tweet_id, if(part IN (FROM stopped), '', part) AS word FROM parts
    QUALIFY count(*) OVER (PARTITION BY tweet_id) = 1
        OR bool_or(word <> '') OVER (PARTITION BY tweet_id ORDER BY n DESC)
),
recounted AS (
    SELECT tweet_id, count(*) FILTER (in_pos) AS p, count(*) FILTER (in_neg) AS n
    FROM kept LEFT JOIN polar_words USING (word) GROUP BY tweet_id
)
SELECT sentiment, if(p >= n, 'positive', 'negative') AS sentiment_separated, count(*) AS tweets,
    sum(coalesce(p, 0) - positive_hits)::BIGINT AS positive_hits_gained,
    sum(coalesce(n, 0) - negative_hits)::BIGINT AS negative_hits_gained
FROM results LEFT JOIN recounted USING (tweet_id) GROUP BY ALL
