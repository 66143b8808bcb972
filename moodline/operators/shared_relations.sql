-- The relations that the jobs' SQL statements share. DuckDB evaluates only those that are used.
WITH

-- JSON. A text's document is its shortest prefix that is a valid object.
json_texts AS (
    SELECT msg_value AS raw FROM topic_messages UNION SELECT raw_line FROM feed_lines
),
json_prefixes AS (
    SELECT raw, list_filter(
        list_transform(range(1, len(parts)), lambda n: array_to_string(parts[1:n], '}') || '}'),
        lambda prefix: json_valid(prefix))[1] AS doc
    FROM (SELECT raw, string_split(raw, '}') AS parts FROM json_texts)
    WHERE regexp_matches(raw, '^[ \t\n\r]*\{')
),
json_objects AS MATERIALIZED (
    -- DuckDB's parser lets NaN, Infinity and trailing commas pass.
    SELECT raw, doc FROM json_prefixes
    WHERE NOT regexp_matches(
        regexp_replace(doc, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
),
json_members AS MATERIALIZED (
    -- Every member at any depth outside arrays. Of repeated names the last counts.
    WITH RECURSIVE members(raw, path, value, kind) AS (
        SELECT raw, []::VARCHAR[], doc::JSON, 'OBJECT' FROM json_objects
        UNION ALL
        SELECT m.raw, list_append(m.path, e.key), e.value, e.type
        FROM (SELECT * FROM members WHERE kind = 'OBJECT') m, json_each(m.value) e
        QUALIFY row_number() OVER (PARTITION BY m.raw, m.path, e.key ORDER BY e.id DESC) = 1
    )
    SELECT *,
        CASE WHEN kind = 'VARCHAR' THEN value ->> '$' END AS as_string,
        CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN try_cast(value::VARCHAR AS BIGINT) END AS as_integer
    FROM members
),
json_fields AS MATERIALIZED (
    SELECT raw,
        max(as_integer) FILTER (path = ['id']) AS tweet_id,
        max(as_string) FILTER (path = ['text']) AS tweet_text,
        max(as_string) FILTER (path = ['lang']) AS lang,
        bool_or(path = ['lang'] AND kind <> 'NULL') AS has_lang,
        max(as_integer) FILTER (path = ['user', 'id']) AS user_id,
        max(as_string) FILTER (path = ['user', 'screen_name']) AS screen_name,
        max(as_integer) FILTER (path = ['in_reply_to_status_id']) AS reply_to_id,
        max(as_integer) FILTER (path = ['retweeted_status', 'id']) AS retweet_of_id,
        epoch_ms(try_cast(regexp_extract(
            max(coalesce(as_string, as_integer::VARCHAR)) FILTER (path = ['timestamp_ms']),
            '^[0-9]{1,13}$') AS BIGINT)) AS created_at,
        list_transform(
            list_filter(
                (max(value) FILTER (path = ['entities', 'hashtags'] AND kind = 'ARRAY'))::JSON::JSON[],
                lambda tag: json_type(tag, '$.text') = 'VARCHAR'),
            lambda tag: tag ->> '$.text') AS hashtags,
        max(as_integer) FILTER (path = ['delete', 'status', 'id']) AS deleted_id,
        max(as_integer) FILTER (path = ['scrub_geo', 'user_id']) AS scrub_user_id,
        max(as_integer) FILTER (path = ['scrub_geo', 'up_to_status_id']) AS scrub_up_to,
        max(as_integer) FILTER (path = ['limit', 'track']) AS withheld_total,
        bool_or(len(path) = 1 AND kind = 'OBJECT'
            AND path[1] IN ('delete', 'limit', 'scrub_geo', 'warning', 'disconnect')) AS is_notice
    FROM json_members GROUP BY raw
),

-- The inputs, with times as UTC clock readings.
messages AS (
    SELECT topic, partition_no, msg_offset, make_timestamp(epoch_us(m.arrived_at)) AS arrived_at,
        row_number() OVER (ORDER BY m.arrived_at, topic, partition_no, msg_offset) AS arrival_no,
        msg_value, f.* EXCLUDE (raw),
        tweet_id IS NOT NULL AND tweet_text IS NOT NULL AS is_status,
        CASE WHEN f.raw IS NULL THEN 'malformed'
             WHEN NOT has_lang THEN 'no_lang'
             WHEN lang IS DISTINCT FROM 'en' THEN 'other_language'
             WHEN tweet_id IS NULL THEN 'bad_id'
             WHEN tweet_text IS NULL THEN 'bad_text'
             ELSE 'accepted' END AS outcome
    FROM topic_messages m LEFT JOIN json_fields f ON f.raw = m.msg_value
),
lines AS (
    SELECT line_no, connection_id, make_timestamp(epoch_us(received_at)) AS received_at, raw_line,
        f.* EXCLUDE (raw), f.raw IS NOT NULL AS is_object,
        tweet_id IS NOT NULL AND tweet_text IS NOT NULL AS is_status
    FROM feed_lines l LEFT JOIN json_fields f ON f.raw = l.raw_line
),
deliveries AS (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at,
                      make_timestamp(epoch_us(created_at)) AS created_at),
        text AS tweet_text
    FROM tweets
),

-- The scoring rule and the keyword rule, for each distinct text.
all_texts AS (
    SELECT tweet_text FROM deliveries WHERE tweet_text IS NOT NULL
    UNION SELECT tweet_text FROM json_fields WHERE tweet_text IS NOT NULL
),
cleaned AS (
    SELECT tweet_text, lower(regexp_replace(
        regexp_replace(tweet_text, '[^a-zA-Z \t-\r]', '', 'g'),
        '^[ \t-\r]+|[ \t-\r]+$', '', 'g')) AS clean_text
    FROM all_texts
),
pieces AS (
    SELECT tweet_text, clean_text, unnest(runs) AS piece, generate_subscripts(runs, 1) AS n
    FROM (SELECT *, list_append(regexp_extract_all(clean_text, '[a-z]+|[^a-z]+'), '') AS runs
          FROM cleaned)
),
stop_entries AS (
    SELECT word AS entry FROM lexicon WHERE polarity = 'stop' AND regexp_full_match(word, '[a-z.]+')
),
stopped_pieces AS (
    SELECT entry AS piece FROM stop_entries
    UNION
    SELECT piece FROM (SELECT DISTINCT piece FROM pieces WHERE piece >= 'a'), stop_entries
    WHERE contains(entry, '.') AND piece LIKE replace(entry, '.', '_')
),
keywords AS (
    SELECT tweet_text, clean_text,
        string_agg(if(s.piece IS NULL, p.piece, ''), '' ORDER BY n) AS tweet_keywords,
        count(s.piece) AS removed_words
    FROM pieces p LEFT JOIN stopped_pieces s ON s.piece = p.piece GROUP BY ALL
),
tokenized AS (
    SELECT *, regexp_extract_all(tweet_keywords, '[a-z]+') AS words,
        CASE WHEN regexp_full_match(tweet_keywords, ' +') THEN []
             ELSE string_split(regexp_replace(tweet_keywords, ' +$', ''), ' ') END AS tokens
    FROM keywords
),
polar_words AS (
    SELECT word, bool_or(polarity = 'pos') AS in_pos, bool_or(polarity = 'neg') AS in_neg
    FROM lexicon WHERE polarity IN ('pos', 'neg') GROUP BY word
),
hits AS (
    SELECT tweet_text, list(word ORDER BY n) FILTER (in_pos) AS positive,
        list(word ORDER BY n) FILTER (in_neg) AS negative
    FROM (SELECT tweet_text, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS n
          FROM tokenized)
    JOIN polar_words USING (word) GROUP BY tweet_text
),
scores AS MATERIALIZED (
    SELECT t.*, len(tokens) AS n_tokens,
        coalesce(positive, []) AS positive_words, len(positive_words) AS positive_hits,
        coalesce(negative, []) AS negative_words, len(negative_words) AS negative_hits,
        if(n_tokens > 0, positive_hits / n_tokens, 'NaN'::DOUBLE)::FLOAT AS positive_score,
        if(n_tokens > 0, negative_hits / n_tokens, 'NaN'::DOUBLE)::FLOAT AS negative_score,
        if(n_tokens > 0 AND positive_hits >= negative_hits, 'positive', 'negative') AS sentiment
    FROM tokenized t LEFT JOIN hits USING (tweet_text)
),
term_words AS (
    SELECT DISTINCT array_to_string(words, ' ') AS term, len(list_distinct(words)) AS n_words,
        unnest(words) AS word
    FROM (SELECT regexp_extract_all(
              translate(term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[^ ]+') AS words
          FROM track_terms)
),
term_candidates AS MATERIALIZED (
    SELECT * FROM (
        SELECT tweet_text,
            translate(tweet_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
        FROM all_texts
    ) JOIN term_words ON contains(lowered, word)
),
term_matches AS (
    SELECT tweet_text, term FROM term_candidates
    WHERE regexp_matches(lowered, '(^|\W)' || regexp_escape(word) || '(\W|$)')
    GROUP BY tweet_text, term, n_words HAVING count(*) = n_words
),

-- Scored inputs.
scored_deliveries AS (
    SELECT * FROM deliveries JOIN scores USING (tweet_text) WHERE lang = 'en'
),
results AS (
    SELECT *, created_at::DATE AS tweet_day FROM scored_deliveries
    QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at DESC) = 1
),
first_results AS (
    SELECT * FROM scored_deliveries
    QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at) = 1
),
scored_messages AS (
    SELECT * FROM messages JOIN scores USING (tweet_text) WHERE outcome = 'accepted'
),
last_messages AS (
    SELECT * FROM scored_messages QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY tweet_id)
),
scored_lines AS (
    SELECT * FROM lines JOIN scores USING (tweet_text) WHERE is_status AND lang = 'en'
),
published_lines AS (
    SELECT * FROM lines WHERE is_status AND tweet_text IN (SELECT tweet_text FROM term_matches)
),
gold_labels AS (
    SELECT tweet_id, if(sum(vote) > 0, 'positive', 'negative') AS gold
    FROM (SELECT DISTINCT tweet_id, annotator_id, if(label = 'positive', 1, -1) AS vote
          FROM tweet_labels WHERE label IN ('positive', 'negative'))
    GROUP BY tweet_id HAVING sum(vote) <> 0
),

-- A store's dump against what it should hold.
noticed_ids AS (SELECT DISTINCT deleted_id AS tweet_id FROM lines WHERE deleted_id IS NOT NULL),
expected_rows AS (
    SELECT tweet_id, tweet_text, tweet_keywords, positive_score, negative_score, sentiment
    FROM (FROM last_messages UNION ALL BY NAME FROM results ANTI JOIN last_messages USING (tweet_id))
    ANTI JOIN noticed_ids USING (tweet_id)
),
tweet_cells AS (
    SELECT row_key AS tweet_id, qualifier, make_timestamp(epoch_us(written_at)) AS written_at,
        cell_kind, cell_value
    FROM store_cells WHERE family = 'tweet'
),
held_rows AS (
    SELECT tweet_id, max(written_at) AS last_written_at,
        max(cell_value) FILTER (qualifier = 'tweet_text') AS stored_text,
        max(cell_value) FILTER (qualifier = 'sentiment') AS stored_sentiment,
        count(cell_value) FILTER (qualifier IN
            ('tweet_text', 'tweet_keywords', 'positive_score', 'negative_score', 'sentiment')) AS filled
    FROM (
        FROM tweet_cells p
        WHERE cell_kind = 'put' AND NOT EXISTS (
            FROM tweet_cells d
            WHERE d.tweet_id = p.tweet_id AND d.cell_kind = 'delete' AND d.written_at >= p.written_at)
        QUALIFY row_number() OVER (PARTITION BY tweet_id, qualifier ORDER BY written_at DESC) = 1)
    GROUP BY tweet_id
),
store_findings AS (
    SELECT *,
        CASE WHEN filled IS NULL THEN 'missing'
             WHEN tweet_id IN (FROM noticed_ids) THEN 'undeleted'
             WHEN tweet_text IS NULL THEN 'orphan'
             WHEN filled < 5 THEN 'incomplete'
             WHEN stored_text <> tweet_text THEN 'stale_text'
             WHEN stored_sentiment <> sentiment THEN 'stale_label' END AS finding
    FROM expected_rows FULL JOIN held_rows USING (tweet_id)
)
