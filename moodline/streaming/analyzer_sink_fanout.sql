SELECT sink, outcome, count(*) AS n_rows
FROM (
    SELECT 'table' AS sink, sentiment AS outcome FROM last_messages
    UNION ALL SELECT 'log', sentiment FROM scored_messages
    UNION ALL SELECT 'quarantine', outcome FROM messages
    WHERE outcome NOT IN ('accepted', 'other_language')
) GROUP BY ALL
