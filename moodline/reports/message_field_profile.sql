WITH used AS (
    SELECT arrival_no, arrived_at::DATE AS arrival_day, msg_value AS raw,
        count(*) OVER (PARTITION BY arrived_at::DATE) AS day_messages
    FROM messages WHERE outcome <> 'malformed'
)
SELECT arrival_day, array_to_string(path, '.') AS path,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
         WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(kind) END AS json_type,
    count(DISTINCT arrival_no) AS messages,
    count(DISTINCT arrival_no) / any_value(day_messages) AS share
FROM used JOIN json_members USING (raw) WHERE len(path) > 0 GROUP BY 1, 2, 3
