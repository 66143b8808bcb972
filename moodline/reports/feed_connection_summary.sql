WITH in_order AS (
    SELECT connection_id, line_no, received_at, w.as_integer AS percent_full, d.as_integer AS code,
        epoch_us(received_at) - lag(epoch_us(received_at))
            OVER (PARTITION BY connection_id ORDER BY received_at) AS silence
    FROM lines
    LEFT JOIN (FROM json_members WHERE path = ['warning', 'percent_full']) w ON w.raw = raw_line
    LEFT JOIN (FROM json_members WHERE path = ['disconnect', 'code']) d ON d.raw = raw_line
)
SELECT connection_id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS lines,
    count(*) FILTER (silence >= 90e6) AS stalls,
    max(silence) FILTER (silence >= 90e6) / 1e6 AS longest_stall_seconds,
    max(percent_full) AS peak_percent_full,
    arg_max(code, line_no) FILTER (code IS NOT NULL) AS disconnect_code
FROM in_order GROUP BY connection_id
