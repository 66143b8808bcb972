WITH kinds AS (
    SELECT connection_id, date_trunc('hour', received_at) AS hour_start, withheld_total,
        CASE WHEN regexp_full_match(raw_line, '[ \t-\r]*') THEN 'blank'
             WHEN NOT is_object THEN 'broken'
             WHEN is_status THEN 'status'
             WHEN is_notice THEN 'notice'
             ELSE 'other' END AS kind
    FROM lines
),
hours AS (
    SELECT connection_id, hour_start,
        count(*) FILTER (kind = 'blank') AS blank_lines,
        count(*) FILTER (kind = 'broken') AS broken_lines,
        count(*) FILTER (kind = 'status') AS statuses,
        count(*) FILTER (kind = 'notice') AS notices,
        count(*) FILTER (kind = 'other') AS other_lines
    FROM kinds GROUP BY ALL
)
SELECT h.*, coalesce(max(withheld_total), 0)
    - coalesce(max(withheld_total) FILTER (k.hour_start < h.hour_start), 0) AS withheld
FROM hours h LEFT JOIN kinds k
    ON k.connection_id = h.connection_id AND k.hour_start <= h.hour_start
    AND kind = 'notice' AND withheld_total >= 0
GROUP BY ALL
