WITH counts AS (
    SELECT term, date_trunc('hour', created_at) AS hour_start, count(*) AS n
    FROM results JOIN term_matches USING (tweet_text) WHERE sentiment = 'negative' GROUP BY ALL
),
spikes AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY term ORDER BY hour_start))
        AS episode
    FROM counts c
    WHERE n >= 5
        AND hour_start >= (SELECT date_trunc('hour', min(created_at)) + INTERVAL 24 HOUR FROM results)
        AND n * 24 > 4 * (
            SELECT coalesce(sum(n), 0) FROM counts b
            WHERE b.term = c.term AND b.hour_start < c.hour_start
                AND b.hour_start >= c.hour_start - INTERVAL 24 HOUR)
)
SELECT term, min(hour_start) AS first_hour, count(*) AS n_hours, sum(n)::BIGINT AS negative,
    max(n) AS peak
FROM spikes GROUP BY term, episode
