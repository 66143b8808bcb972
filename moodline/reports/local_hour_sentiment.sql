WITH local_times AS (
    SELECT created_at + to_seconds(utc_offset) AS local_at, sentiment
    FROM results WHERE utc_offset BETWEEN -50400 AND 50400
)
SELECT d::INT AS local_weekday, h::INT AS local_hour, count(local_at) AS tweets,
    count(*) FILTER (sentiment = 'positive') AS positive,
    positive / nullif(count(local_at), 0) AS positive_share
FROM (SELECT * FROM range(1, 8) weekdays(d), range(24) hours(h))
LEFT JOIN local_times ON isodow(local_at) = d AND hour(local_at) = h
GROUP BY d, h
