SELECT date_trunc('hour', arrived_at) AS hour_start, sentiment, count(*) AS tweets,
    sum(positive_hits)::BIGINT AS positive_hits, sum(negative_hits)::BIGINT AS negative_hits
FROM last_messages GROUP BY 1, 2
