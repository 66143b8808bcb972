SELECT floor(geo.lon)::INT AS lon_cell, floor(geo.lat)::INT AS lat_cell, count(*) AS tweets,
    count(DISTINCT user_id) AS authors, count(*) FILTER (sentiment = 'positive') AS positive,
    positive / count(*) AS positive_share
FROM results
WHERE abs(geo.lon) <= 180 AND abs(geo.lat) <= 90 AND NOT (geo.lon = 0 AND geo.lat = 0)
GROUP BY 1, 2
