SELECT line_no, 'tweets.live' AS topic, NULL::VARCHAR AS msg_key, raw_line AS msg_value
FROM published_lines
