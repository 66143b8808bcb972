SELECT line_no, coalesce(screen_name, 'null') || ': ' || tweet_text AS display FROM published_lines
