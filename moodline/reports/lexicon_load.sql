SELECT polarity, word, min(line_no) AS first_line, count(*) AS n_lines
FROM lexicon WHERE polarity IN ('pos', 'neg', 'stop') GROUP BY ALL
