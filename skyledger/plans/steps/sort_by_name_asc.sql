SELECT * FROM truncated_mean ORDER BY airline
