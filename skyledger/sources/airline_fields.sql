-- The valid lines of the carrier register's CSV files.
SELECT fields[1] AS carrier_code, fields[2] AS airline, fields[3] AS country
FROM (SELECT string_split(line, ',') AS fields FROM airline_lines WHERE line_no <> 1)
WHERE len(fields) >= 3
