-- The valid lines of the aircraft register's CSV files.
SELECT fields[1] AS tail_number, fields[3] AS manufacturer, fields[5] AS model
FROM (SELECT string_split(line, ',') AS fields FROM aircraft_lines WHERE line_no <> 1)
WHERE len(fields) >= 5
