SELECT file_id,
       count(*) FILTER (line_no <> 1 AND len(fields) >= 11) AS accepted,
       count(*) FILTER (line_no <> 1 AND len(fields) < 11) AS rejected,
       count(*) FILTER (line_no <> 1 AND len(fields) >= 11 AND fields[10] <> '') AS departures
FROM (SELECT *, string_split(line, ',') AS fields FROM flight_lines)
GROUP BY file_id
