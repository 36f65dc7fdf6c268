-- The fields of every flight line after the first of its file. DuckDB lists count from 1.
SELECT file_id, line_no, line,
       string_split(line, ',') AS fields,
       len(fields) AS field_count,
       fields[1] AS flight_id,
       fields[2] AS carrier_code,
       fields[3] AS flight_number,
       fields[4] AS flight_date,
       fields[5] AS origin,
       fields[6] AS destination,
       fields[7] AS tail_number,
       fields[8] AS scheduled_departure,
       fields[9] AS scheduled_arrival,
       fields[10] AS actual_departure,
       fields[11] AS actual_arrival,
       fields[12] AS distance
FROM flight_lines
WHERE line_no <> 1
