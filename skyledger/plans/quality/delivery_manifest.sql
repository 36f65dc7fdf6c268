WITH all_lines AS (
    SELECT 'flight_lines' AS line_table, *,
           'flight_id,carrier_code,flight_number,flight_date,origin,destination,tail_number,'
           || 'scheduled_departure,scheduled_arrival,actual_departure,actual_arrival,distance' AS header
    FROM flight_lines
    UNION ALL
    SELECT 'airline_lines', *, 'carrier_code,airline,country' FROM airline_lines
    UNION ALL
    SELECT 'aircraft_lines', *,
           'tail_number,owner_type,manufacturer,registered_on,model,status,airframe,engine,year_built'
    FROM aircraft_lines
), files AS (
    SELECT line_table, file_id, count(*) AS lines,
           bool_or(line_no = 1 AND line = header) AS has_header,
           count(*) FILTER (line_no <> 1 AND line = header) AS repeated_headers,
           count(*) FILTER (line_no <> 1 AND surplus < 0) AS short_lines,
           count(*) FILTER (line_no <> 1 AND surplus > 0) AS long_lines,
           count(*) FILTER (line_no <> 1 AND contains(line, '"')) AS quoted_lines,
           string_agg(line_no || ' ' || line, chr(10) ORDER BY line_no) AS content
    FROM (SELECT *, len(string_split(line, ',')) - len(string_split(header, ',')) AS surplus FROM all_lines)
    GROUP BY line_table, file_id
)
SELECT * EXCLUDE (content), nullif(min(file_id) OVER (PARTITION BY line_table, content), file_id) AS copy_of
FROM files
