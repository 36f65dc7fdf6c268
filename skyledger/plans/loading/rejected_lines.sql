WITH scanned AS (
    SELECT 'top_airports' AS scan, 10 AS needed, * FROM flight_lines
    UNION ALL SELECT 'average_delay', 11, * FROM flight_lines
    UNION ALL SELECT 'popular_aircraft', 7, * FROM flight_lines
    UNION ALL SELECT 'airlines', 3, * FROM airline_lines
    UNION ALL SELECT 'aircraft', 5, * FROM aircraft_lines
)
SELECT scan, file_id, line_no, len(string_split(line, ','))::INT AS field_count, line
FROM scanned
WHERE line_no <> 1 AND field_count < needed
