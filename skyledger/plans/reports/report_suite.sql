SELECT 'top_airports' AS report, place AS line_no, origin || chr(9) || departures AS line FROM top_airports
UNION ALL
SELECT 'average_delay', place, airline || chr(9) || avg_delay_ms FROM average_delay
UNION ALL
SELECT 'popular_aircraft', place, airline || chr(9) || aircraft_types FROM popular_aircraft
