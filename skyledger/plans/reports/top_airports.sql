SELECT row_number() OVER (ORDER BY count(*) DESC, origin)::INT AS place, origin, count(*) AS departures
FROM flight_fields
WHERE field_count >= 10 AND split_part(flight_date, '-', 1) = '2007' AND actual_departure <> ''
GROUP BY origin
ORDER BY place
LIMIT 3
