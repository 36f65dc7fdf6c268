WITH ranked AS (
    SELECT flight_year, origin, count(*) AS departures,
           row_number() OVER (PARTITION BY flight_year ORDER BY count(*) DESC, origin)::INT AS place
    FROM parsed_flights
    WHERE flight_year IS NOT NULL AND actual_departure <> ''
    GROUP BY flight_year, origin
)
SELECT ranked.*, earlier.place AS previous_place, earlier.departures AS previous_departures
FROM ranked
LEFT JOIN ranked earlier ON earlier.origin = ranked.origin AND earlier.flight_year = ranked.flight_year - 1
