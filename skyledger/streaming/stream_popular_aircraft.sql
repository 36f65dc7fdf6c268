SELECT airline, place, manufacturer || ' ' || model AS aircraft_type, flights
FROM aircraft_type_ranking
WHERE place <= 5
