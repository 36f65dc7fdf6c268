SELECT flight_id, departure_difference * 1000 AS departure_ms, arrival_difference * 1000 AS arrival_ms
FROM parsed_flights
