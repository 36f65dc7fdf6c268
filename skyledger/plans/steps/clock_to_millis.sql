SELECT flight_id, original.scheduled_departure, scheduled_departure_s * 1000 AS millis FROM parsed_flights
