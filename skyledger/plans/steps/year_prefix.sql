SELECT flight_id, flight_date, string_split(flight_date, '-')[1] AS year_text FROM flights
